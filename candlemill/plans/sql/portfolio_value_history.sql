WITH
entries AS (
    SELECT ticker, min(trade_date) AS entry_date, arg_min(open_price, trade_date) AS entry_price
    FROM bars WHERE open_price > 0 AND close_price > 0 GROUP BY ticker
),
worths AS (
    SELECT
        trade_date AS since, close_price::DOUBLE / entry_price::DOUBLE AS worth,
        lead(trade_date, 1, DATE '9999-12-31') OVER (PARTITION BY ticker ORDER BY trade_date)
            AS ends
    FROM bars JOIN entries USING (ticker)
    WHERE close_price > 0 AND trade_date >= entry_date
)
SELECT trade_date, count(*) AS stake_count, sum(worth) AS portfolio_value
FROM (SELECT DISTINCT trade_date FROM bars) JOIN worths ON since <= trade_date AND trade_date < ends
GROUP BY trade_date
