WITH
purchases AS (
    SELECT ticker, trade_date, open_price::DOUBLE AS paid
    FROM bars
    WHERE open_price > 0
    QUALIFY trade_date = min(trade_date) OVER (PARTITION BY ticker, date_trunc('month', trade_date))
),
last_closes AS (
    SELECT ticker, arg_max(close_price, trade_date) AS last_close FROM bars GROUP BY ticker
)
SELECT
    ticker, count(*) AS instalments, sum(last_close / paid) AS plan_value,
    count(*) * arg_min(last_close / paid, trade_date) AS lump_sum_value
FROM purchases JOIN last_closes USING (ticker)
GROUP BY ticker
