WITH spans AS (
    SELECT
        company, min(trade_date) AS first_date, max(trade_date) AS last_date,
        (arg_min(close_price, trade_date) * 100)::HUGEINT AS price,
        (arg_max(close_price, trade_date) * 100)::HUGEINT - price AS price_gain,
        (arg_min(adj_close, trade_date) * 100)::HUGEINT AS total,
        (arg_max(adj_close, trade_date) * 100)::HUGEINT - total AS total_gain
    FROM silver
    WHERE close_price > 0 AND adj_close > 0
    GROUP BY company
)
SELECT
    company, first_date, last_date,
    round((sign(price_gain) * ((2000000 * abs(price_gain) + price) // (2 * price)))::DECIMAL(24,0)
        * 0.0001, 2) AS price_growth,
    round((sign(total_gain) * ((2000000 * abs(total_gain) + total) // (2 * total)))::DECIMAL(24,0)
        * 0.0001, 2) AS total_growth
FROM spans
