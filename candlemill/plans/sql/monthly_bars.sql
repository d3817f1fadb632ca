WITH months AS (
    SELECT
        ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS bar_count,
        arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
        min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
        sum(volume) AS volume
    FROM bars
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (gain, base),
    (sign(gain * base) * ((2000000 * abs(gain) + abs(base)) // (2 * abs(base))))::DECIMAL(24,0)
        * 0.000100 AS pct_change
FROM (
    SELECT
        *, ((close_price - open_price) * 100)::HUGEINT AS gain,
        nullif(open_price * 100, 0)::HUGEINT AS base
    FROM months
)
