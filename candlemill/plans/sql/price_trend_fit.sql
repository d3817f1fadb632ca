SELECT
    ticker, count(*) AS bar_count, exp(regr_slope(level, years)) AS annual_factor,
    exp(regr_intercept(level, years)) AS fitted_start,
    exp(regr_intercept(level, years) + regr_slope(level, years) * max(years)) AS fitted_end
FROM (
    SELECT
        ticker, ln(close_price) AS level,
        (trade_date - min(trade_date) OVER (PARTITION BY ticker)) / 365.25 AS years
    FROM bars
    WHERE close_price > 0
)
GROUP BY ticker
HAVING count(*) >= 30
