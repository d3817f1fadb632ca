SELECT
    ticker, start_date, end_date, (end_date - start_date) / 365.25 AS years_held, growth_multiple,
    pow(growth_multiple, 1 / years_held) AS annual_factor,
    pow(1.1, years_held) AS yardstick_multiple,
    growth_multiple > yardstick_multiple AS beats_yardstick
FROM (
    SELECT
        ticker,
        min(trade_date) FILTER (open_price > 0) AS start_date,
        max(trade_date) FILTER (close_price > 0) AS end_date,
        arg_max(close_price::DOUBLE, trade_date) FILTER (close_price > 0)
            / arg_min(open_price::DOUBLE, trade_date) FILTER (open_price > 0) AS growth_multiple
    FROM bars
    GROUP BY ticker
)
WHERE end_date - start_date >= 365
