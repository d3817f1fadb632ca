SELECT
    ticker, lag(trade_date) OVER history AS last_date_before, trade_date AS first_date_after,
    market_day - lag(market_day) OVER history - 1 AS missed_days
FROM (SELECT ticker, trade_date, dense_rank() OVER (ORDER BY trade_date) AS market_day FROM bars)
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY missed_days > 0
