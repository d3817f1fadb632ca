SELECT
    ticker, trade_date, lag(trade_date) OVER history AS previous_date,
    adj_close / close_price AS factor, lag(factor) OVER history AS previous_factor
FROM winners
WHERE scope = 'market' AND close_price > 0 AND adj_close > 0
WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
QUALIFY factor / previous_factor > 1.005::DOUBLE OR factor / previous_factor < 0.995::DOUBLE
