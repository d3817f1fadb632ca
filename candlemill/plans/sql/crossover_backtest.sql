SELECT
    company, count(*) AS bar_count, count(*) FILTER (invested) AS bars_invested,
    count(*) FILTER (invested AND NOT was_invested) AS purchases,
    product(if(invested, move, 1)) AS strategy_multiple,
    arg_max(close_price, trade_date) / arg_min(close_price::DOUBLE, trade_date) AS holding_multiple
FROM (
    SELECT
        *, close_price / lag(close_price::DOUBLE) OVER history AS move,
        lag(sma_50 > sma_200, 1, false) OVER history AS invested,
        lag(sma_50 > sma_200, 2, false) OVER history AS was_invested
    FROM bronze
    WHERE close_price > 0
    WINDOW history AS (PARTITION BY company ORDER BY trade_date)
)
GROUP BY company
