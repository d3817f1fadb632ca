SELECT
    company, trade_date, if(sma_50 > sma_200, 'up', 'down') AS direction, close_price, sma_50,
    sma_200
FROM bronze
WHERE sma_50 <> sma_200
QUALIFY direction <> lag(direction) OVER (PARTITION BY company ORDER BY trade_date)
