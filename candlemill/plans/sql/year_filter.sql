SELECT * FROM silver WHERE year(trade_date) = 2024
