SELECT * FROM bronze ORDER BY company, trade_date LIMIT 5
