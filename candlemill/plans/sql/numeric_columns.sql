SELECT * EXCLUDE (trade_date, industry, company) FROM bronze
