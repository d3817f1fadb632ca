SELECT sector AS industry, trade_date, ticker_count, avg_volatility, avg_daily_change, total_volume
FROM daily_means
WHERE scope = 'market' AND sector IS NOT NULL
