SELECT trade_date, ticker_count AS company_count, avg_volatility, avg_daily_change, refreshed
FROM daily_means
WHERE scope = 'study with feed' AND sector IS NULL
