SELECT trade_date, ticker_count, avg_volatility, avg_daily_change
FROM daily_means
WHERE scope = 'feed' AND sector IS NULL
