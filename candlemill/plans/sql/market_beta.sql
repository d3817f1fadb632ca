SELECT
    ticker, count(*) AS day_count,
    CASE
        WHEN min(market) = max(market) THEN NULL
        WHEN min(own) = max(own) THEN 0
        ELSE covar_samp(own, market) / var_samp(market)
    END AS beta,
    if(min(market) < max(market) AND min(own) < max(own), corr(own, market), NULL) AS correlation
FROM (SELECT ticker, trade_date, daily_pct_change AS own FROM bars WHERE own IS NOT NULL)
JOIN (
    SELECT trade_date, avg_daily_change AS market
    FROM daily_means WHERE scope = 'market' AND sector IS NULL
) USING (trade_date)
GROUP BY ticker
HAVING count(*) >= 30
