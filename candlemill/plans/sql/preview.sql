SELECT company, trade_date, industry, round(daily_pct_change, 2) AS daily_pct_change
FROM silver
QUALIFY 1 = row_number() OVER (
    PARTITION BY company ORDER BY silver.daily_pct_change DESC NULLS LAST, trade_date)
ORDER BY company
LIMIT 5
