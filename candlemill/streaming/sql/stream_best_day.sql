SELECT
    ticker, trade_date, round(daily_pct_change, 2) AS daily_pct_change,
    count(*) OVER (PARTITION BY ticker) AS bar_count
FROM measured
WHERE scope = 'feed'
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker ORDER BY measured.daily_pct_change DESC NULLS LAST, trade_date)
