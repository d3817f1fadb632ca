SELECT
    company, trade_date, daily_pct_change,
    row_number() OVER (
        PARTITION BY company ORDER BY daily_pct_change DESC NULLS LAST, trade_date
    )::INT AS gain_rank
FROM silver
