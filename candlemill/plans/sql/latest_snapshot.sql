SELECT
    company, trade_date, industry, close_price, market_cap, high_52w, low_52w, sma_50, sma_200,
    ((2000000 * height + span) // (2 * span))::DECIMAL(24,0) * 0.000100 AS range_pct,
    row_number() OVER (PARTITION BY industry ORDER BY market_cap DESC NULLS LAST, company)::INT
        AS size_rank
FROM (
    SELECT
        *, ((close_price - low_52w) * 100)::HUGEINT AS height,
        nullif((high_52w - low_52w) * 100, 0)::HUGEINT AS span
    FROM bronze
    WHERE close_price IS NOT NULL
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY company)
)
