SELECT
    ticker,
    CASE WHEN undated_rows > 0 THEN 'error' WHEN row_count = 0 THEN 'missing' ELSE 'ok' END
        AS status,
    row_count, raw_rows, undated_rows
FROM (
    SELECT
        ticker,
        count(DISTINCT trade_date) FILTER (trade_date BETWEEN '2000-01-01' AND '2024-12-14')
            AS row_count,
        count(fetched_at) AS raw_rows,
        count(fetched_at) - count(trade_date) AS undated_rows
    FROM universe LEFT JOIN price_bars USING (ticker)
    GROUP BY ticker
)
