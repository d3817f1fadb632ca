WITH
by_file AS (
    SELECT
        ticker, max(trade_date) AS file_last_date,
        count(bars.fetched_at) FILTER (bars.close_price IS DISTINCT FROM file_lines.close_price)
            AS differing
    FROM file_lines LEFT JOIN bars USING (ticker, trade_date)
    WHERE fate = 'accepted'
    GROUP BY ticker
),
by_ticker AS (
    SELECT
        ticker, file_name, file_last_date, max(trade_date) AS stored_last_date,
        count(trade_date) FILTER (file_last_date IS NULL OR trade_date > file_last_date)
            AS bars_behind,
        coalesce(differing, 0) AS changed_closes
    FROM listed LEFT JOIN by_file USING (ticker) LEFT JOIN bars USING (ticker)
    GROUP BY ALL
)
SELECT
    ticker,
    CASE
        WHEN file_name NOT IN (SELECT file_name FROM price_files) THEN 'no_file'
        WHEN bars_behind > 0 THEN 'stale'
        WHEN changed_closes > 0 THEN 'differs'
        ELSE 'current'
    END AS status,
    file_last_date, stored_last_date, bars_behind, changed_closes
FROM by_ticker
