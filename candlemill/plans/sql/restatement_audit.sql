WITH
fetches AS (
    SELECT DISTINCT
        ticker, trade_date, fetched_at, volume,
        try_cast(close_price::VARCHAR AS DECIMAL(38,2)) AS close_price,
        try_cast(adj_close::VARCHAR AS DECIMAL(38,2)) AS adj_close
    FROM price_bars
    WHERE trade_date IS NOT NULL
),
steps AS (
    SELECT *, lag(fetches) OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at) AS earlier
    FROM fetches
)
SELECT
    ticker, trade_date, count(*) AS version_count,
    count(earlier) FILTER (close_price IS DISTINCT FROM earlier.close_price) AS close_changes,
    count(earlier) FILTER (adj_close IS DISTINCT FROM earlier.adj_close) AS adj_close_changes,
    count(earlier) FILTER (volume IS DISTINCT FROM earlier.volume) AS volume_changes,
    first(close_price ORDER BY fetched_at) AS first_close,
    last(close_price ORDER BY fetched_at) AS latest_close
FROM steps
GROUP BY ticker, trade_date
HAVING close_changes + adj_close_changes + volume_changes > 0
