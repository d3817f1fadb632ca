SELECT
    date_trunc('hour', fetched_at) AS hour_start, count(*) AS deliveries,
    count(DISTINCT update_id) AS updates,
    count(DISTINCT update_id) FILTER (ticker IS NULL OR trade_date IS NULL) AS unusable,
    count(DISTINCT update_id) FILTER (trade_date < fetched_at::DATE) AS backdated,
    -- DuckDB may answer isnan from Parquet statistics, which leave NaN out.
    count(DISTINCT update_id) FILTER (close_price IS NULL OR close_price::VARCHAR LIKE '%nan')
        AS missing_close,
    count(DISTINCT update_id) FILTER (adj_close < 0) AS negative_adj_close
FROM bar_updates
GROUP BY hour_start
