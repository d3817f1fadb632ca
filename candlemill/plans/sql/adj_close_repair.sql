SELECT
    company, count(*) AS row_count,
    count(*) FILTER (bronze.adj_close < 0) AS negatives_before,
    count(*) FILTER (silver.adj_close < 0) AS negatives_after,
    count(*) FILTER (silver.adj_close = 0) AS zeros_after,
    count(*) FILTER (silver.adj_close IS NULL) AS nulls_after,
    sum(bronze.adj_close) AS total_before, sum(silver.adj_close) AS total_after
FROM bronze JOIN silver USING (company, trade_date)
GROUP BY company
