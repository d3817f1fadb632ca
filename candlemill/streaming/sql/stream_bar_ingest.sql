SELECT DISTINCT
    update_id, company, trade_date,
    try_cast(COLUMNS(['open_price', 'high_price', 'low_price', 'close_price', 'adj_close'])::VARCHAR
        AS DECIMAL(38,2)),
    volume::DECIMAL(38,0) AS volume, nullif(nullif(industry, ''), 'N/A') AS industry,
    try_cast((bar_updates.close_price * coalesce(outstanding_shares, 1))::VARCHAR AS DECIMAL(38,0))
        AS market_cap,
    fetched_at
FROM bar_updates JOIN listed USING (ticker) LEFT JOIN companies USING (ticker)
WHERE trade_date IS NOT NULL
