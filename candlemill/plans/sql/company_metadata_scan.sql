SELECT
    ticker, company, file_name, coalesce(nullif(industry, ''), 'N/A') AS industry,
    coalesce(outstanding_shares, 1) AS outstanding_shares
FROM listed LEFT JOIN companies USING (ticker)
