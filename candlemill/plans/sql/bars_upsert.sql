SELECT
    ticker, trade_date, open_price, high_price, low_price, close_price, adj_close, volume,
    fetched_at,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN downloaded THEN 'updated' ELSE 'inserted' END
        AS outcome
FROM winners
LEFT JOIN (SELECT DISTINCT ticker, trade_date, true AS downloaded FROM price_bars)
    USING (ticker, trade_date)
WHERE scope = 'market with feed'
