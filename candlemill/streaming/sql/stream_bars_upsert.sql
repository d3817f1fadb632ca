SELECT
    ticker, trade_date, open_price, high_price, low_price, close_price, adj_close, volume,
    fetched_at, update_id
FROM winners
WHERE scope = 'feed'
