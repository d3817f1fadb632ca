SELECT
    ticker, trade_date, open_price, high_price, low_price, close_price, adj_close, volume,
    industry, outstanding_shares
FROM enriched
WHERE scope = 'study'
