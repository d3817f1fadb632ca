SELECT company, trade_date, close_price, outstanding_shares, market_cap
FROM enriched
WHERE scope = 'study'
