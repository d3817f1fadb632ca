SELECT ticker, trade_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM winners
WHERE scope = 'market' AND ticker IN (SELECT ticker FROM universe)
    AND trade_date >= DATE '2000-01-01' AND trade_date < DATE '2024-12-15'
