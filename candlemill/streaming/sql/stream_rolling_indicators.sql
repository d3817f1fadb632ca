SELECT ticker, trade_date, close_price, high_52w, low_52w, sma_50, sma_200
FROM typed SEMI JOIN bar_updates USING (ticker, trade_date)
WHERE scope = 'market with feed'
