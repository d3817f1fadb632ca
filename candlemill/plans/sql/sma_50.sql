SELECT company, trade_date, close_price, sma_50 FROM staged
