SELECT company, trade_date, close_price, sma_200 FROM staged
