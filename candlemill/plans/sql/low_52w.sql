SELECT company, trade_date, close_price, low_52w FROM staged
