SELECT company, trade_date, close_price, high_52w FROM staged
