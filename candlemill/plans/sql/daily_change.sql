SELECT company, trade_date, open_price, close_price, daily_change FROM silver
