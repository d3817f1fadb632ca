SELECT company, trade_date, high_price, low_price, daily_range FROM silver
