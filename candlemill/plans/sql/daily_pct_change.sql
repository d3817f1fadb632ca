SELECT company, trade_date, open_price, close_price, daily_pct_change FROM silver
