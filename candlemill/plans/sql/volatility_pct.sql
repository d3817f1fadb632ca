SELECT company, trade_date, open_price, high_price, low_price, volatility_pct FROM silver
