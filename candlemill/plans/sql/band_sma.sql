SELECT company, trade_date, close_price, band_sma FROM silver
