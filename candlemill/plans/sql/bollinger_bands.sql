SELECT company, trade_date, close_price, band_sma, band_stddev, upper_band, lower_band FROM silver
