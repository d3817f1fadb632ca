SELECT
    ticker, trade_date, side, close_price, band_sma,
    if(side = 'above', upper_band, lower_band) AS band_value
FROM measured SEMI JOIN bar_updates USING (ticker, trade_date)
WHERE scope = 'market with feed' AND side IS NOT NULL
