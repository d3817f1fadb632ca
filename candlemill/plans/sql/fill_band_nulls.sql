SELECT
    company, trade_date, band_sma, band_stddev, upper_band, lower_band, frame_closes < 2 AS filled
FROM measured
WHERE scope = 'study'
