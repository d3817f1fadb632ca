SELECT company, trade_date, close_price, deviation AS band_stddev
FROM measured
WHERE scope = 'study'
