SELECT
    company, trade_date, close_price,
    (sign(cents) * ((20000 * abs(cents) + closes) // (2 * closes)))::DECIMAL(24,0) * 0.000001
        AS band_sma,
    coalesce(deviation, 0) AS band_stddev,
    coalesce(band_sma + 1.5 * deviation, 0) AS upper_band,
    coalesce(band_sma - 1.5 * deviation, 0) AS lower_band
FROM (
    SELECT
        company, trade_date, close_price,
        (sum(close_price) OVER last_10 * 100)::HUGEINT AS cents,
        count(close_price) OVER last_10 AS closes,
        stddev_samp(close_price * 100) OVER last_10 / 100 AS deviation
    FROM bronze
    WINDOW last_10 AS (ORDER BY trade_date, company ROWS 9 PRECEDING)
)
