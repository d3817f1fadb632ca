WITH
frames AS (
    SELECT
        ticker, window_size, close_price, count(close_price) OVER frame AS closes,
        round(avg(close_price::DOUBLE) OVER frame, 6) AS mean,
        stddev_samp(close_price) OVER frame AS spread
    FROM (SELECT ticker, trade_date, close_price, unnest([10, 20, 50]) AS window_size FROM bars)
    WINDOW frame AS (
        PARTITION BY ticker, window_size ORDER BY trade_date ROWS window_size - 1 PRECEDING)
)
SELECT
    ticker, window_size, band_width, count(close_price) FILTER (closes >= 2) AS tested,
    count(*) FILTER (close_price > mean + band_width * spread + 1e-6) AS above_count,
    count(*) FILTER (close_price < mean - band_width * spread - 1e-6) AS below_count
FROM (SELECT *, unnest([1.5, 2.0, 2.5]) AS band_width FROM frames)
GROUP BY ticker, window_size, band_width
