SELECT
    trade_date, count(*) AS company_count,
    count(*) FILTER (close_price > open_price) AS advancing,
    count(*) FILTER (close_price < open_price) AS declining,
    count(*) FILTER (close_price = high_52w) AS at_high,
    count(*) FILTER (close_price = low_52w) AS at_low,
    count(*) FILTER (close_price > sma_200) AS above_sma_200
FROM bronze
GROUP BY trade_date
