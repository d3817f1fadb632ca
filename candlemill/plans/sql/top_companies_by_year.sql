WITH
year_ends AS (
    SELECT *, year(trade_date)::INT AS trade_year
    FROM bars
    WHERE close_price IS NOT NULL
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker, trade_year)
),
largest AS (
    SELECT
        trade_year,
        row_number() OVER (PARTITION BY trade_year ORDER BY market_cap DESC, ticker)::INT AS place,
        ticker, coalesce(industry, 'N/A') AS industry, trade_date, market_cap
    FROM year_ends
    QUALIFY place <= 20
)
SELECT largest.*, earlier.place AS previous_place
FROM largest LEFT JOIN largest AS earlier
    ON earlier.ticker = largest.ticker AND earlier.trade_year = largest.trade_year - 1
