WITH
closes AS (SELECT ticker, trade_date, close_price::DOUBLE AS price FROM bars WHERE close_price > 0),
purchases AS (
    SELECT ticker, price, term_years, trade_date + floor(term_years * 365.25)::INT AS term_end
    FROM (SELECT *, unnest([1, 3, 5, 10]) AS term_years FROM closes)
    WHERE term_end <= (SELECT max(trade_date) FROM closes)
),
sales AS (
    SELECT term_years, closes.price / purchases.price AS multiple
    FROM purchases ASOF JOIN closes ON closes.ticker = purchases.ticker AND term_end >= trade_date
)
SELECT
    term_years, count(*) AS purchase_count, count(*) FILTER (multiple < 1) AS lost_money,
    count(*) FILTER (multiple > pow(1.1, term_years) + 1e-9) AS beat_yardstick,
    pow(geomean(multiple), 1 / term_years) AS typical_annual_factor
FROM sales
GROUP BY term_years
