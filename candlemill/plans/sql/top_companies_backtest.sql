WITH
year_ends AS (
    SELECT *, year(trade_date)::INT AS trade_year
    FROM bars
    WHERE close_price IS NOT NULL
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ticker, trade_year)
),
largest AS (
    SELECT ticker, trade_year AS list_year, trade_year = max(trade_year) OVER () AS is_latest
    FROM year_ends
    QUALIFY row_number() OVER (PARTITION BY trade_year ORDER BY market_cap DESC, ticker) <= 20
),
yearly AS (FROM growth WHERE scope = 'market' AND trade_year IS NOT NULL),
members AS (
    SELECT
        trade_year, list_year = trade_year - 1 AS is_chosen, is_latest, percent_growth,
        1 + coalesce(percent_growth, 0) / 100 AS factor
    FROM (SELECT DISTINCT trade_year FROM yearly)
    JOIN largest ON list_year = trade_year - 1 OR is_latest
    LEFT JOIN yearly USING (ticker, trade_year)
),
factors AS (
    SELECT
        trade_year,
        count(*) FILTER (is_chosen) AS member_count,
        count(*) FILTER (is_chosen AND percent_growth IS NULL) AS idle_count,
        avg(factor) FILTER (is_chosen) AS year_factor,
        avg(factor) FILTER (is_latest) AS hindsight_factor
    FROM members
    GROUP BY trade_year
    HAVING member_count > 0
)
SELECT
    * EXCLUDE (hindsight_factor),
    20 * product(year_factor) OVER until_now AS portfolio_value,
    20 * product(hindsight_factor) OVER until_now AS hindsight_value,
    20 * pow(1.1, count(*) OVER until_now) AS yardstick_value
FROM factors
WINDOW until_now AS (ORDER BY trade_year)
