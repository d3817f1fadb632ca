WITH
turns AS (
    SELECT
        *, side IS DISTINCT FROM lag(side) OVER (PARTITION BY company ORDER BY trade_date) AS turned
    FROM measured
    WHERE scope = 'study'
),
spells AS (
    SELECT *, sum(turned::INT) OVER (PARTITION BY company ORDER BY trade_date) AS spell FROM turns
)
SELECT
    company, min(trade_date) AS start_date, max(trade_date) AS end_date, side,
    count(*) AS bar_count, arg_min(close_price, trade_date) AS start_close,
    arg_max(close_price, trade_date) AS end_close
FROM spells
WHERE side IS NOT NULL
GROUP BY company, spell, side
