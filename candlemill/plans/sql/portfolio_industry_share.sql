WITH industries AS (
    SELECT
        portfolio_id, coalesce(industry, 'N/A') AS industry, count(*) AS holding_count,
        sum(principal) AS invested, sum(present_value) AS present_value
    FROM valued_holdings
    WHERE principal IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (part, total),
    (sign(part * total) * ((2000 * abs(part) + abs(total)) // (2 * abs(total))))::DECIMAL(24,0)
        * 0.1 AS share_pct
FROM (
    SELECT
        *, (present_value * 100)::HUGEINT AS part,
        nullif(sum(part) OVER (PARTITION BY portfolio_id), 0) AS total
    FROM industries
)
