WITH
scenarios AS (SELECT DISTINCT trade_date FROM bars WHERE year(trade_date) = 2024),
held AS (
    SELECT portfolio_id, ticker, present_value FROM valued_holdings WHERE present_value IS NOT NULL
),
losses AS (
    SELECT
        portfolio_id, trade_date,
        -sum((present_value * 100)::HUGEINT * coalesce(daily_pct_change * 10000, 0)::HUGEINT)
            AS unrounded,
        sign(unrounded) * ((abs(unrounded) + 500000) // 1000000) AS cents
    FROM (SELECT *, unnest((SELECT list(trade_date) FROM scenarios)) AS trade_date FROM held)
    LEFT JOIN bars USING (ticker, trade_date)
    GROUP BY portfolio_id, trade_date
),
worst AS (
    FROM losses
    QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY cents DESC, trade_date)
        <= (SELECT (count(*) + 19) // 20 FROM scenarios)
),
tails AS (
    SELECT
        portfolio_id,
        first(trade_date ORDER BY cents DESC, trade_date) AS worst_date,
        max(cents)::DECIMAL(30,0) * 0.01 AS worst_loss,
        min(cents)::DECIMAL(30,0) * 0.01 AS value_at_risk,
        (sign(sum(cents)) * ((2 * abs(sum(cents)) + count(*)) // (2 * count(*))))::DECIMAL(30,0)
            * 0.01 AS expected_shortfall
    FROM worst
    GROUP BY portfolio_id
)
FROM (SELECT portfolio_id, sum(present_value) AS present_value FROM held GROUP BY portfolio_id)
LEFT JOIN tails USING (portfolio_id)
