SELECT
    holding_id, portfolio_id, principal, annual_rate, term_years,
    if(term_years >= 0 AND isfinite(annual_rate) AND annual_rate > -1,
        if(abs(amount) % 0.02 = 0.005, trunc(amount * 100) * 0.01, round(amount, 2)),
        NULL)::VARCHAR::DOUBLE AS future_value
FROM (
    SELECT
        *,
        try_cast((principal::DOUBLE * pow(1 + annual_rate, term_years))::VARCHAR AS DECIMAL(38,18))
            AS amount
    FROM (
        SELECT * REPLACE (
            coalesce(annual_rate, 0.1) AS annual_rate, coalesce(term_years, 24) AS term_years)
        FROM holdings
    )
)
