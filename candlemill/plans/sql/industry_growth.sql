SELECT
    industry, company_count, valued_count, total_present_value,
    (sign(points) * ((2 * abs(points) + valued_count) // (2 * valued_count)))::DECIMAL(24,0) * 0.01
        AS avg_growth,
    best_company
FROM (
    SELECT
        coalesce(industry, 'N/A') AS industry, count(*) AS company_count,
        count(percent_growth) AS valued_count, sum(present_value) AS total_present_value,
        (sum(percent_growth) * 100)::HUGEINT AS points,
        first(company ORDER BY percent_growth DESC, company) FILTER (percent_growth IS NOT NULL)
            AS best_company
    FROM stakes
    GROUP BY 1
)
