WITH latest AS (
    SELECT ticker, response_id, try_cast(payload AS JSON) AS answer
    FROM info_responses
    WHERE json_type(answer) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT
    ticker,
    coalesce(nullif(CASE
        WHEN response_id IS NULL THEN industry
        WHEN json_type(answer, '$.industry') = 'VARCHAR' THEN answer ->> '$.industry'
    END, ''), 'N/A') AS industry,
    coalesce(CASE
        WHEN response_id IS NULL THEN outstanding_shares
        WHEN json_type(answer, '$.sharesOutstanding') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(answer ->> '$.sharesOutstanding' AS BIGINT)
    END, 1) AS outstanding_shares,
    CASE
        WHEN response_id IS NULL THEN 'kept'
        WHEN companies.ticker IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS outcome,
    response_id
FROM companies FULL JOIN latest USING (ticker)
