WITH
answers AS (
    SELECT DISTINCT
        ticker, response_id, fetched_at,
        coalesce(
            if(json_type(answer, '$.industry') = 'VARCHAR',
                nullif(answer ->> '$.industry', ''), NULL),
            'N/A') AS industry,
        coalesce(
            if(json_type(answer, '$.sharesOutstanding') IN ('BIGINT', 'UBIGINT'),
                try_cast(answer ->> '$.sharesOutstanding' AS BIGINT), NULL),
            1) AS outstanding_shares
    FROM (SELECT *, try_cast(payload AS JSON) AS answer FROM info_responses)
    WHERE json_type(answer) = 'OBJECT'
),
changes AS (
    SELECT *, {'industry': industry, 'shares': outstanding_shares} AS metadata
    FROM answers
    QUALIFY metadata IS DISTINCT FROM
        lag(metadata) OVER (PARTITION BY ticker ORDER BY fetched_at, response_id)
)
SELECT
    ticker, response_id, industry, outstanding_shares, fetched_at AS valid_from,
    lead(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at, response_id) AS valid_until
FROM changes
