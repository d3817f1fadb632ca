SELECT
    ticker,
    row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
    peer, industry, shared_days, correlation
FROM correlations
QUALIFY place <= 3
