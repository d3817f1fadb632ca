WITH RECURSIVE
links AS (FROM correlations WHERE round(correlation, 9) >= 0.7),
reached (ticker, member) AS (
    SELECT ticker, ticker FROM links
    UNION
    SELECT reached.ticker, peer FROM reached JOIN links ON links.ticker = member
)
SELECT *
FROM (SELECT ticker, industry, count(*) AS link_count FROM links GROUP BY ticker, industry)
JOIN (
    SELECT ticker, min(member) AS group_ticker, count(*) AS group_size FROM reached GROUP BY ticker
) USING (ticker)
