SELECT
    column_name, count(*) AS row_count, 9 AS column_count,
    count(*) FILTER (cell IS NULL OR cell IN ('nan', '-nan') AND column_name <> 'ticker')
        AS missing_count,
    count(cell) AS present_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM price_bars)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
