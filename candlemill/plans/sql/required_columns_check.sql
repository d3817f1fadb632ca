SELECT
    file_name,
    CASE
        WHEN header = [] THEN 'empty'
        WHEN NOT list_has_all(header, required) THEN 'missing_columns'
        WHEN header <> required THEN 'different_layout'
        ELSE 'ok'
    END AS status,
    len(header)::INT AS column_count,
    [name FOR name IN required IF NOT list_contains(header, name)] AS missing_columns,
    [name FOR name IN header IF NOT list_contains(required, name)] AS extra_columns
FROM (
    SELECT
        file_name, coalesce(lines[1], []) AS header,
        ['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume', 'Industry'] AS required
    FROM split_files
)
