SELECT 'min' AS summary, min(COLUMNS(* EXCLUDE (trade_date, industry, company))) FROM bronze
UNION ALL
SELECT 'max', max(COLUMNS(* EXCLUDE (trade_date, industry, company))) FROM bronze
