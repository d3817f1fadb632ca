SELECT *, replace(ticker, '.BO', '') AS company
FROM (FROM price_bars UNION ALL BY NAME FROM bar_updates)
