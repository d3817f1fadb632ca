SELECT ticker, first_date, last_date, starting_price, final_price, percent_growth, present_value
FROM growth
WHERE scope = 'market with feed' AND trade_year IS NULL
