SELECT
    ticker, trade_year, bar_count, starting_price, final_price, percent_growth,
    if(percent_growth IS NULL, NULL,
        rank() OVER (PARTITION BY trade_year ORDER BY percent_growth DESC NULLS LAST))::INT
        AS growth_rank
FROM growth
WHERE scope = 'market' AND trade_year IS NOT NULL
