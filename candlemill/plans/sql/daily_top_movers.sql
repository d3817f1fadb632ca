SELECT
    trade_date, if(daily_pct_change > 0, 'gainer', 'loser') AS side,
    row_number() OVER (
        PARTITION BY trade_date, daily_pct_change > 0 ORDER BY abs(daily_pct_change) DESC, ticker
    )::INT AS place,
    ticker, daily_pct_change
FROM bars
WHERE daily_pct_change <> 0
QUALIFY place <= 5
