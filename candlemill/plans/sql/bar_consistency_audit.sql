SELECT *
FROM (
    SELECT ticker, trade_date, unnest([
        if(open_price + high_price + low_price + close_price IS NULL, 'missing_price', NULL),
        if(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0,
            'non_positive_price', NULL),
        if(high_price < low_price, 'high_below_low', NULL),
        if(open_price > high_price OR close_price > high_price
            OR open_price < low_price OR close_price < low_price, 'outside_range', NULL),
        if(adj_close < 0, 'negative_adj_close', NULL),
        if(volume >= 0, NULL, 'bad_volume')
    ]) AS fault
    FROM bars
)
WHERE fault IS NOT NULL
