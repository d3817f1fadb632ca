WITH
summaries AS (
    SELECT
        company, last(industry ORDER BY trade_date) AS industry, count(*) AS row_count,
        min(trade_date) AS first_date, max(trade_date) AS last_date,
        first(open_price ORDER BY trade_date) AS starting_price,
        last(close_price ORDER BY trade_date) AS final_price,
        first(trade_date ORDER BY daily_pct_change DESC NULLS LAST, trade_date) AS best_date,
        round(max(daily_pct_change), 2) AS best_pct_change,
        last(band_sma ORDER BY trade_date) AS band_sma,
        last(upper_band ORDER BY trade_date) AS upper_band,
        last(lower_band ORDER BY trade_date) AS lower_band,
        ((final_price - starting_price) * 100)::HUGEINT AS gain,
        nullif(starting_price * 100, 0)::HUGEINT AS base
    FROM cleaned
    WHERE scope = 'study with feed' AND trade_date BETWEEN DATE '2024-07-01' AND DATE '2025-01-31'
    GROUP BY company
),
valued AS (
    SELECT
        *,
        round((sign(gain * base) * ((2000000 * abs(gain) + abs(base)) // (2 * abs(base)))
        )::DECIMAL(24,0) * 0.0001, 2) AS percent_growth,
        round(1 + percent_growth * 0.01, 2) AS present_value,
        (present_value * 100)::HUGEINT AS part
    FROM summaries
)
SELECT
    company, industry, row_count, first_date, last_date, starting_price, final_price,
    percent_growth, present_value,
    (sign(part * total) * ((2000 * abs(part) + abs(total)) // (2 * abs(total))))::DECIMAL(24,0)
        * 0.1 AS share_pct,
    best_date, best_pct_change, band_sma, upper_band, lower_band
FROM (SELECT *, nullif(sum(part) OVER (), 0) AS total FROM valued)
