-- Tables that the plain statements share. Decimal divisions are done on whole numbers, as
-- sign * ((2 * |a| + |b|) // (2 * |b|)), because DuckDB would otherwise divide in doubles.
-- A double is cast to text first, so that it is rounded as it prints.
WITH
sound_tickers AS (
    SELECT ticker FROM universe
    EXCEPT
    SELECT ticker FROM price_bars WHERE trade_date IS NULL
),
listed AS (
    SELECT ticker, replace(ticker, '.BO', '') AS company, company || '_data.csv' AS file_name
    FROM universe
),
versions AS (
    SELECT *, ticker IN (FROM sound_tickers) AND trade_date >= DATE '2000-01-01' AS in_study
    FROM (FROM price_bars UNION ALL BY NAME FROM bar_updates)
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
),
-- The same steps apply to five sets of rows, told apart by their scope.
scoped AS NOT MATERIALIZED (
    SELECT 'market' AS scope, * FROM versions WHERE update_id IS NULL
    UNION ALL
    SELECT 'study', * FROM versions
    WHERE update_id IS NULL AND in_study AND trade_date < DATE '2024-12-15'
    UNION ALL
    SELECT 'feed', * FROM versions WHERE update_id IS NOT NULL
    UNION ALL
    SELECT 'market with feed', * FROM versions
    UNION ALL
    SELECT 'study with feed', * FROM versions WHERE in_study
),
winners AS NOT MATERIALIZED (
    SELECT
        scope, ticker, replace(ticker, '.BO', '') AS company, trade_date,
        if(isfinite(open_price), open_price, NULL) AS open_price,
        if(isfinite(high_price), high_price, NULL) AS high_price,
        if(isfinite(low_price), low_price, NULL) AS low_price,
        if(isfinite(close_price), close_price, NULL) AS close_price,
        if(isfinite(adj_close), adj_close, NULL) AS adj_close,
        volume, fetched_at, update_id
    FROM scoped
    QUALIFY 1 = row_number() OVER (
        PARTITION BY scope, ticker, trade_date ORDER BY fetched_at DESC, update_id DESC NULLS LAST)
),
enriched AS NOT MATERIALIZED (
    SELECT
        winners.*,
        coalesce(nullif(companies.industry, ''), 'N/A') AS industry,
        coalesce(companies.outstanding_shares, 1) AS outstanding_shares,
        close_price * coalesce(companies.outstanding_shares, 1) AS market_cap,
        max(close_price) OVER last_252 AS high_52w,
        min(close_price) OVER last_252 AS low_52w,
        (try_cast(close_price::VARCHAR AS DECIMAL(28,6)) * 1000000)::HUGEINT AS millionths,
        sum(millionths) OVER last_50 / (count(close_price) OVER last_50 * 1e6) AS sma_50,
        sum(millionths) OVER last_200 / (count(close_price) OVER last_200 * 1e6) AS sma_200
    FROM winners LEFT JOIN companies USING (ticker)
    WINDOW
        last_50 AS (PARTITION BY scope, ticker ORDER BY trade_date ROWS 49 PRECEDING),
        last_200 AS (PARTITION BY scope, ticker ORDER BY trade_date ROWS 199 PRECEDING),
        last_252 AS (PARTITION BY scope, ticker ORDER BY trade_date ROWS 251 PRECEDING)
),
typed AS NOT MATERIALIZED (
    SELECT * REPLACE (
        open_price::VARCHAR::DECIMAL(18,2) AS open_price,
        high_price::VARCHAR::DECIMAL(18,2) AS high_price,
        low_price::VARCHAR::DECIMAL(18,2) AS low_price,
        close_price::VARCHAR::DECIMAL(18,2) AS close_price,
        adj_close::VARCHAR::DECIMAL(18,2) AS adj_close,
        volume::DECIMAL(38,0) AS volume,
        nullif(industry, 'N/A') AS industry,
        market_cap::VARCHAR::DECIMAL(38,0) AS market_cap,
        high_52w::VARCHAR::DECIMAL(18,2) AS high_52w,
        low_52w::VARCHAR::DECIMAL(18,2) AS low_52w,
        sma_50::VARCHAR::DECIMAL(18,2) AS sma_50,
        sma_200::VARCHAR::DECIMAL(18,2) AS sma_200)
    FROM enriched
),
counted AS NOT MATERIALIZED (
    SELECT
        *,
        nullif(open_price * 100, 0)::HUGEINT AS open_cents,
        ((close_price - open_price) * 100)::HUGEINT AS change_cents,
        ((high_price - low_price) * 100)::HUGEINT AS range_cents,
        (sum(close_price) OVER last_10 * 100)::HUGEINT AS frame_cents,
        count(close_price) OVER last_10 AS frame_closes,
        stddev_samp(close_price * 100) OVER last_10 / 100 AS deviation
    FROM typed
    WINDOW last_10 AS (PARTITION BY scope, ticker ORDER BY trade_date ROWS 9 PRECEDING)
),
measured AS NOT MATERIALIZED (
    SELECT
        *,
        close_price - open_price AS daily_change,
        high_price - low_price AS daily_range,
        (sign(change_cents * open_cents)
            * ((2000000 * abs(change_cents) + abs(open_cents)) // (2 * abs(open_cents)))
        )::DECIMAL(24,0) * 0.000100 AS daily_pct_change,
        (sign(range_cents * open_cents)
            * ((2000000 * abs(range_cents) + abs(open_cents)) // (2 * abs(open_cents)))
        )::DECIMAL(24,0) * 0.000100 AS volatility_pct,
        (sign(frame_cents) * ((20000 * abs(frame_cents) + frame_closes) // (2 * frame_closes))
        )::DECIMAL(24,0) * 0.000001 AS band_sma,
        coalesce(deviation, 0) AS band_stddev,
        coalesce(band_sma + 1.5 * deviation, 0) AS upper_band,
        coalesce(band_sma - 1.5 * deviation, 0) AS lower_band,
        CASE
            WHEN frame_closes >= 2 AND close_price > upper_band + 1e-6 THEN 'above'
            WHEN frame_closes >= 2 AND close_price < lower_band - 1e-6 THEN 'below'
        END AS side
    FROM counted
),
bars AS (FROM measured WHERE scope = 'market'),
staged AS (
    SELECT
        company, trade_date, open_price, high_price, low_price, close_price, adj_close, volume,
        industry, market_cap, high_52w, low_52w, sma_50, sma_200
    FROM enriched WHERE scope = 'study'
),
bronze AS (
    SELECT
        trade_date, open_price, high_price, low_price, close_price, adj_close, volume, industry,
        market_cap, high_52w, low_52w, sma_50, sma_200, company
    FROM typed WHERE scope = 'study'
),
cleaned AS NOT MATERIALIZED (
    SELECT
        scope, trade_date, open_price, high_price, low_price, close_price,
        if(adj_close < 0, 0, adj_close) AS adj_close, volume, industry, market_cap, high_52w,
        low_52w, sma_50, sma_200, company, daily_change, daily_pct_change, band_sma, band_stddev,
        upper_band, lower_band, daily_range, volatility_pct
    FROM measured
),
silver AS (SELECT * EXCLUDE (scope) FROM cleaned WHERE scope = 'study'),
-- Mean moves per date, for the whole scope (a null sector) and for each industry in it.
daily_sums AS NOT MATERIALIZED (
    SELECT
        scope, sector, trade_date, count(*) AS ticker_count, sum(volume) AS total_volume,
        count(update_id) > 0 AS refreshed,
        (sum(volatility_pct) * 10000)::HUGEINT AS ranges, count(volatility_pct) AS range_count,
        (sum(daily_pct_change) * 10000)::HUGEINT AS moves, count(daily_pct_change) AS move_count
    FROM (SELECT *, unnest([NULL, coalesce(industry, 'N/A')]) AS sector FROM measured)
    GROUP BY scope, sector, trade_date
),
daily_means AS NOT MATERIALIZED (
    SELECT
        *,
        (sign(ranges) * ((2000000 * abs(ranges) + range_count) // (2 * range_count))
        )::DECIMAL(27,0) * 0.0000000001 AS avg_volatility,
        (sign(moves) * ((2000000 * abs(moves) + move_count) // (2 * move_count))
        )::DECIMAL(27,0) * 0.0000000001 AS avg_daily_change
    FROM daily_sums
),
-- First and last prices per ticker, over its whole history (a null year) and within each year.
spans AS NOT MATERIALIZED (
    SELECT
        scope, ticker, company, industry, trade_year, count(*) AS bar_count,
        min(trade_date) AS first_date, max(trade_date) AS last_date,
        first(open_price ORDER BY trade_date) AS starting_price,
        last(close_price ORDER BY trade_date) AS final_price,
        ((final_price - starting_price) * 100)::HUGEINT AS gain,
        nullif(starting_price * 100, 0)::HUGEINT AS base
    FROM (SELECT *, unnest([NULL, year(trade_date)::INT]) AS trade_year FROM typed)
    GROUP BY scope, ticker, company, industry, trade_year
),
growth AS NOT MATERIALIZED (
    SELECT
        *,
        round((sign(gain * base) * ((2000000 * abs(gain) + abs(base)) // (2 * abs(base)))
        )::DECIMAL(24,0) * 0.0001, 2) AS percent_growth,
        round(1 + percent_growth * 0.01, 2) AS present_value
    FROM spans
),
stakes AS (FROM growth WHERE scope = 'study' AND trade_year IS NULL),
priced_holdings AS (
    SELECT
        holdings.*, entry.trade_date AS entry_date, entry.open_price AS starting_price,
        entry.industry, final_date, final_price,
        ((final_price - entry.open_price) * 100)::HUGEINT AS gain, entry.open_cents AS base
    FROM holdings
    ASOF JOIN (FROM bars WHERE open_price > 0) AS entry
        ON holdings.ticker = entry.ticker AND holdings.bought_on <= entry.trade_date
    JOIN (
        SELECT
            ticker, max(trade_date) AS final_date, arg_max(close_price, trade_date) AS final_price
        FROM bars WHERE close_price IS NOT NULL GROUP BY ticker
    ) AS finish ON finish.ticker = holdings.ticker AND final_date >= entry.trade_date
),
valued_holdings AS (
    SELECT
        *,
        round((sign(gain) * ((2000000 * abs(gain) + base) // (2 * base))
        )::DECIMAL(24,0) * 0.0001, 2) AS percent_growth,
        round(principal * (1 + percent_growth * 0.01), 2) AS present_value
    FROM priced_holdings
),
correlations AS (
    SELECT
        own.ticker, other.ticker AS peer, industry, count(*) AS shared_days,
        corr(own.daily_pct_change, other.daily_pct_change) AS correlation
    FROM bars AS own JOIN bars AS other USING (industry, trade_date)
    WHERE year(trade_date) = 2024 AND own.ticker <> other.ticker
        AND own.daily_pct_change IS NOT NULL AND other.daily_pct_change IS NOT NULL
    GROUP BY own.ticker, other.ticker, industry
    HAVING count(*) >= 60
        AND min(own.daily_pct_change) < max(own.daily_pct_change)
        AND min(other.daily_pct_change) < max(other.daily_pct_change)
),
-- Each delivered file as a list of lines, and each line as a list of unquoted fields.
split_files AS (
    SELECT file_name, [
        [
            if(field LIKE '"%',
                replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'),
                field)
            FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
        ]
        FOR line IN regexp_split_to_array(replace(csv_text, chr(65279), ''), '\r?\n|\r$')
        IF line <> ''
    ] AS lines
    FROM price_files
),
file_texts AS (
    SELECT
        file_name, ticker, company, len(fields) = len(header) AS fits_header,
        [
            if(value IN ('', 'NaN', 'null', 'N/A'), NULL, value)
            FOR value IN [
                fields[list_position(header, label)]
                FOR label IN
                    ['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume', 'Industry']
            ]
        ] AS texts
    FROM (SELECT file_name, lines[1] AS header, unnest(lines[2:]) AS fields FROM split_files)
    JOIN listed USING (file_name)
),
file_lines AS (
    SELECT
        file_name, ticker, company, texts[1] AS date_text,
        if(regexp_full_match(texts[1], '\d{4}-\d\d-\d\d'), try_cast(texts[1] AS DATE), NULL)
            AS trade_date,
        try_cast(texts[2] AS DECIMAL(38,2)) AS open_price,
        try_cast(texts[3] AS DECIMAL(38,2)) AS high_price,
        try_cast(texts[4] AS DECIMAL(38,2)) AS low_price,
        try_cast(texts[5] AS DECIMAL(38,2)) AS close_price,
        try_cast(texts[6] AS DECIMAL(38,2)) AS adj_close,
        try_cast(texts[7] AS DECIMAL(38,0)) AS volume,
        texts[8] AS industry,
        CASE
            WHEN NOT fits_header THEN 'bad_shape'
            WHEN trade_date IS NULL THEN 'bad_date'
            WHEN list_bool_or([
                NOT regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    OR abs(try_cast(value AS DOUBLE)) >= if(place = 6, 1e38, 1e36)
                FOR value, place IN texts[2:7]
            ]) THEN 'bad_number'
            ELSE 'accepted'
        END AS fate
    FROM file_texts
)
