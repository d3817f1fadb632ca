SELECT *, 100 * product(day_factor) OVER (ORDER BY trade_date) AS index_level
FROM (
    SELECT trade_date, count(*) AS member_count, sum(cap) / sum(previous_cap) AS day_factor
    FROM (
        SELECT
            trade_date, close_price::DOUBLE * outstanding_shares AS cap,
            lag(cap) OVER (PARTITION BY ticker ORDER BY trade_date) AS previous_cap
        FROM bars
        WHERE close_price > 0 AND outstanding_shares > 0
    )
    WHERE previous_cap IS NOT NULL
    GROUP BY trade_date
)
