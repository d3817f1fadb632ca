WITH
falls AS (
    SELECT
        ticker, trade_date, close_price,
        max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak_close
    FROM bars
    WHERE close_price > 0
),
worst AS (
    SELECT
        *, (peak_close * 100)::HUGEINT AS peak, peak - (close_price * 100)::HUGEINT AS fall,
        ((2000000 * fall + peak) // (2 * peak))::DECIMAL(24,0) * 0.000100 AS drawdown_pct
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown_pct DESC, trade_date) = 1
)
SELECT
    ticker, drawdown_pct,
    min(falls.trade_date) FILTER (falls.close_price = worst.peak_close) AS peak_date,
    worst.peak_close, worst.trade_date AS trough_date, worst.close_price AS trough_close,
    min(falls.trade_date) FILTER (
        drawdown_pct > 0 AND falls.trade_date > worst.trade_date
        AND falls.close_price >= worst.peak_close
    ) AS recovery_date
FROM worst JOIN falls USING (ticker)
GROUP BY ALL
