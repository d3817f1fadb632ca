"""Evaluate multiple window sizes and band widths in one pass over each ticker's bars.

Rolling statistics are computed for a single short *subwindow*. Longer windows combine lagged
subwindows: their sum of squares is the within-subwindow sum plus the between-subwindow sum.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.rounding import fast_round, to_scaled_units
from candlemill.functions.series import series_window
from candlemill.operators.bands import closes_above, closes_below
from candlemill.schemas import conform_to_schema


def breakout_counts(
    bars: DataFrame,
    frame_rows: Sequence[int] = (10, 20, 50),
    widths: Sequence[float] = (1.5, 2.0, 2.5),
) -> DataFrame:
    """Count tested closes and breakouts per ticker, window size and band width."""
    subwindow_rows = math.gcd(*frame_rows)
    stats_df = _with_subwindow_stats(bars, subwindow_rows, max(frame_rows))
    for rows in frame_rows:
        stats_df = _with_combined_window_stats(stats_df, subwindow_rows, rows)
    count_exprs = [
        _count_breakouts(rows, float(width)) for rows in frame_rows for width in widths
    ]
    counts = stats_df.groupBy("ticker").agg(F.array(*count_exprs).alias("settings"))
    return conform_to_schema(
        counts.select("ticker", F.inline("settings")),
        """ticker string, window_size int, band_width decimal(38,1), tested bigint,
        above_count bigint, below_count bigint""",
    )


def _with_subwindow_stats(
    bars: DataFrame, subwindow_rows: int, max_window_rows: int
) -> DataFrame:
    """Add ``size_<n>``, ``total_<n>`` and ``variance_<n>``, in cents, for the subwindow at lag n."""
    window = series_window(bars)
    frame = window.rowsBetween(1 - subwindow_rows, Window.currentRow)
    cents = to_scaled_units("close_price", 2)
    current_stats = {
        "size": F.count(cents).over(frame),
        "total": F.sum(cents).over(frame),
        "variance": F.var_pop(cents).over(frame),
    }
    lagged_stats = {
        f"{name}_{lag}": F.coalesce(F.lag(name, lag).over(window), F.lit(0.0))
        for lag in range(0, max_window_rows, subwindow_rows)
        for name in current_stats
    }
    return bars.withColumns(current_stats).withColumns(lagged_stats)


def _with_combined_window_stats(
    stats_df: DataFrame, subwindow_rows: int, rows: int
) -> DataFrame:
    """Add ``mean_<rows>`` and ``deviation_<rows>``, matching the Bollinger band definitions."""

    def sum_subwindows(term: str) -> str:
        return (
            "("
            + " + ".join(term.format(n=lag) for lag in range(0, rows, subwindow_rows))
            + ")"
        )

    within = sum_subwindows("size_{n} * variance_{n}")
    between = sum_subwindows(
        "size_{n} * pow(total_{n} / greatest(size_{n}, 1) - centre, 2)"
    )
    sums = {
        "size": F.expr(sum_subwindows("size_{n}")),
        "total": F.expr(sum_subwindows("total_{n}")),
    }
    statistics = {
        f"mean_{rows}": fast_round("try_divide(total, size * 100)", 6),
        f"deviation_{rows}": F.expr(
            f"sqrt(try_divide({within} + {between}, size - 1)) / 100"
        ),
    }
    with_mean = stats_df.withColumns(sums).withColumn(
        "centre", F.try_divide("total", "size")
    )
    return with_mean.withColumns(statistics)


def _count_breakouts(rows: int, width: float) -> Column:
    """Return a struct of aggregate counts for one window size and band width."""
    mean_col = f"mean_{rows}"
    stddev_col = f"deviation_{rows}"
    band_offset = f"{stddev_col} * {width}d"
    return F.struct(
        F.lit(rows).alias("window_size"),
        F.lit(width).alias("band_width"),
        F.count_if(F.isnotnull("close_price") & F.isnotnull(stddev_col)).alias(
            "tested"
        ),
        F.count_if(closes_above(f"{mean_col} + {band_offset}")).alias("above_count"),
        F.count_if(closes_below(f"{mean_col} - {band_offset}")).alias("below_count"),
    )
