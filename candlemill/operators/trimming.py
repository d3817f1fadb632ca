"""Daily means with iterative outlier removal (sigma clipping)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.returns import PERCENT_PLACES
from candlemill.functions.rounding import divide_half_up, to_scaled_units
from candlemill.sources.stored import IterationCheckpoint, materialize

_UNITS_PER_PERCENT = 10**PERCENT_PLACES

# An outlier must exceed the threshold by a millionth of a percent, so that floating-point error
# never causes a value to be dropped.
_TOLERANCE = 1e-6 * _UNITS_PER_PERCENT


def trimmed_daily_means(bars: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute the mean daily change per date after iteratively removing outliers.

    Outliers lie more than ``deviations`` standard deviations from the remaining values' mean.
    Trimming only narrows the retained range, so the state is a single row per date. Each iteration
    aggregates the dates that still have outliers, and shuffles only partial aggregates.
    """
    if deviations < 1:
        raise ValueError("A limit below one deviation could drop every value")
    units = to_scaled_units("daily_pct_change", PERCENT_PLACES).alias("units")
    values = materialize(bars.select("trade_date", units)).dropna()

    checkpoint = IterationCheckpoint(bars.sparkSession)
    initial_stats = _compute_daily_stats(values).selectExpr(
        "*", "kept_count AS value_count", "0 AS passes"
    )
    stats = checkpoint.replace(initial_stats)
    threshold = F.col("deviation") * deviations + _TOLERANCE
    has_outlier = F.expr("greatest(highest - mean, mean - lowest)") > threshold
    is_inlier = F.expr("units BETWEEN lowest AND highest") & (
        F.expr("abs(units - mean)") <= threshold
    )
    while stats.filter(has_outlier).count():
        # Safe to broadcast: there is only one row per date.
        inliers = values.join(
            F.broadcast(stats.filter(has_outlier)), "trade_date"
        ).filter(is_inlier)
        updated = _compute_daily_stats(inliers, "value_count", "passes + 1 AS passes")
        stats = checkpoint.replace(
            stats.filter(~has_outlier).unionByName(updated).hint("rebalance")
        )

    total_units = F.col("kept_units").try_cast("decimal(38,0)")
    mean = divide_half_up(
        total_units, F.col("kept_count") * _UNITS_PER_PERCENT, places=10
    )
    return stats.select(
        "trade_date",
        "kept_count",
        F.expr("value_count - kept_count AS dropped_count"),
        F.col("passes").alias("round_count"),
        mean.try_cast("decimal(38,10)").alias("avg_daily_change"),
    )


def _compute_daily_stats(values: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Compute the min, max, count, sum, mean and sample standard deviation per date.

    ``passthrough_exprs`` are SQL expressions, constant per date, to include in the result. Spark
    computes variance around a running mean, avoiding catastrophic cancellation for large, nearly
    equal values.
    """
    return values.groupBy("trade_date", *map(F.expr, passthrough_exprs)).agg(
        F.expr("min(units) AS lowest"),
        F.expr("max(units) AS highest"),
        F.expr("count(*) AS kept_count"),
        F.expr("sum(units) AS kept_units"),
        # Clamp the mean to [min, max]; rounding can push it out of range for huge, equal values.
        F.expr("least(greatest(avg(units), min(units)), max(units)) AS mean"),
        F.expr("coalesce(stddev_samp(units), 0) AS deviation"),
    )
