"""Approximate market-wide statistics from fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.bars import filter_valid_keys
from candlemill.schemas import conform_to_schema

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_move_quantiles(bars: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate yearly change and volatility quantiles, with rank error at most ``1 / accuracy``."""
    metrics = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.count(column).alias("value_count"),
            F.percentile_approx(column, list(QUANTILES.values()), accuracy).alias(
                "estimates"
            ),
        )
        for metric, column in (
            ("change", "daily_pct_change"),
            ("volatility", "volatility_pct"),
        )
    ]
    yearly_quantiles = (
        bars.groupBy(F.year("trade_date").alias("trade_year"))
        .agg(F.array(*metrics).alias("metrics"))
        .select("trade_year", F.inline("metrics"))
        .filter("value_count > 0")
        .withColumns({name: F.get("estimates", i) for i, name in enumerate(QUANTILES)})
    )
    quantile_ddl = ", ".join(f"{name} decimal(38,6)" for name in QUANTILES)
    return conform_to_schema(
        yearly_quantiles,
        f"trade_year int, metric string, value_count bigint, {quantile_ddl}",
    )


def estimate_coverage_counts(price_bars: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per month, per year and overall.

    Only monthly sketches are built from the rows; they are merged for the yearly and total counts.
    """
    monthly_sketches = (
        filter_valid_keys(price_bars)
        .groupBy(F.trunc("trade_date", "month").alias("month"))
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            F.hll_sketch_agg(F.xxhash64("ticker", "trade_date"), _SKETCH_BITS).alias(
                "bars"
            ),
        )
    )
    rollup_keys = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("span", F.explode(rollup_keys))
        .groupBy("span")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("ticker_count"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_count"),
        )
    )
