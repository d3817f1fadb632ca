"""Portfolio risk by historical simulation over the trading days of a past year."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.returns import PERCENT_PLACES
from candlemill.functions.rounding import divide_half_up
from candlemill.operators.groups import salted_left_join, with_group_size
from candlemill.operators.vectors import build_change_vectors
from candlemill.period import Period
from candlemill.schemas import conform_to_schema
from candlemill.sources.stored import materialize

POSITIONS_PER_PART = 10_000

_UNITS_PER_WHOLE = 100 * 10**PERCENT_PLACES


def compute_value_at_risk(
    positions: DataFrame,
    bars: DataFrame,
    year: int,
    tail_percent: int = 5,
    positions_per_bucket: int = POSITIONS_PER_PART,
) -> DataFrame:
    """The worst days for each portfolio in ``positions(portfolio_id, ticker, present_value)``.

    Every trading date of the year is a scenario, in which a position moves as its ticker did from
    open to close, or not at all if that is unknown. The *tail* is the worst ``tail_percent`` of the
    scenarios, rounded up, with earlier dates first in a tie. ``value_at_risk`` is its smallest loss
    and ``expected_shortfall`` its mean. Gains are negative losses. Without scenarios, all is null.
    """
    if not 0 < tail_percent <= 100:
        raise ValueError("The tail must be a percentage above zero")
    positions = materialize(positions)
    portfolios = positions.groupBy("portfolio_id").agg(
        _sum_or_null_on_overflow("present_value")
    )
    year_bars = bars.filter(Period.of_year(year).covers())
    (days,) = year_bars.agg(F.collect_set(F.dayofyear("trade_date") - 1)).first()
    tail_days = math.ceil(len(days) * tail_percent / 100)

    scenario_day = F.explode(F.lit(days).cast("array<int>")).alias("day")
    zero_gains = portfolios.select("portfolio_id", scenario_day, F.lit(0).alias("gain"))
    gains = _compute_scenario_gains(
        positions, build_change_vectors(bars, year, min_days=1), positions_per_bucket
    )
    loss_window = Window.partitionBy("portfolio_id").orderBy(F.desc("loss"), "day")
    tail_metrics = (
        gains.union(zero_gains)
        .repartition("portfolio_id")
        .groupBy("portfolio_id", "day")
        .agg(_sum_or_null_on_overflow("gain"))
        .withColumn(
            "loss", divide_half_up(-F.col("gain"), F.lit(_UNITS_PER_WHOLE), places=2)
        )
        .withColumn("place", F.row_number().over(loss_window))
        .filter(F.col("place") <= tail_days)
        .groupBy("portfolio_id")
        .agg(
            F.date_add(F.lit(date(year, 1, 1)), F.min_by("day", "place")).alias(
                "worst_date"
            ),
            F.max("loss").alias("worst_loss"),
            F.min("loss").alias("value_at_risk"),
            divide_half_up(F.try_sum("loss"), F.count("loss"), 2).alias(
                "expected_shortfall"
            ),
        )
    )
    return conform_to_schema(
        portfolios.join(tail_metrics, "portfolio_id", "left"),
        """portfolio_id bigint, present_value decimal(38,2), worst_date date,
        worst_loss decimal(38,2), value_at_risk decimal(38,2), expected_shortfall decimal(38,2)""",
    )


def _compute_scenario_gains(
    positions: DataFrame, vectors: DataFrame, positions_per_bucket: int
) -> DataFrame:
    """Compute the exact ``gain`` per portfolio bucket and ``day``, in millionths.

    Each position is shuffled with its ticker's yearly vector, which is exploded into daily rows
    only in the task that sums them. To limit skew, large portfolios are split into hash buckets
    (``part``) and hot tickers are salted.
    """
    with_counts = with_group_size(
        positions, "position_count", "ticker", ["portfolio_id"]
    )
    bucket = F.pmod(
        F.xxhash64("ticker"), F.ceil(F.col("position_count") / positions_per_bucket)
    )
    return (
        salted_left_join(
            with_counts.withColumn("part", bucket), vectors, "ticker", "portfolio_id"
        )
        .repartition("portfolio_id", "part")
        .selectExpr("*", "inline(arrays_zip(days, changes)) AS (day, change)")
        .withColumn(
            "gain", F.try_multiply("present_value", F.col("change").try_cast("bigint"))
        )
        .groupBy("portfolio_id", "part", "day")
        .agg(_sum_or_null_on_overflow("gain"))
        .drop("part")
    )


def _sum_or_null_on_overflow(column: str) -> Column:
    """Sum ``column`` under the same name; null if the sum overflows or any input is null.

    This propagates nulls produced by upstream overflows.
    """
    return F.expr(
        f"if(count({column}) = count(*), try_sum({column}), null) AS {column}"
    )
