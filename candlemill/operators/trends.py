"""What each ticker's history shows over the long run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.defaults import BENCHMARK_RATE
from candlemill.functions.returns import percent_change, years_between
from candlemill.functions.series import earliness, series_window, cumulative_window
from candlemill.schemas import conform_to_schema


def sma_crossovers(bronze: DataFrame) -> DataFrame:
    """The bars on which the short average ends up on the other side of the long one.

    Bars on which the two are equal decide nothing, so a touch without a crossing is not reported.
    """
    crossings = (
        bronze.filter("sma_50 <> sma_200")
        .withColumn("direction", F.expr("if(sma_50 > sma_200, 'up', 'down')"))
        .withColumn("previous", F.lag("direction").over(series_window(bronze)))
        .filter("direction <> previous")
    )
    return conform_to_schema(
        crossings,
        """company string, trade_date date, direction string, close_price decimal(38,2),
        sma_50 decimal(38,2), sma_200 decimal(38,2)""",
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and calendar month. Every part of it skips null days."""
    months = bars.groupBy(
        "ticker", F.trunc("trade_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("bar_count"),
        F.min_by("open_price", _date_if("open_price IS NOT NULL")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", _date_if("close_price IS NOT NULL")).alias(
            "close_price"
        ),
        F.sum(F.col("volume").cast("decimal(19,0)")).alias("volume"),
    )
    return conform_to_schema(
        months.withColumn(
            "pct_change", percent_change("open_price", "close_price", "open_price")
        ),
        """ticker string, month_start date, bar_count bigint, open_price decimal(38,2),
        high_price decimal(38,2), low_price decimal(38,2), close_price decimal(38,2),
        volume decimal(38,0), pct_change decimal(38,6)""",
    )


def growth_vs_yardstick(
    bars: DataFrame, rate: float = BENCHMARK_RATE, min_days: int = 365
) -> DataFrame:
    """Each ticker's growth per year, beside a fixed rate over the same span.

    The span runs from the first positive open to the last positive close. Spans under
    ``min_days`` are left out, because annualizing them magnifies chance.
    """
    opened = _date_if("open_price > 0")
    closed = _date_if("close_price > 0")
    multiple = F.max_by("close_price", closed).cast("double") / F.min_by(
        "open_price", opened
    )
    spans = bars.groupBy("ticker").agg(
        F.min(opened).alias("start_date"),
        F.max(closed).alias("end_date"),
        multiple.alias("growth_multiple"),
    )
    years = years_between("start_date", "end_date")
    yardstick = F.pow(F.lit(1 + rate), years)
    return spans.filter(F.datediff("end_date", "start_date") >= min_days).select(
        "ticker",
        "start_date",
        "end_date",
        years.alias("years_held"),
        "growth_multiple",
        F.pow("growth_multiple", F.try_divide(F.lit(1), years)).alias("annual_factor"),
        yardstick.alias("yardstick_multiple"),
        (F.col("growth_multiple") > yardstick).alias("beats_yardstick"),
    )


def trend_fits(bars: DataFrame, min_bars: int = 30) -> DataFrame:
    """Fit a line to the logarithm of each ticker's positive closes, by least squares.

    The fit needs only means and covariances, so tasks reduce their bars before the shuffle.
    """
    time = years_between(F.expr("DATE '2000-01-01'"), "trade_date")
    log_close = F.log("close_price")
    moves = F.min("close_price") < F.max("close_price")
    slope = F.when(moves, F.regr_slope(log_close, time)).otherwise(0.0)

    def fitted(moment: Column) -> Column:
        return F.exp(F.avg(log_close) + slope * (moment - F.avg(time)))

    return (
        bars.filter("close_price > 0")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bar_count"),
            F.exp(slope).alias("annual_factor"),
            fitted(F.min(time)).alias("fitted_start"),
            fitted(F.max(time)).alias("fitted_end"),
        )
        .filter(F.col("bar_count") >= min_bars)
    )


def max_drawdowns(bars: DataFrame) -> DataFrame:
    """Each ticker's deepest fall below an earlier positive close, and the day it was made good."""
    fall = F.struct(
        percent_change("close_price", "peak_close", base="peak_close").alias(
            "drawdown_pct"
        ),
        earliness().alias("earliness"),
        F.col("trade_date").alias("trough_date"),
        F.col("close_price").alias("trough_close"),
        "peak_close",
    )
    against_worst = (
        bars.filter("close_price > 0")
        .withColumn(
            "peak_close",
            F.max("close_price").over(cumulative_window(series_window(bars))),
        )
        .withColumn("worst", F.max(fall).over(Window.partitionBy("ticker")))
        .select("ticker", "trade_date", "close_price", "worst.*")
    )
    recovered = (
        "drawdown_pct > 0 AND trade_date > trough_date AND close_price >= peak_close"
    )
    per_ticker = ["ticker", "drawdown_pct", "peak_close", "trough_date", "trough_close"]
    worst = against_worst.groupBy(*per_ticker).agg(
        F.min(_date_if("close_price = peak_close")).alias("peak_date"),
        F.min(_date_if(recovered)).alias("recovery_date"),
    )
    return conform_to_schema(
        worst,
        """ticker string, drawdown_pct decimal(38,6), peak_date date, peak_close decimal(38,2),
        trough_date date, trough_close decimal(38,2), recovery_date date""",
    )


def _date_if(condition: str) -> Column:
    """The bar's date if a condition holds, else null, which aggregates skip."""
    return F.expr(f"if({condition}, trade_date, null)")
