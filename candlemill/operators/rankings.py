"""Best days, biggest movers and largest companies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.names import industry_or_null
from candlemill.functions.returns import percent_change
from candlemill.functions.rounding import to_cents
from candlemill.functions.series import earliness, series_key
from candlemill.operators.layers import with_market_cap
from candlemill.operators.listing import with_company, with_metadata
from candlemill.operators.ordering import with_row_number
from candlemill.operators.rolling import get_latest_long_indicators
from candlemill.schemas import LONG_INDICATORS, conform_to_schema
from candlemill.sources.stored import materialize


def best_day_agg() -> Column:
    """Return an aggregate for the ``trade_date`` and ``daily_pct_change`` of the top-gaining bar.

    Null changes rank last, and ties are broken by the earliest date.
    """
    return F.max(F.struct("daily_pct_change", earliness(), "trade_date"))


def get_best_days(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's bar count and its best day's date and change (see ``best_day_agg``)."""
    best_day = best_day_agg()
    return bars.groupBy(*keys).agg(
        best_day["trade_date"].alias("trade_date"),
        best_day["daily_pct_change"].alias("daily_pct_change"),
        F.count("*").alias("bar_count"),
    )


def build_best_day_report(best_days: DataFrame) -> DataFrame:
    """Report each company's best day, rounding the change to two decimals only after selection."""
    return conform_to_schema(
        best_days,
        "company string, trade_date date, industry string, daily_pct_change decimal(38,2)",
    )


def gain_ranks(bars: DataFrame) -> DataFrame:
    """Rank each company's days from best to worst, using the same ordering as ``get_best_days``."""
    gain_window = Window.partitionBy(series_key(bars)).orderBy(
        F.desc_nulls_last("daily_pct_change"), "trade_date"
    )
    return conform_to_schema(
        bars.withColumn("gain_rank", F.row_number().over(gain_window)),
        "company string, trade_date date, daily_pct_change decimal(38,6), gain_rank int",
    )


def top_movers(bars: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` gainers and losers for each day.

    Spark applies the rank limit within each task before the shuffle, so each window partition
    receives only a few rows per task rather than every ticker.
    """
    change = F.col("daily_pct_change")
    side = F.when(change > 0, "gainer").otherwise("loser")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(change).desc(), "ticker"
    )
    movers = (
        bars.filter(change != 0)
        .withColumn("side", side)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
    )
    return conform_to_schema(
        movers,
        "trade_date date, side string, place int, ticker string, daily_pct_change decimal(38,6)",
    )


def get_largest_by_year(
    bars: DataFrame, companies: DataFrame, count: int = 20
) -> DataFrame:
    """Return each year's top ``count`` tickers by market cap at their last unrounded close.

    ``previous_place`` is the ticker's rank in the prior year's list, or null if it was not on it.
    """
    year_end_closes = (
        bars.filter("close_price IS NOT NULL")
        .groupBy("ticker", F.year("trade_date").alias("trade_year"))
        .agg(
            F.max("trade_date").alias("trade_date"),
            F.max_by("close_price", "trade_date").alias("close_price"),
        )
    )
    market_cap_window = Window.partitionBy("trade_year").orderBy(
        F.desc("market_cap"), "ticker"
    )
    largest = (
        with_market_cap(with_metadata(year_end_closes, companies))
        .withColumn("market_cap", F.col("market_cap").try_cast("decimal(38,0)"))
        .withColumn("place", F.row_number().over(market_cap_window))
        .filter(F.col("place") <= count)
    )
    prior_year_window = (
        Window.partitionBy("ticker").orderBy("trade_year").rangeBetween(-1, -1)
    )
    return conform_to_schema(
        largest.withColumn("previous_place", F.max("place").over(prior_year_window)),
        """trade_year int, place int, ticker string, industry string, trade_date date,
        market_cap decimal(38,0), previous_place int""",
    )


def latest_snapshot(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's latest close, 52-week range position and industry market cap rank.

    Expects unrounded bars. The output values match the bronze layer for the same date.
    """
    indicators = with_company(get_latest_long_indicators(bars))
    bronze_columns = {
        **{name: to_cents(name) for name in ["close_price", *LONG_INDICATORS]},
        "market_cap": F.col("market_cap").try_cast("decimal(38,0)"),
        "industry": industry_or_null(),
    }
    # Ranking samples its input first, so materialize it to avoid evaluating the windows twice.
    latest = materialize(
        with_market_cap(with_metadata(indicators, companies))
        .withColumns(bronze_columns)
        .withColumn(
            "range_pct",
            percent_change("low_52w", "close_price", base="high_52w - low_52w"),
        )
    )
    market_cap_order = [F.desc_nulls_last("market_cap"), "company"]
    return conform_to_schema(
        with_row_number(latest, "size_rank", "industry", market_cap_order),
        """company string, trade_date date, industry string, close_price decimal(38,2),
        market_cap decimal(38,0), high_52w decimal(38,2), low_52w decimal(38,2),
        sma_50 decimal(38,2), sma_200 decimal(38,2), range_pct decimal(38,6), size_rank int""",
    )
