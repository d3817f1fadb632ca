"""Market-wide time series with one row per trading date.

These series have at most a few thousand rows regardless of the number of tickers, so they are safe
to broadcast and to process in an unpartitioned window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.returns import mean_percent
from candlemill.functions.series import series_window, cumulative_window
from candlemill.schemas import conform_to_schema

AVERAGES_SCHEMA = "avg_volatility decimal(38,10), avg_daily_change decimal(38,10)"


def compute_average_moves(
    bars: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the bar count and the unweighted means of volatility and daily change per group."""
    return bars.groupBy(*keys).agg(
        F.count("*").alias("ticker_count"),
        mean_percent("volatility_pct").alias("avg_volatility"),
        mean_percent("daily_pct_change").alias("avg_daily_change"),
        *extra_aggs,
    )


def daily_averages(bars: DataFrame) -> DataFrame:
    """Compute the market's mean volatility and mean change per date, sorted by date."""
    averages = compute_average_moves(bars, ["trade_date"])
    return conform_to_schema(averages, f"trade_date date, {AVERAGES_SCHEMA}").orderBy(
        "trade_date"
    )


def compute_industry_averages(bars: DataFrame) -> DataFrame:
    """Compute daily averages and total volume per industry from bars enriched with metadata."""
    volume = F.sum(F.col("volume").cast("decimal(19,0)")).alias("total_volume")
    return conform_to_schema(
        compute_average_moves(bars, ["industry", "trade_date"], volume),
        f"""industry string, trade_date date, ticker_count bigint, {AVERAGES_SCHEMA},
        total_volume decimal(38,0)""",
    )


def breadth(bronze: DataFrame) -> DataFrame:
    """Count daily advancers, decliners, 52-week highs and lows, and closes above the 200-day SMA."""
    conditions = {
        "advancing": "close_price > open_price",
        "declining": "close_price < open_price",
        "at_high": "close_price = high_52w",
        "at_low": "close_price = low_52w",
        "above_sma_200": "close_price > sma_200",
    }
    counts = [
        F.count_if(F.expr(condition)).alias(name)
        for name, condition in conditions.items()
    ]
    return bronze.groupBy("trade_date").agg(
        F.count("*").alias("company_count"), *counts
    )


def cap_weighted_index(bars: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a chain-linked, market-cap-weighted index from bars enriched with metadata.

    Each day's constituents are compared with their own previous closes, so new listings and halted
    tickers do not move the index.
    """
    shares = F.col("outstanding_shares")
    constituents = (
        bars.filter("close_price > 0 AND outstanding_shares > 0")
        .withColumn("previous_close", F.lag("close_price").over(series_window(bars)))
        .filter("previous_close IS NOT NULL")
    )
    factor = F.sum(shares * F.col("close_price")) / F.sum(
        shares * F.col("previous_close")
    )
    daily_factors = constituents.groupBy("trade_date").agg(
        F.count("*").alias("member_count"), factor.alias("day_factor")
    )
    cumulative_factor = F.product("day_factor").over(
        cumulative_window(Window.orderBy("trade_date"))
    )
    return daily_factors.withColumn("index_level", cumulative_factor * base_level)


def portfolio_value_history(bars: DataFrame) -> DataFrame:
    """Compute the daily value of a portfolio investing one unit per ticker at its first valid open.

    A position's value carries forward through gaps and past its last bar. To avoid forward-filling
    every ticker on every date, the total is a running sum of each bar's change in position value.
    """
    window = series_window(bars)
    entry = F.first(
        F.expr("if(open_price > 0 AND close_price > 0, open_price, null)"), True
    )
    close = F.last(F.expr("if(close_price > 0, close_price, null)"), True)
    value = close.over(cumulative_window(window)).cast("double") / entry.over(
        cumulative_window(window)
    )

    # Integer parts cancel exactly, so a bad price spike leaves no rounding error on later dates.
    parts = {
        "stakes": F.expr("int(worth IS NOT NULL)"),
        "whole": F.expr("coalesce(rint(worth), 0)"),
        "fraction": F.expr("coalesce(worth - rint(worth), 0)"),
    }
    deltas = {
        name: part - F.lag(part, 1, 0).over(window) for name, part in parts.items()
    }
    daily_deltas = (
        bars.withColumn("worth", value)
        .withColumns(deltas)
        .groupBy("trade_date")
        .agg(*[F.sum(name).alias(name) for name in parts])
    )
    totals = {
        name: F.sum(name).over(cumulative_window(Window.orderBy("trade_date")))
        for name in parts
    }
    return daily_deltas.select(
        "trade_date",
        totals["stakes"].alias("stake_count"),
        (totals["whole"] + totals["fraction"]).alias("portfolio_value"),
    ).filter("stake_count > 0")


def betas(bars: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute each ticker's beta and correlation against the market's mean daily change."""
    changes = bars.filter("daily_pct_change IS NOT NULL")
    market = changes.groupBy("trade_date").agg(
        mean_percent("daily_pct_change").cast("double").alias("market_change")
    )
    stock_col = "daily_pct_change"
    market_col = "market_change"
    covariance = F.covar_pop(stock_col, market_col)
    market_varies = F.min(market_col) < F.max(market_col)
    stock_varies = F.min(stock_col) < F.max(stock_col)
    beta = F.when(
        stock_varies, F.try_divide(covariance, F.var_pop(market_col))
    ).otherwise(0.0)
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop(stock_col) * F.var_pop(market_col))
    )
    return (
        changes.join(F.broadcast(market), "trade_date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("day_count"),
            F.when(market_varies, beta).alias("beta"),
            F.when(market_varies & stock_varies, correlation).alias("correlation"),
        )
        .filter(F.col("day_count") >= min_days)
    )
