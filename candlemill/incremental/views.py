"""Incrementally maintained views over the stored bars.

Each view recomputes affected rows with the same operators as the batch jobs, so it always matches
a full rebuild.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.defaults import BAND_ROWS, LONG_AVERAGE_ROWS, ROWS_PER_YEAR
from candlemill.incremental.bar_store import (
    HISTORY_VERSION,
    BarChanges,
    IncrementalView,
)
from candlemill.operators.bands import breakout_side, with_raw_bands
from candlemill.operators.bars import round_to_cents, with_daily_moves
from candlemill.operators.layers import to_bronze, to_silver, to_staged
from candlemill.operators.listing import filter_by_tickers
from candlemill.operators.market import AVERAGES_SCHEMA, compute_average_moves
from candlemill.operators.rankings import get_best_days
from candlemill.operators.rolling import with_long_indicators
from candlemill.operators.tables import stack_by_name
from candlemill.schemas import BAR_KEY, LAYER_KEY, SILVER_SCHEMA

_MAX_WINDOW_ROWS = max(ROWS_PER_YEAR, LONG_AVERAGE_ROWS, BAND_ROWS)
_AFFECTED_FEED_BARS = f"affected AND version > {HISTORY_VERSION}"


def silver(companies: DataFrame) -> IncrementalView:
    """Define the silver view. A changed close affects later rows within the longest window."""

    def recompute(changes: BarChanges) -> DataFrame:
        staged = to_staged(changes.around_changes(_MAX_WINDOW_ROWS), companies)
        return to_silver(to_bronze(staged)).filter("affected")

    return IncrementalView("silver", SILVER_SCHEMA, LAYER_KEY, recompute)


def market_averages() -> IncrementalView:
    """Define a view of mean volatility and change per date, flagging dates with updated bars."""

    def recompute(changes: BarChanges) -> DataFrame:
        bars = _with_rounded_daily_moves(changes.of_changed_dates())
        return compute_average_moves(
            bars, ["trade_date"], F.expr("count(update_id) > 0 AS refreshed")
        )

    schema = (
        f"trade_date date, ticker_count bigint, {AVERAGES_SCHEMA}, refreshed boolean"
    )
    return IncrementalView("market_averages", schema, ["trade_date"], recompute)


def best_days() -> IncrementalView:
    """Define a view of each ticker's best day, with its unrounded percentage change.

    Changed bars are compared with the stored best day. A ticker's full history is reread only if
    the bar for that day was itself corrected.
    """

    def recompute(changes: BarChanges) -> DataFrame:
        if changes.changed is None:
            return get_best_days(
                _with_rounded_daily_moves(changes.table.read()), ["ticker"]
            )
        changed = changes.changed
        stored = changes.earlier.read(lambda df: filter_by_tickers(df, changed))
        candidates = [
            stored.join(changed, BAR_KEY, "left_anti"),
            _with_rounded_daily_moves(changed),
            _with_rounded_daily_moves(
                changes.histories_of(stored.join(changed, BAR_KEY, "left_semi"))
            ),
        ]
        best_days_df = get_best_days(stack_by_name(candidates), ["ticker"]).drop(
            "bar_count"
        )
        counts = stack_by_name(
            [stored, changed.selectExpr("ticker", "bigint(is_new) AS bar_count")]
        )
        totals = counts.groupBy("ticker").agg(F.sum("bar_count").alias("bar_count"))
        return best_days_df.join(totals, "ticker")

    schema = "ticker string, trade_date date, daily_pct_change double, bar_count bigint"
    return IncrementalView("best_days", schema, ["ticker"], recompute)


def feed_indicators() -> IncrementalView:
    """Define a view of the 52-week range and moving averages for bars seen in the feed."""

    def recompute(changes: BarChanges) -> DataFrame:
        bars = with_long_indicators(changes.around_changes(_MAX_WINDOW_ROWS))
        return bars.filter(_AFFECTED_FEED_BARS)

    schema = """
        ticker string, trade_date date, close_price decimal(38,2), high_52w decimal(38,2),
        low_52w decimal(38,2), sma_50 decimal(38,2), sma_200 decimal(38,2)"""
    return IncrementalView(
        "indicators", schema, BAR_KEY, recompute, covers_history=False
    )


def band_alerts() -> IncrementalView:
    """Define a view of feed bars that close outside a band, deleting alerts that no longer hold."""

    def recompute(changes: BarChanges) -> DataFrame:
        return (
            with_raw_bands(round_to_cents(changes.around_changes(BAND_ROWS)))
            .filter(_AFFECTED_FEED_BARS)
            .withColumn("side", breakout_side())
            .withColumn(
                "band_value", F.expr("if(side = 'above', upper_band, lower_band)")
            )
        )

    schema = """
        ticker string, trade_date date, side string, close_price decimal(38,2),
        band_sma decimal(38,6), band_value double"""
    return IncrementalView(
        "alerts", schema, BAR_KEY, recompute, "side IS NULL", covers_history=False
    )


def _with_rounded_daily_moves(bars: DataFrame) -> DataFrame:
    return with_daily_moves(round_to_cents(bars))
