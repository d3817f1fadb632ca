"""Streaming jobs that maintain tables from a feed of partial, final and corrected bars.

A stream seeded from the historical downloads fails on resume if those downloads have changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.datasets import Datasets
from candlemill.incremental import views
from candlemill.incremental.bar_store import BarStore, IncrementalView
from candlemill.operators import growth
from candlemill.operators.bars import filter_valid_keys, get_rejected_updates
from candlemill.operators.listing import filter_by_tickers
from candlemill.schemas import (
    BAR_KEY,
    BAR_VALUES,
    REJECTED_UPDATES_SCHEMA,
    conform_to_schema,
)
from candlemill.sources.folders import job_folder
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.progress import pin_input
from candlemill.sources.stored import BatchLog
from candlemill.streaming.redeliveries import SeenUpdates
from candlemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_ENDPOINT_TYPE = """struct<
    order: int, fetched_at: timestamp_ntz, update_id: bigint, trade_date: date, price: double>"""
_STORED_VALUES_SCHEMA = f"""
    ticker string, first_date date, last_date date, {growth.STAKE_SCHEMA},
    first_bar {_ENDPOINT_TYPE}, last_bar {_ENDPOINT_TYPE}"""


def stream_bars_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the feed into a table that holds the latest version of each bar."""
    folder = job_folder(spark, output_dir, "stream_bars_upsert")
    bar_store = _run_feed_upserts(Datasets(spark, data_dir), folder, pace)
    return bar_store.read().select(*BAR_KEY, *BAR_VALUES, "fetched_at", "update_id")


def stream_market_daily_avg(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the feed's mean volatility and change per date, using each bar's latest version."""
    folder = job_folder(spark, output_dir, "stream_market_daily_avg")
    view = views.market_averages()
    bar_store = _run_feed_upserts(Datasets(spark, data_dir), folder, pace, view)
    return bar_store.read_view(view).drop("refreshed")


def stream_best_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each ticker's best day in the feed, even when a correction lowers the maximum."""
    folder = job_folder(spark, output_dir, "stream_best_day")
    view = views.best_days()
    return conform_to_schema(
        _run_feed_upserts(Datasets(spark, data_dir), folder, pace, view).read_view(
            view
        ),
        "ticker string, trade_date date, daily_pct_change decimal(38,2), bar_count bigint",
    )


def stream_rolling_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the feed's 52-week range and moving averages, seeded from the historical bars."""
    folder = job_folder(spark, output_dir, "stream_rolling_indicators")
    view = views.feed_indicators()
    bar_store = _run_feed_upserts(
        Datasets(spark, data_dir), folder, pace, view, from_history=True
    )
    return bar_store.read_view(view)


def stream_band_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert when a feed bar closes outside its bands; retract it if later invalidated."""
    folder = job_folder(spark, output_dir, "stream_band_alerts")
    view = views.band_alerts()
    bar_store = _run_feed_upserts(
        Datasets(spark, data_dir), folder, pace, view, from_history=True
    )
    return bar_store.read_view(view)


def stream_present_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the value of one unit invested per ticker as the feed extends and corrects history.

    The value depends only on a ticker's first and last bars, so only those two are stored with it.
    """
    datasets = Datasets(spark, data_dir)
    folder = job_folder(spark, output_dir, "stream_present_value")
    pin_input(folder, datasets, "price_bars")
    present_values = KeyedTable(
        spark, f"{folder}/present_values", _STORED_VALUES_SCHEMA, ["ticker"]
    )
    history = datasets.price_bars.withColumn("update_id", F.lit(None).cast("bigint"))
    present_values.upsert(_with_valuation(_get_endpoints(history)), version=0)

    def update_present_values(updates: DataFrame, batch_id: int) -> None:
        incoming = _get_endpoints(updates)
        existing = present_values.read(
            lambda rows: filter_by_tickers(rows, incoming)
        ).select(*incoming.columns)
        endpoint_aggs = [
            F.max(column).alias(column) for column in ("first_bar", "last_bar")
        ]
        endpoints = existing.union(incoming).groupBy("ticker").agg(*endpoint_aggs)
        present_values.upsert(_with_valuation(endpoints), version=batch_id + 1)

    run_stream(
        datasets.stream("bar_updates", pace.files_per_batch),
        folder,
        pace,
        update_present_values,
    )
    return present_values.read().drop("first_bar", "last_bar")


def _run_feed_upserts(
    datasets: Datasets,
    folder: str,
    pace: TriggerConfig,
    view: IncrementalView | None = None,
    from_history: bool = False,
) -> BarStore:
    """Upsert the feed into a bar store, refreshing ``view``, if given, after each batch."""
    bar_store = BarStore(datasets.spark, folder)
    quarantine = BatchLog(
        datasets.spark, f"{folder}/quarantine", REJECTED_UPDATES_SCHEMA
    )
    quarantined_ids = SeenUpdates(datasets.spark, folder)
    if from_history:
        pin_input(folder, datasets, "price_bars")
        bar_store.seed(datasets.histories)

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        quarantine.append(
            quarantined_ids.first_arrivals(get_rejected_updates(updates), batch_id),
            batch_id,
        )
        bar_store.merge(updates)
        if view is not None:
            bar_store.refresh(view)

    run_stream(
        datasets.stream("bar_updates", pace.files_per_batch), folder, pace, upsert_batch
    )
    return bar_store


def _get_endpoints(bar_versions: DataFrame) -> DataFrame:
    return growth.get_endpoints(
        filter_valid_keys(bar_versions),
        ["ticker"],
        precedence=["fetched_at", "update_id"],
    )


def _with_valuation(endpoints: DataFrame) -> DataFrame:
    return growth.with_present_value(growth.compute_growth(endpoints))
