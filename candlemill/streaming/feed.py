"""Streaming jobs that ingest the bar update feed and monitor its data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.names import industry_or_null
from candlemill.operators.bars import filter_valid_keys, get_rejected_updates
from candlemill.operators.groups import salted_left_join
from candlemill.operators.layers import with_market_cap
from candlemill.operators.listing import with_company, with_metadata
from candlemill.operators.tables import stack_by_name
from candlemill.schemas import REJECTED_UPDATES_SCHEMA, TYPED_VALUES_SCHEMA
from candlemill.sources.folders import job_folder
from candlemill.sources.inputs import InputTables
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.stored import BatchLog, materialize
from candlemill.streaming.redeliveries import SeenUpdates
from candlemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_UPDATE_LOG_SCHEMA = f"""
    update_id bigint, company string, trade_date date, {TYPED_VALUES_SCHEMA}, industry string,
    market_cap decimal(38,0), fetched_at timestamp_ntz"""

# Maps each hourly metric to the SQL predicate for the updates it counts.
_METRIC_CONDITIONS = {
    "updates": "true",
    "unusable": "ticker IS NULL OR trade_date IS NULL",
    "backdated": "trade_date < date(fetched_at)",
    "missing_close": "close_price IS NULL OR isnan(close_price)",
    "negative_adj_close": "adj_close < 0",
}
_COUNT_COLUMNS = ["deliveries", *_METRIC_CONDITIONS]
_HOURLY_COUNTS_SCHEMA = "hour_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)

# Built from the date and hour because date_trunc would convert through the session time zone.
_HOUR_START = (
    "to_timestamp_ntz(date(fetched_at)) + make_dt_interval(0, hour(fetched_at))"
)


def stream_bar_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate, validate, enrich and cast feed updates, then append them to the update log.

    Updates without a date or a listed ticker go to ``quarantine`` with a rejection reason. The
    ticker universe and company metadata are snapshotted at the start of the run.
    """
    tables = InputTables(spark, data_dir)
    folder = job_folder(spark, output_dir, "stream_bar_ingest")
    update_log = BatchLog(spark, f"{folder}/updates", _UPDATE_LOG_SCHEMA)
    quarantine = BatchLog(spark, f"{folder}/quarantine", REJECTED_UPDATES_SCHEMA)
    seen_updates = SeenUpdates(spark, folder)
    listed_companies = materialize(
        with_metadata(with_company(tables.universe), tables.companies)
    )

    def ingest_batch(updates: DataFrame, batch_id: int) -> None:
        new_updates = seen_updates.first_arrivals(updates, batch_id)
        enriched = materialize(
            salted_left_join(
                new_updates, listed_companies, "ticker", spread_by="update_id"
            )
        )
        unlisted = (
            filter_valid_keys(enriched)
            .filter("company IS NULL")
            .selectExpr("*", "'unlisted' reason")
        )
        quarantine.append(
            get_rejected_updates(enriched).unionByName(unlisted), batch_id
        )
        valid_updates = with_market_cap(
            filter_valid_keys(enriched).filter("company IS NOT NULL")
        )
        update_log.append(
            valid_updates.withColumn("industry", industry_or_null()), batch_id
        )

    run_stream(
        tables.stream("bar_updates", pace.files_per_batch), folder, pace, ingest_batch
    )
    return update_log.read()


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count the feed's deliveries, distinct updates and data quality issues per fetch hour."""
    folder = job_folder(spark, output_dir, "stream_feed_health")
    seen_updates = SeenUpdates(spark, folder)
    hourly_counts = KeyedTable(
        spark, f"{folder}/hourly_counts", _HOURLY_COUNTS_SCHEMA, ["hour_start"]
    )

    def update_hourly_counts(updates: DataFrame, batch_id: int) -> None:
        updates_with_hour = updates.withColumn("hour_start", F.expr(_HOUR_START))
        new_updates = seen_updates.first_arrivals(updates_with_hour, batch_id)

        delivery_counts = updates_with_hour.groupBy("hour_start").agg(
            F.count("*").alias("deliveries")
        )
        metric_counts = new_updates.groupBy("hour_start").agg(
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _METRIC_CONDITIONS.items()
            ]
        )
        existing_counts = hourly_counts.read().join(
            delivery_counts, "hour_start", "left_semi"
        )
        totals = (
            stack_by_name([existing_counts, delivery_counts, metric_counts])
            .groupBy("hour_start")
            .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        )
        hourly_counts.upsert(totals, version=batch_id)

    stream = InputTables(spark, data_dir).stream("bar_updates", pace.files_per_batch)
    run_stream(stream, folder, pace, update_hourly_counts)
    return hourly_counts.read()
