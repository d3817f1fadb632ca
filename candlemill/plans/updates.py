"""Incremental updates to stored tables.

On its first run, each job seeds its table in a subfolder named after the job. A rerun on the same
output folder, after an interruption or with new updates, writes only the outstanding changes. A
job fails if the source tables that it was seeded from have changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.datasets import Datasets
from candlemill.defaults import OPEN_PERIOD
from candlemill.incremental import views
from candlemill.incremental.bar_store import BarStore, IncrementalView
from candlemill.operators import responses
from candlemill.operators.bars import get_rejected_updates
from candlemill.operators.listing import with_metadata_defaults
from candlemill.schemas import BAR_KEY, BAR_VALUES
from candlemill.sources.folders import job_folder
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.progress import pin_input
from candlemill.warehouse import Warehouse

_STORED_COMPANIES_SCHEMA = """
    ticker string, industry string, outstanding_shares bigint, outcome string, response_id bigint,
    fetched_at timestamp_ntz"""


def bars_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the stored bars. Stale updates never overwrite newer data.

    ``outcome`` indicates whether each bar was ``inserted``, ``updated`` or ``kept`` unchanged.
    """
    data = Datasets(spark, data_dir)
    warehouse = Warehouse(spark, job_folder(spark, output_dir, "bars_upsert"))
    pin_input(warehouse.folder, data, "price_bars")
    bar_store = BarStore(spark, warehouse.folder)
    bar_store.seed(data.histories)
    warehouse.store("quarantine", get_rejected_updates(data.bar_updates).distinct())
    bar_store.merge(data.bar_updates)
    outcome = (
        F.when(F.isnull("update_id"), "kept")
        .when(F.col("downloaded"), "updated")
        .otherwise("inserted")
    )
    return bar_store.read().select(
        *BAR_KEY, *BAR_VALUES, "fetched_at", outcome.alias("outcome")
    )


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new and corrected bars into the silver table and recompute affected rolling values."""
    folder = job_folder(spark, output_dir, "silver_incremental_refresh")
    data = Datasets(spark, data_dir, OPEN_PERIOD)
    return _refresh_view(data, folder, views.silver(data.companies))


def market_daily_avg_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored market averages for only the dates affected by the update feed."""
    folder = job_folder(spark, output_dir, "market_daily_avg_refresh")
    data = Datasets(spark, data_dir, OPEN_PERIOD)
    averages_df = _refresh_view(data, folder, views.market_averages())
    return averages_df.withColumnRenamed("ticker_count", "company_count")


def company_metadata_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each ticker's latest valid metadata response into the stored company table."""
    data = Datasets(spark, data_dir)
    warehouse = Warehouse(
        spark, job_folder(spark, output_dir, "company_metadata_upsert")
    )
    pin_input(warehouse.folder, data, "companies")
    table = KeyedTable(
        spark, warehouse.path("companies"), _STORED_COMPANIES_SCHEMA, ["ticker"]
    )
    snapshot_df = with_metadata_defaults(data.companies).selectExpr(
        "*", "'kept' AS outcome", "null AS response_id", "null AS fetched_at"
    )
    table.upsert(snapshot_df, version=0)

    responses_df = responses.parse_responses(data.info_responses)
    invalid_df = responses_df.filter("NOT usable").select(*data.info_responses.columns)
    warehouse.store("quarantine", invalid_df.distinct())
    changes_df = responses.get_metadata_changes(
        table.read(), responses.get_latest_metadata(responses_df)
    )
    table.upsert(changes_df, table.version() + 1)
    return table.read().drop("fetched_at")


def _refresh_view(data: Datasets, folder: str, view: IncrementalView) -> DataFrame:
    """Materialize a view of the study bars and refresh it incrementally from the update feed."""
    pin_input(folder, data, "price_bars", "universe", "companies")
    bar_store = BarStore(data.spark, folder)
    bar_store.seed(data.study_histories)
    bar_store.refresh(view)
    Warehouse(data.spark, folder).store(
        "quarantine", get_rejected_updates(data.bar_updates).distinct()
    )
    bar_store.merge(data.bar_updates.filter(data.period.covers()), data.study_tickers)
    bar_store.refresh(view)
    return bar_store.read_view(view)
