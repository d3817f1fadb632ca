"""Jobs that build, inspect and repair the bronze and silver tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.datasets import Datasets, load_datasets
from candlemill.defaults import STUDY_PERIOD
from candlemill.operators import layers, profiling
from candlemill.operators.tables import preview
from candlemill.period import Period
from candlemill.schemas import BRONZE_SCHEMA, LAYER_KEY, conform_to_schema
from candlemill.warehouse import Warehouse


def bronze_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Write the bronze table of all companies' bars, with market cap and long-window indicators."""
    return Warehouse(spark, output_dir).store_bronze(
        Datasets(spark, data_dir, period).bronze
    )


def bronze_preview(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the first bronze rows by company and date, building only the first few companies."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    if warehouse_dir is None:
        bronze = data.bronze_of(preview(data.study_companies, ["company"], count))
    else:
        bronze = data.bronze
    return conform_to_schema(preview(bronze, LAYER_KEY, count), BRONZE_SCHEMA)


def bronze_quality_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Profile bronze before it is cleaned: nulls, ranges and negative values per column."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return profiling.value_report(data.bronze)


def negative_rows(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Show the bronze rows with a negative adjusted close, for a look before they are repaired."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    if warehouse_dir is None:
        bronze = data.bronze_of(
            layers.negative_rows(data.period_rows).select("ticker").distinct()
        )
    else:
        bronze = data.bronze
    return conform_to_schema(layers.negative_rows(bronze), BRONZE_SCHEMA)


def adj_close_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store bronze with negative adjusted closes set to zero, and account for that per company."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    bronze = data.bronze
    repaired = Warehouse(spark, output_dir).store(
        "repaired", layers.clamp_negative(bronze)
    )
    stats_before = bronze.groupBy("company").agg(
        F.expr("count_if(adj_close < 0) AS negatives_before"),
        F.expr("try_sum(adj_close) AS total_before"),
    )
    stats_after = repaired.groupBy("company").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(adj_close < 0) AS negatives_after"),
        F.expr("count_if(adj_close = 0) AS zeros_after"),
        F.expr("count_if(adj_close IS NULL) AS nulls_after"),
        F.expr("try_sum(adj_close) AS total_after"),
    )
    return conform_to_schema(
        stats_before.join(stats_after, "company", "full"),
        """company string, row_count bigint, negatives_before bigint, negatives_after bigint,
        zeros_after bigint, nulls_after bigint, total_before decimal(38,2),
        total_after decimal(38,2)""",
    )


def silver_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Write and validate the silver table, with daily change, bands, daily range and volatility."""
    data = Datasets(spark, data_dir, period)
    # Bronze has one row per valid ticker and date, so its row count is known without building it.
    (bronze_count,) = (
        data.outcomes.filter("status = 'ok'").agg(F.sum("row_count")).first()
    )
    return Warehouse(spark, output_dir).store_silver(data.silver, bronze_count or 0)


def silver_quality_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Profile silver before it is used for reporting: shape, schema and missing values."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return profiling.schema_report(data.silver)


def distinct_companies(
    spark: SparkSession,
    data_dir: str,
    period: Period = STUDY_PERIOD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List the distinct companies in silver without building the table."""
    data = load_datasets(spark, data_dir, period, warehouse_dir)
    return data.study_companies.select("company")
