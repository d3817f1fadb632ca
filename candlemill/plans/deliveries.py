"""Jobs that validate and ingest externally delivered CSV files, one per company.

The jobs read the files in ``files_dir`` and load only those named after a listed company. If it is
omitted, the price file checks read the ``price_files`` table, which archives the deliveries.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from candlemill.datasets import Datasets
from candlemill.defaults import STUDY_PERIOD
from candlemill.operators import deliveries, profiling
from candlemill.operators.listing import company_files
from candlemill.period import Period
from candlemill.schemas import BRONZE_SCHEMA
from candlemill.sources import delivery_folder, staging
from candlemill.sources.folders import job_folder
from candlemill.sources.stored import materialize
from candlemill.warehouse import COMBINED, Warehouse

log = logging.getLogger(__name__)

_RAW_COLUMN_NAMES = {
    "trade_date": "date_text",
    "open_price": "open_text",
    "high_price": "high_text",
    "low_price": "low_text",
    "close_price": "close_text",
    "adj_close": "adj_close_text",
    "volume": "volume_text",
}


def required_columns_check(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Check every delivered file's header for missing, unexpected and reordered columns."""
    if files_dir is None:
        headers = deliveries.archive_to_blocks(Datasets(spark, data_dir).price_files)
    else:
        files = delivery_folder.list_all_files(spark, files_dir)
        headers = delivery_folder.read_headers(files, files_dir)
    return deliveries.build_header_report(headers)


def stale_file_report(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Find files that are stale or conflict with the stored bars, before they are loaded."""
    data = Datasets(spark, data_dir)
    if files_dir is None:
        sizes = data.price_files.selectExpr(
            "file_name", "octet_length(csv_text) AS size"
        )
        files = company_files(data.universe).join(sizes, "file_name", "left")
        records = deliveries.files_to_records(data.price_files, data.universe)
    else:
        files = _list_expected_files(data, files_dir)
        records = _read_records(files, files_dir)
    return deliveries.build_staleness_report(
        files, deliveries.validate_records(records), data.bars
    )


def staged_folder_check(
    spark: SparkSession, data_dir: str, files_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Check a staging folder for missing, unexpected, incomplete, corrupt and stale files.

    Records are validated with the same rules as ``load_staged_files``. A file is stale if its
    ticker has later bars within the period.
    """
    data = Datasets(spark, data_dir, period)
    actual_files = delivery_folder.list_all_files(spark, files_dir)
    files = materialize(
        company_files(data.universe).join(actual_files, "file_name", "full")
    )
    expected_files = files.filter("ticker IS NOT NULL")
    headers = delivery_folder.read_headers(expected_files, files_dir)
    validated = deliveries.validate_records(
        _read_records(expected_files, files_dir), BRONZE_SCHEMA
    )
    return deliveries.build_folder_report(files, headers, validated, data.period_rows)


def union_price_files(
    spark: SparkSession, data_dir: str, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union files with different layouts by column name into one CSV dataset of unparsed values.

    Listed companies without a file are skipped and recorded in ``missing_files``.
    """
    warehouse = Warehouse(spark, job_folder(spark, output_dir, "union_price_files"))
    records = _ingest_records(warehouse, data_dir, files_dir)
    raw_schema = ", ".join(
        f"{name} string" for name in [*deliveries.DELIVERY_COLUMNS, "company"]
    )
    staging.write_combined_file(
        deliveries.with_raw_fields(records), warehouse.path(COMBINED), raw_schema
    )
    combined = staging.read_combined_file(spark, warehouse.path(COMBINED), raw_schema)
    return combined.withColumnsRenamed(_RAW_COLUMN_NAMES)


def load_price_files(
    spark: SparkSession, data_dir: str, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files into the typed ``prices`` table, writing invalid records to ``quarantine``."""
    warehouse = Warehouse(spark, job_folder(spark, output_dir, "load_price_files"))
    records = _ingest_records(warehouse, data_dir, files_dir)
    return warehouse.store(
        "prices",
        _validate_and_quarantine(warehouse, records, deliveries.TYPED_LINES_SCHEMA),
    )


def load_staged_files(
    spark: SparkSession, data_dir: str, files_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load externally enriched files, which have all 13 staged columns, into bronze.

    Also writes the table's dimensions to ``shape``, invalid records to ``quarantine`` and listed
    companies without a file to ``missing_files``.
    """
    warehouse = Warehouse(spark, job_folder(spark, output_dir, "load_staged_files"))
    records = _ingest_records(warehouse, data_dir, files_dir)
    bronze = warehouse.store_bronze(
        _validate_and_quarantine(warehouse, records, BRONZE_SCHEMA)
    )
    warehouse.store("shape", profiling.table_shape(bronze))
    return bronze


def _list_expected_files(data: Datasets, files_dir: str) -> DataFrame:
    return materialize(
        delivery_folder.with_size(company_files(data.universe), files_dir)
    )


def _read_records(files: DataFrame, files_dir: str) -> DataFrame:
    return deliveries.blocks_to_records(delivery_folder.read_blocks(files, files_dir))


def _ingest_records(warehouse: Warehouse, data_dir: str, files_dir: str) -> DataFrame:
    """Report missing files, then read the records from the listed companies' files."""
    files = _list_expected_files(Datasets(warehouse.spark, data_dir), files_dir)
    missing_files = warehouse.store(
        "missing_files", files.filter("size IS NULL").drop("size")
    )
    log.info("%d listed companies have no file", missing_files.count())
    return _read_records(files, files_dir)


def _validate_and_quarantine(
    warehouse: Warehouse, records: DataFrame, schema: str
) -> DataFrame:
    """Quarantine invalid records and return the valid ones as typed rows."""
    validated = materialize(deliveries.validate_records(records, schema))
    quarantine = warehouse.store("quarantine", deliveries.get_rejected_lines(validated))
    log.info("%d lines went to %s", quarantine.count(), warehouse.path("quarantine"))
    return deliveries.get_accepted_rows(validated, schema)
