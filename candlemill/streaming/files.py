"""Streaming ingestion of company CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import deliveries
from candlemill.operators.listing import company_files
from candlemill.session import limit_listing_parallelism
from candlemill.sources import delivery_folder
from candlemill.sources.folders import job_folder
from candlemill.sources.inputs import InputTables
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.stored import BatchLog, empty_table, materialize
from candlemill.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

_LEDGER_SCHEMA = """
    file_name string, data_lines bigint, bad_shape bigint, bad_date bigint, bad_number bigint,
    accepted bigint, first_date date, last_date date"""


def stream_price_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load each listed company's file once and record its line validation counts in a ledger.

    Accepted lines go to ``prices`` and rejected lines to ``quarantine``. A file must be complete
    when it appears in ``files_dir``, so write it elsewhere and move it in. The file stream ignores
    empty files and names that start with ``_`` or ``.``. These are loaded at the end of the run, or
    with the next batch of a long-running stream.
    """
    expected_files = company_files(InputTables(spark, data_dir).universe)
    folder = job_folder(spark, output_dir, "stream_price_files")
    prices = BatchLog(spark, f"{folder}/prices", deliveries.TYPED_LINES_SCHEMA)
    quarantine = BatchLog(
        spark, f"{folder}/quarantine", deliveries.REJECTED_LINES_SCHEMA
    )
    ledger = KeyedTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA, ["file_name"])

    def load_files(arrivals: DataFrame, batch_only: bool) -> None:
        batch_files = materialize(arrivals.distinct())

        def filter_candidates(rows: DataFrame) -> DataFrame:
            """Optionally filter to the batch's files to avoid rebroadcasting the growing ledger."""
            return (
                rows.join(batch_files, "file_name", "left_semi") if batch_only else rows
            )

        pending_files = filter_candidates(expected_files).join(
            ledger.read(filter_candidates), "file_name", "left_anti"
        )
        files = materialize(_find_landed_files(pending_files, batch_files, files_dir))
        if files.isEmpty():
            return
        # The ledger is committed last, so an interrupted load is retried with the same load ID.
        load_id = 0 if ledger.version() is None else ledger.version() + 1
        records = deliveries.blocks_to_records(
            delivery_folder.read_blocks(files, files_dir)
        )
        validated = materialize(deliveries.validate_records(records))
        prices.append(deliveries.get_accepted_rows(validated), load_id)
        quarantine.append(deliveries.get_rejected_lines(validated), load_id)
        ledger.upsert(deliveries.count_lines_by_file(validated, files), load_id)

    stream = delivery_folder.stream_arrivals(spark, files_dir, pace.files_per_batch)
    with limit_listing_parallelism(spark):
        run_stream(
            stream,
            folder,
            pace,
            lambda arrivals, _: load_files(arrivals, not pace.interval),
        )
    load_files(empty_table(spark, "file_name string"), batch_only=False)
    return ledger.read()


def _find_landed_files(
    pending_files: DataFrame, batch_files: DataFrame, files_dir: str
) -> DataFrame:
    """Return the pending files that exist, except those the stream will emit in a later batch."""
    flagged_files = batch_files.withColumn("is_announced", F.lit(True))
    existing_files = delivery_folder.with_size(pending_files, files_dir).filter(
        "size IS NOT NULL"
    )
    should_load = F.col("is_announced") | delivery_folder.is_ignored_by_stream()
    return (
        existing_files.join(flagged_files, "file_name", "left")
        .filter(should_load)
        .drop("is_announced")
    )
