"""Read and write the staging, bronze and silver layers of a warehouse directory."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.datasets import Datasets
from candlemill.functions.series import repartition_by_series
from candlemill.operators import listing
from candlemill.session import configure_window_buffer
from candlemill.sources import folders, staging
from candlemill.sources.progress import ProgressTracker
from candlemill.sources.stored import COMPACT_CODEC, store

log = logging.getLogger(__name__)

STATUS_TABLE = "ingest_status"
COMPANY_FILES = "company_files"
COMBINED = "combined"

_SILVER_CANDIDATE = "silver_candidate"

# Marker file in the status table's directory: some company files were rewritten after extraction.
_REWRITTEN_MARKER = "_REWRITTEN"


class QualityError(RuntimeError):
    """Raised when a stored table fails a data quality check."""


class Warehouse:
    """Named tables under one output directory, which defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = output_dir or folders.scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it back."""
        return store(df, self.path(name), COMPACT_CODEC)

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def write_status(self, datasets: Datasets) -> None:
        """Write each listed ticker's ingest status and log the counts by status."""
        counts = (
            self.store(STATUS_TABLE, datasets.outcomes)
            .groupBy("status")
            .count()
            .collect()
        )
        log.info(
            "Tickers by outcome: %s; see %s", dict(counts), self.path(STATUS_TABLE)
        )

    def status(self) -> DataFrame:
        """Read each listed ticker's ingest status from the latest extraction."""
        return self.read(STATUS_TABLE)

    def staged_tickers(self) -> DataFrame:
        """Return the ticker and company for each file written by the latest extraction."""
        return listing.with_company(
            self.status().filter("status = 'ok'").select("ticker")
        )

    def stage(self, datasets: Datasets) -> None:
        """Write the ingest status table and the company files for valid tickers."""
        self.write_status(datasets)
        self._write_company_files(datasets.staged_in_order, in_order=True)

    def stage_once(self, datasets: Datasets, keep_rewrites: bool = False) -> None:
        """Stage the company files, unless staging already completed for this input and period.

        If any files were rewritten since then, staging reruns unless ``keep_rewrites`` is set.
        """
        tracker = create_progress_tracker(datasets)
        is_rewritten = folders.exists(
            self.spark, f"{self.path(STATUS_TABLE)}/{_REWRITTEN_MARKER}"
        )
        run_step = tracker.anew if is_rewritten and not keep_rewrites else tracker.once
        run_step(self.path(STATUS_TABLE), lambda: self.stage(datasets))

    def rewrite_company_files(
        self, staged_df: DataFrame, in_order: bool = False
    ) -> None:
        """Set the rewrite marker, then overwrite the files of the companies in ``staged_df``."""
        folders.mark(self.spark, self.path(STATUS_TABLE), _REWRITTEN_MARKER)
        self._write_company_files(staged_df, in_order)

    def staged(self) -> DataFrame:
        """Read the company files, excluding stale files for companies that are now skipped."""
        company_dir = self.path(COMPANY_FILES)
        return staging.read_files_for_companies(
            self.staged_tickers(), company_dir, self._staged_rows()
        )

    def combine(self, staged_df: DataFrame) -> None:
        """Write staged rows as one gzipped CSV dataset alongside the company files."""
        staging.write_combined_file(staged_df, self.path(COMBINED), gzip=True)

    def combined(self) -> DataFrame:
        """Read the combined CSV dataset."""
        return staging.read_combined_staged(self.spark, self.path(COMBINED))

    def combined_contents(self) -> DataFrame:
        """Compute per-company summary statistics for the combined dataset."""
        by_company = self.combined().groupBy("company")
        return by_company.agg(
            F.lit(True).alias("found"),
            F.count("*").alias("row_count"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.sum(F.col("volume").cast("decimal(28,0)")).alias("total_volume"),
            F.max("industry").alias("industry"),
        )

    def combined_report(self, summary_df: DataFrame) -> DataFrame:
        """Join each listed ticker to its ``combined_contents`` summary, flagging any not found."""
        tickers_df = listing.with_company(self.status().select("ticker"))
        report_df = tickers_df.join(summary_df, "company", "left").fillna(
            {"found": False, "row_count": 0}
        )
        volume = F.col("total_volume").try_cast("bigint")
        return report_df.select("ticker", *summary_df.columns).withColumn(
            "total_volume", volume
        )

    def store_bronze(self, bronze_df: DataFrame) -> DataFrame:
        """Write the bronze table and log its row and column counts."""
        stored_df = self.store("bronze", bronze_df)
        log.info(
            "Bronze has %d rows and %d columns",
            stored_df.count(),
            len(stored_df.columns),
        )
        return stored_df

    def store_silver(self, silver_df: DataFrame, bronze_count: int) -> DataFrame:
        """Publish the silver table, unless it lost a row or kept a negative adjusted close.

        It is written beside the earlier table and verified as stored. Only then does the earlier
        one move to ``superseded``, where a retention job may expire it.
        """
        candidate_df = self.store(_SILVER_CANDIDATE, silver_df)
        row_count, negative_count = candidate_df.selectExpr(
            "count(*)", "count_if(adj_close < 0)"
        ).first()
        if row_count != bronze_count:
            raise QualityError(
                f"Silver has {row_count} rows, but bronze has {bronze_count}"
            )
        if negative_count:
            raise QualityError(
                f"Silver still has {negative_count} negative adjusted closes"
            )
        log.info(
            "Silver has %d rows and %d columns", row_count, len(candidate_df.columns)
        )

        silver_path = self.path("silver")
        if folders.exists(self.spark, silver_path):
            folders.move(
                self.spark,
                silver_path,
                self.path(f"superseded/silver-{time.time_ns()}"),
            )
        folders.move(self.spark, self.path(_SILVER_CANDIDATE), silver_path)
        return self.spark.read.schema(silver_df.schema).parquet(silver_path)

    def _staged_rows(self) -> int:
        return (
            self.status().filter("status = 'ok'").agg(F.sum("row_count")).first()[0]
            or 0
        )

    def _write_company_files(self, staged_df: DataFrame, in_order: bool) -> None:
        # Rows are partitioned by ticker, so repartition if multiple tickers map to one company.
        if (
            not self.staged_tickers()
            .groupBy("company")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            staged_df = repartition_by_series(
                staged_df.drop("ticker"), self._staged_rows()
            )
            in_order = False
        with configure_window_buffer(self.spark):
            staging.write_company_files(staged_df, self.path(COMPANY_FILES), in_order)


def create_progress_tracker(datasets: Datasets, *settings: object) -> ProgressTracker:
    """Create a tracker keyed on the inputs, period and settings. Any change starts a new run."""
    paths = [datasets.path(table) for table in ("price_bars", "universe", "companies")]
    fingerprints = {
        path: folders.get_change_fingerprint(datasets.spark, path) for path in paths
    }
    return ProgressTracker(datasets.spark, fingerprints, datasets.period, *settings)
