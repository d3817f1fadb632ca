"""Readers for the input tables, each stored as a Parquet file or folder in one data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import RAW_VALUES_SCHEMA, UPDATES_SCHEMA, conform_to_schema

_ARCHIVED_FILES_SCHEMA = "file_name string, modified_at timestamp_ntz, csv_text string"

INPUT_SCHEMAS = {
    "universe": "ticker string",
    "companies": "ticker string, industry string, outstanding_shares bigint",
    "price_bars": f"ticker string, trade_date date, {RAW_VALUES_SCHEMA}, fetched_at timestamp_ntz",
    "bar_updates": UPDATES_SCHEMA,
    "price_files": _ARCHIVED_FILES_SCHEMA,
    "staged_files": _ARCHIVED_FILES_SCHEMA,
    "info_responses": "response_id bigint, ticker string, fetched_at timestamp_ntz, payload string",
    "holdings": """
        holding_id bigint, portfolio_id bigint, ticker string, bought_on date,
        principal decimal(18,2), annual_rate double, term_years int""",
}


class InputTables:
    """The input tables in a data folder. Each is loaded and schema-checked on first access."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table, failing on a missing column instead of filling it with nulls."""
        return conform_to_schema(
            self.spark.read.parquet(self.path(table)), INPUT_SCHEMAS[table], table
        )

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream that picks up files as they are added."""
        # Spark's file source needs a folder or a glob; this glob matches a file or a folder.
        pattern = f"{self.data_dir}/{{{table}.parquet}}"
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        return reader.options(**file_stream_options(files_per_batch)).parquet(pattern)

    @cached_property
    def universe(self) -> DataFrame:
        """The listed tickers."""
        return self.read("universe")

    @cached_property
    def companies(self) -> DataFrame:
        """The current industry and shares outstanding for each ticker."""
        return self.read("companies")

    @cached_property
    def price_bars(self) -> DataFrame:
        """All downloaded daily bars, including duplicates and superseded versions."""
        return self.read("price_bars")

    @cached_property
    def bar_updates(self) -> DataFrame:
        """The feed of new and corrected bars."""
        return self.read("bar_updates")

    @cached_property
    def price_files(self) -> DataFrame:
        """Delivered CSV files, one row per file."""
        return self.read("price_files")

    @cached_property
    def info_responses(self) -> DataFrame:
        """Raw JSON responses to company metadata requests."""
        return self.read("info_responses")

    @cached_property
    def holdings(self) -> DataFrame:
        """Share purchases, grouped into portfolios."""
        return self.read("holdings")


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return options that cap micro-batch size and stop Spark ignoring files over a week old."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "100000d"}
