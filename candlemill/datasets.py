"""Derived input datasets shared by the jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.defaults import STUDY_PERIOD
from candlemill.functions.names import company_name
from candlemill.functions.series import with_hash_join_hint
from candlemill.operators import growth, layers, listing
from candlemill.operators.bars import current_bars, latest_downloads, latest_histories
from candlemill.operators.groups import MAX_BROADCAST_ROWS
from candlemill.operators.rolling import with_long_indicators
from candlemill.period import Period
from candlemill.schemas import (
    BRONZE_SCHEMA,
    LAYER_KEY,
    SILVER_SCHEMA,
    conform_to_schema,
)
from candlemill.sources.inputs import InputTables
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.stored import materialize


class Datasets(InputTables):
    """Lazy DataFrames derived from one data directory. Spark prunes whatever a job does not use.

    Market-wide jobs read ``downloads`` or ``bars``, which cover every ticker and date. The other
    datasets cover the *study*: listed tickers with a valid history, within ``period``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
    ) -> None:
        super().__init__(spark, data_dir)
        self.period = period

    @cached_property
    def downloads(self) -> DataFrame:
        """The latest download of every bar, unrounded."""
        return latest_downloads(self.price_bars)

    @cached_property
    def histories(self) -> DataFrame:
        """The ``downloads`` partitioned by ticker and sorted by date, for time-series jobs."""
        return latest_histories(self.price_bars)

    @cached_property
    def bars(self) -> DataFrame:
        """All current bars, rounded to cents, with daily price moves."""
        return current_bars(self.price_bars)

    @cached_property
    def study_tickers(self) -> DataFrame:
        """The tickers included in the study."""
        return listing.get_valid_tickers(self.universe, self.price_bars)

    @cached_property
    def outcomes(self) -> DataFrame:
        """The ingest status and bar count of each listed ticker."""
        return listing.compute_ingest_status(
            self.universe, self.price_bars, self.period
        )

    @cached_property
    def period_rows(self) -> DataFrame:
        """The raw rows dated within the period."""
        return self.price_bars.filter(self.period.covers())

    def in_study(self, df: DataFrame) -> DataFrame:
        """Filter to study tickers and add the company. Reduce hot tickers first to avoid skew."""
        return listing.with_company(df.join(self.study_tickers, "ticker"))

    @cached_property
    def study_companies(self) -> DataFrame:
        """The ticker and company of each study ticker with at least one bar."""
        return self.in_study(self.period_rows.select("ticker").distinct())

    @cached_property
    def study_downloads(self) -> DataFrame:
        """The study's current bars, unrounded."""
        return self.in_study(latest_downloads(self.period_rows))

    @cached_property
    def study_histories(self) -> DataFrame:
        """The ``study_downloads`` partitioned by ticker and sorted by date."""
        histories = latest_histories(self.period_rows)
        return listing.with_company(
            histories.join(with_hash_join_hint(self.study_tickers), "ticker")
        )

    @cached_property
    def study_bars(self) -> DataFrame:
        """The study's current bars, rounded to cents, with daily price moves."""
        return self.in_study(current_bars(self.period_rows))

    def company_bars(self, company: str) -> DataFrame:
        """Return one company's ``study_bars``, resolving its ticker first for filter pushdown."""
        listed = self.universe.filter(company_name() == company)
        raw_df = self.price_bars.filter(
            F.col("ticker").isin([row.ticker for row in listed.take(1)])
        )
        bars = current_bars(raw_df.filter(self.period.covers()))
        return listing.with_company(
            bars.join(listing.get_valid_tickers(listed, raw_df), "ticker")
        )

    @cached_property
    def industries(self) -> DataFrame:
        """Each ticker's industry."""
        return self.companies.select("ticker", "industry")

    @cached_property
    def study_indicators(self) -> DataFrame:
        """Bronze prices and long-window indicators, for jobs that need no company metadata."""
        return layers.with_rounded_indicators(
            with_long_indicators(self.study_histories)
        )

    @cached_property
    def stakes(self) -> DataFrame:
        """The present value of one unit invested in each study company, computed from raw rows."""
        endpoints = growth.get_endpoints(
            self.period_rows, ["ticker"], precedence=["fetched_at"]
        )
        return growth.with_present_value(
            growth.compute_growth(self.in_study(endpoints))
        )

    @cached_property
    def staged(self) -> DataFrame:
        """The study's bars with metadata, market cap and long-window indicators, unrounded."""
        return layers.to_staged(self.study_histories, self.companies)

    @cached_property
    def staged_in_order(self) -> DataFrame:
        """The full ``staged`` rows, grouped by ticker and sorted by date for writing to files."""
        return layers.to_staged(self.study_histories, self.companies, in_batches=True)

    def bronze_of(self, tickers: DataFrame) -> DataFrame:
        """Compute bronze values from the raw rows of the given distinct tickers.

        If the ticker set is small enough to broadcast, filter at the scan. Otherwise deduplicate
        first, so the join does not shuffle all of a hot ticker's raw rows to one task.
        """
        target_tickers = materialize(tickers.select("ticker"))
        if target_tickers.count() <= MAX_BROADCAST_ROWS:
            raw_df = listing.filter_by_tickers(
                self.period_rows, F.broadcast(target_tickers)
            )
            downloads = self.in_study(latest_downloads(raw_df))
        else:
            downloads = listing.filter_by_tickers(self.study_downloads, target_tickers)
        return layers.to_bronze(layers.to_staged(downloads, self.companies))

    @cached_property
    def bronze(self) -> DataFrame:
        """The bronze table, conformed to its schema."""
        return conform_to_schema(layers.to_bronze(self.staged), BRONZE_SCHEMA)

    @cached_property
    def silver(self) -> DataFrame:
        """The silver table, conformed to its schema."""
        return conform_to_schema(
            layers.to_silver(layers.to_bronze(self.staged)), SILVER_SCHEMA
        )


class StoredDatasets(Datasets):
    """Study datasets read from stored ``bronze`` and ``silver`` tables instead of raw rows.

    Values are not recomputed, so rolling columns reflect data from before the period. The layers
    have no ticker column, so the company name is used as the ticker.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str, period: Period) -> None:
        super().__init__(spark, warehouse_dir, period)

    def whole_layer(self, name: str) -> DataFrame:
        """Read all dates of a layer, whether written in one batch or refreshed incrementally."""
        path = f"{self.data_dir}/{name}"
        table = KeyedTable(self.spark, path, SILVER_SCHEMA, LAYER_KEY)
        return (
            self.spark.read.parquet(path) if table.version() is None else table.read()
        )

    @cached_property
    def bronze(self) -> DataFrame:
        return self._for_inspection("bronze")

    @cached_property
    def silver(self) -> DataFrame:
        return self._for_inspection("silver")

    @cached_property
    def study_bars(self) -> DataFrame:
        period_df = self.whole_layer("silver").filter(self.period.covers())
        return period_df.withColumn("ticker", F.col("company"))

    def company_bars(self, company: str) -> DataFrame:
        return self.study_bars.filter(F.col("company") == company)

    @cached_property
    def study_indicators(self) -> DataFrame:
        return self.study_bars

    @cached_property
    def study_companies(self) -> DataFrame:
        return self.study_bars.select("ticker", "company").distinct()

    @cached_property
    def industries(self) -> DataFrame:
        latest_industry = F.max_by("industry", "trade_date").alias("industry")
        return self.study_bars.groupBy("ticker").agg(latest_industry)

    @cached_property
    def stakes(self) -> DataFrame:
        endpoints = growth.get_endpoints(self.study_bars, ["ticker", "company"])
        return growth.with_present_value(growth.compute_growth(endpoints))

    def _for_inspection(self, name: str) -> DataFrame:
        """Read a layer for the period, keeping null dates so data quality checks can flag them."""
        return self.whole_layer(name).filter(
            self.period.covers() | F.isnull("trade_date")
        )


def load_datasets(
    spark: SparkSession, data_dir: str, period: Period, warehouse_dir: str | None
) -> Datasets:
    """Load datasets from the layers in ``warehouse_dir`` if given, or else from the raw tables."""
    if warehouse_dir is None:
        return Datasets(spark, data_dir, period)
    return StoredDatasets(spark, warehouse_dir, period)
