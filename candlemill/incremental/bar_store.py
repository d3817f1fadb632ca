"""Storage for the current version of every bar and its incrementally maintained views.

Batch refreshes and streams share this code. Every step is idempotent and safe to retry: a merge
keeps the latest version of a bar regardless of arrival order, and each view records the bar table
version it reflects, so its next refresh picks up any missed changes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.series import (
    repartition_by_series,
    series_window,
    cumulative_window,
)
from candlemill.operators import day_sets
from candlemill.operators.bars import filter_valid_keys, with_finite_prices
from candlemill.operators.groups import broadcast_if_small
from candlemill.operators.listing import filter_by_tickers
from candlemill.schemas import BAR_KEY, BAR_VALUES, RAW_VALUES_SCHEMA
from candlemill.sources.keyed_table import KeyedTable
from candlemill.sources.stored import materialize

# The version of bars that were seeded from downloads and have not received an update.
HISTORY_VERSION = 0

# ``update_id`` is null while the values come from a download, ``downloaded`` is true if the bar was
# ever downloaded, and ``first_version`` is the merge that inserted it. Year and bucket determine
# the storage layout.
_STORED_BARS = f"""
    ticker string, trade_date date, {RAW_VALUES_SCHEMA}, fetched_at timestamp_ntz, update_id bigint,
    downloaded boolean, first_version bigint, trade_year int, ticker_bucket int"""

_TICKER_BUCKET = "pmod(hash(ticker), 256)"


@dataclass(frozen=True)
class BarChanges:
    """Inputs to an incremental view refresh.

    ``table`` holds all bars and ``earlier`` the view's existing rows. ``changed`` holds the bars
    written since the last refresh, with an ``is_new`` flag, or is None for the initial build.
    ``first_dates`` returns each ticker's ``first_date``.
    """

    table: KeyedTable
    changed: DataFrame | None
    earlier: KeyedTable
    first_dates: Callable[[], DataFrame]

    def of_changed_dates(self) -> DataFrame:
        """Return all bars for the dates with at least one changed bar."""
        if self.changed is None:
            return self.table.read()
        date_filter = _build_date_filter(self.changed)
        return self.table.read(lambda bars: bars.filter(date_filter))

    def histories_of(self, tickers: DataFrame) -> DataFrame:
        """Return all bars for a small set of tickers, reading only their buckets."""
        ticker_df = materialize(tickers.select("ticker"))
        (buckets,) = ticker_df.agg(F.collect_set(F.expr(_TICKER_BUCKET))).first()
        bucket_filter = F.col("ticker_bucket").isin(buckets)
        return self.table.read(
            lambda bars: filter_by_tickers(bars.filter(bucket_filter), ticker_df)
        )

    def around_changes(self, window_size: int) -> DataFrame:
        """Return the bars needed to recompute trailing windows of up to ``window_size`` rows.

        A bar is ``affected`` if its window contains a changed bar. The others are only lookback
        rows; their own windows are incomplete, so their results must be discarded.
        """
        if self.changed is None:
            bars = repartition_by_series(
                self.table.read_versioned(), self.table.stored_rows()
            )
            return bars.withColumn("affected", F.lit(True))
        bars = self._from_first_frames(window_size)
        window = series_window(bars)
        change_count = F.count_if(F.col("version") >= F.col("first_change")).over(
            cumulative_window(window)
        )
        lag_count = F.lag("changes", window_size, 0).over(window)
        lead_count = F.lead("changes", window_size - 1).over(window)
        return (
            bars.withColumn("changes", change_count)
            .withColumns({"before_frame": lag_count, "frame_ahead": lead_count})
            .filter("frame_ahead IS NULL OR frame_ahead > before_frame")
            .selectExpr(
                *BAR_KEY, *BAR_VALUES, "version", "changes > before_frame AS affected"
            )
        )

    def _from_first_frames(self, window_size: int) -> DataFrame:
        """Read each changed ticker's bars, starting one lookback period before its first change.

        A lookback of ``2 * window_size`` calendar days nearly always fills the window. If it does
        not, such as after a trading halt, the ticker's full history is read.
        """
        first_changes = self.changed.groupBy("ticker").agg(
            F.min("version").alias("first_change"),
            F.min("trade_date").alias("changed_from"),
            F.date_sub(F.min("trade_date"), 2 * window_size).alias("lead_in"),
        )
        candidate_bars = self._bars_from("lead_in", materialize(first_changes))
        lookback = candidate_bars.filter("trade_date <= changed_from")
        counts = (
            lookback.groupBy(*first_changes.columns)
            .count()
            .join(self.first_dates(), "ticker")
        )
        start_expr = f"if(count >= {window_size}, lead_in, first_date) AS start"
        starts = materialize(counts.selectExpr("ticker", "first_change", start_expr))
        return repartition_by_series(
            self._bars_from("start", starts), self._rows_from(starts)
        )

    def _rows_from(self, starts: DataFrame) -> int:
        """Estimate the total bar count from each ticker's ``start``, at most one bar per day."""
        (days,) = starts.selectExpr(
            "sum(greatest(datediff(current_date(), start), 1))"
        ).first()
        return min(days or 0, self.table.stored_rows())

    def _bars_from(self, start_col: str, starts: DataFrame) -> DataFrame:
        """Read each ticker's bars on or after its ``start_col`` date, joined with ``starts``."""
        scan_filter = _build_start_date_filter(starts, start_col)
        ticker_starts = broadcast_if_small(starts, starts.count())
        renamed = ticker_starts.withColumnRenamed("ticker", "changed_ticker")
        join_condition = F.expr(
            f"ticker = changed_ticker AND trade_date >= {start_col}"
        )
        bars = self.table.read_versioned(
            lambda df: df.filter(scan_filter).join(renamed, join_condition, "left_semi")
        )
        return bars.join(ticker_starts, "ticker")


@dataclass(frozen=True)
class IncrementalView:
    """Definition of a materialized view over the bars.

    ``revise`` returns the rows to upsert for a set of changes. Rows matching the SQL condition
    ``withdraw_if`` are deleted from the table instead.
    """

    name: str
    schema: str
    key: Sequence[str]
    revise: Callable[[BarChanges], DataFrame]
    withdraw_if: str = "false"
    covers_history: bool = True


class BarStore:
    """A directory containing the table of current bars and its materialized views."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        # Sorting each file by date lets merge lookups skip most Parquet pages.
        self._bars = KeyedTable(
            spark,
            f"{folder}/bars",
            _STORED_BARS,
            BAR_KEY,
            order="trade_date",
            layout=["trade_year", "ticker_bucket", "ticker"],
        )
        self._views: dict[str, KeyedTable] = {}

    def seed(self, downloads: DataFrame) -> None:
        """Initialize the store from the latest downloads, unless it already contains bars.

        The input partitioning is preserved. Partitioning by ticker yields few buckets per file.
        """
        history = downloads.selectExpr(
            "*", "null AS update_id", "true AS downloaded", "null AS first_version"
        )
        self._write(history, HISTORY_VERSION)

    def merge(self, updates: DataFrame, tickers: DataFrame | None = None) -> None:
        """Upsert the updates with valid keys, optionally restricted to ``tickers``.

        The latest fetch takes precedence. Ties prefer an update over a download, then the higher
        update ID. A bar is written only when an update supersedes it or is its first update, so a
        redelivery writes nothing.
        """
        incoming = with_finite_prices(filter_valid_keys(updates)).withColumn(
            "downloaded", F.lit(False)
        )
        version = self._bars.version()
        stored = self.read() if version is None else self._stored_versions_of(incoming)

        # An incoming row has a null version, so its stored duplicate takes precedence.
        latest_record = F.max(
            F.struct("fetched_at", "update_id", "version", *BAR_VALUES)
        )
        changes = (
            stored.unionByName(incoming, allowMissingColumns=True)
            .groupBy(*BAR_KEY)
            .agg(
                latest_record.alias("winner"),
                F.bool_or("downloaded").alias("downloaded"),
                F.max("first_version").alias("first_version"),
                F.max("version").alias("stored_version"),
            )
            .filter(
                F.isnull("winner.version")
                | (F.col("stored_version") == HISTORY_VERSION)
            )
            .select(*BAR_KEY, "winner.*", "downloaded", "first_version")
        )
        upserts = changes if tickers is None else filter_by_tickers(changes, tickers)
        if version is None:
            upserts = repartition_by_series(upserts, updates.count())
        self._write(upserts, (version or HISTORY_VERSION) + 1)

    def read(self) -> DataFrame:
        """Read the current bars, each with the ``version`` of the merge that last wrote it."""
        return self._bars.read_versioned()

    def refresh(self, view: IncrementalView) -> None:
        """Refresh a view incrementally, writing only the rows affected by changed bars."""
        table = self._table_of(view)
        version = self._bars.version()
        view_version = table.version()
        if view_version is None and not view.covers_history:
            view_version = HISTORY_VERSION
        if version is None or version == view_version:
            return
        changed = None if view_version is None else self._changed_after(view_version)
        upserts = view.revise(BarChanges(self._bars, changed, table, self._first_dates))
        table.upsert(upserts, version, withdraw=F.expr(view.withdraw_if))

    def read_view(self, view: IncrementalView) -> DataFrame:
        """Read a view as of its last refresh."""
        return self._table_of(view).read()

    def _write(self, bars: DataFrame, version: int) -> None:
        storage_columns = {
            "first_version": F.coalesce("first_version", F.lit(version)),
            "trade_year": F.year("trade_date"),
            "ticker_bucket": F.expr(_TICKER_BUCKET),
        }
        self._bars.upsert(bars.withColumns(storage_columns), version)

    def _changed_after(self, version: int) -> DataFrame:
        is_new = F.col("first_version") > version
        return self._bars.written_after(version).withColumn("is_new", is_new)

    def _first_dates(self) -> DataFrame:
        """Return each ticker's first date, used to avoid scanning years before its history."""
        view = IncrementalView(
            "first_dates",
            "ticker string, first_date date",
            ["ticker"],
            _find_backfilled_tickers,
        )
        self.refresh(view)
        return self.read_view(view)

    def _stored_versions_of(self, updates: DataFrame) -> DataFrame:
        date_filter = _build_date_filter(updates)
        can_broadcast = day_sets.can_broadcast(updates, "ticker")

        def filter_by_update_keys(bars: DataFrame) -> DataFrame:
            if can_broadcast:
                return day_sets.join_on_day_masks(bars, updates, "ticker", "left_semi")
            return bars.join(updates.select(*BAR_KEY).distinct(), BAR_KEY, "left_semi")

        return self._bars.read_versioned(
            lambda bars: filter_by_update_keys(bars.filter(date_filter))
        )

    def _table_of(self, view: IncrementalView) -> KeyedTable:
        if view.name not in self._views:
            path = f"{self._folder}/{view.name}"
            self._views[view.name] = KeyedTable(
                self._spark, path, view.schema, view.key
            )
        return self._views[view.name]


def _find_backfilled_tickers(changes: BarChanges) -> DataFrame:
    bars = changes.table.read() if changes.changed is None else changes.changed
    first_dates = bars.groupBy("ticker").agg(F.min("trade_date").alias("first_date"))
    existing = changes.earlier.read().withColumnRenamed("first_date", "known")
    return first_dates.join(existing, "ticker", "left").filter(
        "known IS NULL OR first_date < known"
    )


def _build_date_filter(df: DataFrame) -> Column:
    """Build a pushdown filter for the dates in ``df``. Its size is bounded by the date range."""
    days, years = df.agg(
        F.collect_set("trade_date").cast("array<string>"),
        F.collect_set(F.year("trade_date")),
    ).first()
    if not days:
        return F.lit(False)
    literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.col("trade_year").isin(years) & F.expr(f"trade_date IN ({literals})")


def _build_start_date_filter(starts: DataFrame, start_col: str) -> Column:
    """Build a pushdown filter matching at least each ticker's bars on or after its start date.

    Each bucket is read from the earliest start among its tickers, so a correction to an old bar
    scans earlier years only for its own bucket. The filter size is bounded by the bucket count.
    """
    buckets = (
        starts.groupBy(F.expr(_TICKER_BUCKET))
        .agg(F.min(start_col))
        .toDF("bucket", "day")
    )
    buckets_by_year = buckets.groupBy(F.year("day")).agg(
        F.min("day").cast("string"),
        F.expr("array_join(collect_list(string(bucket)), ', ')"),
    )
    predicates = [
        f"trade_year >= {year} AND trade_date >= DATE '{day}' AND ticker_bucket IN ({bucket_ids})"
        for year, day, bucket_ids in sorted(buckets_by_year.collect())
    ]
    return F.expr(" OR ".join(predicates) or "false")
