"""Crash-safe upserts on plain Parquet, with a cost proportional to the size of the change.

Parquet files are immutable, and overwriting a table while reading it loses rows if the job is
interrupted. A keyed table is therefore stored as an append-only sequence of folders::

    00000000-full/     full snapshot
    00000001-change/   delta of upserts and tombstones, applied by key
    00000020-folded/   all deltas since the snapshot, compacted into one

A folder is committed once it has a completion marker. Readers merge the deltas into the latest
snapshot. A table has one writer at a time, so its folders are listed only when it is opened,
regardless of the number of versions. Reopen the table to see writes from another process.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.operators import day_sets
from candlemill.schemas import conform_to_schema
from candlemill.sources import folders
from candlemill.sources.stored import COMPACT_CODEC, COMPLETE_MARKER, read_parts

# Within a version, each folder suffix sorts after the one it supersedes.
_CHANGE = "change"
_FOLDED = "folded"
_FULL = "full"

# Rewrite the whole table only when the deltas reach this fraction of the snapshot's row count.
_COMPACTION_THRESHOLD = 0.25

# A filter that depends only on the key, so it keeps either all versions of a row or none.
# Use filters and semi joins: Spark would reorder an inner join to run after the deltas are merged.
RowFilter = Callable[[DataFrame], DataFrame]


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTable:
    """A versioned Parquet table with one row per non-null key.

    Each file is sorted by the ``order`` column, if given. If ``layout`` is given, snapshots are
    partitioned on disk by its first column. The initial snapshot keeps the input's partitioning;
    rewritten snapshots are range-partitioned, so each file covers a range of the other columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: str | None = None,
        layout: Sequence[str] = (),
        compact_after: int = 20,
    ) -> None:
        self._spark = spark
        self._path = path
        self._stored_schema = f"{schema}, version bigint, withdrawn boolean"
        self._key = list(key)
        self._order = order
        self._layout = list(layout)
        self._compact_after = compact_after
        self._live = _get_live_versions(self._folders())
        self._can_broadcast: dict[tuple[str, ...], bool] = {}

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return _parse_version(self._live[-1]) if self._live else None

    def stored_rows(self) -> int:
        """Return the number of rows a read scans, including superseded rows."""
        return sum(
            self._read(folder_names).count()
            for folder_names in (self._live[:1], self._live[1:])
            if folder_names
        )

    def upsert(
        self, rows: DataFrame, version: int, withdraw: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key, deleting those where ``withdraw`` is true.

        Versions at or below the current one are skipped, so replaying a write is idempotent.
        """
        if self._live and version <= self.version():
            return
        is_tombstone = F.lit(False) if withdraw is None else withdraw.eqNullSafe(True)
        versioned = rows.withColumns(
            {"version": F.lit(version), "withdrawn": is_tombstone}
        )
        self._write(versioned, version, _CHANGE if self._live else _FULL)
        if sum(name.endswith(_CHANGE) for name in self._live) >= self._compact_after:
            self._compact()

    def read(self, row_filter: RowFilter = _no_filter) -> DataFrame:
        """Return the current rows, optionally restricted by ``row_filter``."""
        return self.read_versioned(row_filter).drop("version")

    def read_versioned(self, row_filter: RowFilter = _no_filter) -> DataFrame:
        """Return the current rows with the ``version`` in which each was written.

        The filter is applied before the deltas are merged, so a lookup never shuffles the whole
        snapshot to join it with the deltas.
        """
        return _drop_tombstones(self._merged(self._live, row_filter))

    def written_after(self, version: int) -> DataFrame:
        """Return the current rows written after ``version``, including the version column."""
        newer_folders = [name for name in self._live if _parse_version(name) > version]
        return _drop_tombstones(self._merged(newer_folders)).filter(
            F.col("version") > version
        )

    def superseded_folders(self) -> list[str]:
        """Return the folders that new reads no longer use. A retention job may expire them."""
        committed = self._folders()
        live = set(_get_live_versions(committed))
        return [f"{self._path}/{name}" for name in committed if name not in live]

    def _compact(self) -> None:
        """Compact the deltas into a single delta or a new snapshot to keep reads fast."""
        snapshot_folder, *delta_folders = self._live
        version = _parse_version(delta_folders[-1])
        if (
            self._read(delta_folders).count()
            < _COMPACTION_THRESHOLD * self._read([snapshot_folder]).count()
        ):
            self._write(self._merged(delta_folders), version, _FOLDED)
        else:
            rows = self._merged([snapshot_folder, *delta_folders])
            partitioned = (
                rows.repartitionByRange(*self._layout) if self._layout else rows
            )
            self._write(partitioned, version, _FULL)

    def _merged(
        self, folder_names: list[str], row_filter: RowFilter = _no_filter
    ) -> DataFrame:
        """Return the latest row per key across the given folders, including tombstones."""
        snapshot = row_filter(
            self._read([name for name in folder_names if name.endswith(_FULL)])
        )
        delta_folders = [name for name in folder_names if not name.endswith(_FULL)]
        if not delta_folders:
            return snapshot
        deltas = row_filter(self._read(delta_folders))
        latest = deltas if len(delta_folders) == 1 else self._latest_per_key(deltas)
        if len(delta_folders) == len(folder_names):
            return latest
        if self._has_few_days(delta_folders):
            return latest.unionByName(
                day_sets.join_on_day_masks(snapshot, deltas, self._key[0], "left_anti")
            )
        return latest.unionByName(snapshot.join(deltas, self._key, "left_anti"))

    def _has_few_days(self, delta_folders: list[str]) -> bool:
        """Return whether the key is (series, trade_date) and the deltas' keys can be broadcast."""
        if self._key[1:] != ["trade_date"]:
            return False
        if (cache_key := tuple(delta_folders)) not in self._can_broadcast:
            self._can_broadcast = {
                cache_key: day_sets.can_broadcast(
                    self._read(delta_folders), self._key[0]
                )
            }
        return self._can_broadcast[cache_key]

    def _latest_per_key(self, deltas: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self._key).orderBy(F.desc("version"))
        ranked = deltas.withColumn("_age", F.row_number().over(latest_first))
        return ranked.filter("_age = 1").drop("_age")

    def _folders(self) -> list[str]:
        return folders.marked_subfolders(self._spark, self._path, COMPLETE_MARKER)

    def _read(self, folder_names: list[str]) -> DataFrame:
        paths = [f"{self._path}/{name}" for name in folder_names]
        return read_parts(self._spark, self._stored_schema, paths)

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        folder_name = f"{version:08d}-{kind}"
        output = conform_to_schema(
            rows.filter("NOT withdrawn") if kind == _FULL else rows, self._stored_schema
        )
        partition_cols = self._layout[:1] if kind == _FULL else []
        if self._order:
            output = output.sortWithinPartitions(*partition_cols, self._order)
        writer = output.write.mode("overwrite").partitionBy(partition_cols)
        writer.parquet(f"{self._path}/{folder_name}", compression=COMPACT_CODEC)
        folders.mark(self._spark, f"{self._path}/{folder_name}", COMPLETE_MARKER)
        self._live = _get_live_versions([*self._live, folder_name])


def _get_live_versions(folder_names: list[str]) -> list[str]:
    """Return the latest snapshot folder, followed by the delta folders that apply to it."""
    live: list[str] = []
    for name in folder_names:
        if name.endswith(_FULL):
            live = []
        elif name.endswith(_FOLDED):
            live = live[:1]
        live.append(name)
    return live


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT withdrawn").drop("withdrawn")


def _parse_version(folder_name: str) -> int:
    return int(folder_name.split("-")[0])
