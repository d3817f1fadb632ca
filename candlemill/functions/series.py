"""Window and partitioning helpers for per-company time series.

A series has one bar per date, so its length is bounded by the date range regardless of table size
or how often a ticker was downloaded. Windows partitioned by series are therefore safe from skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# A task can sort this many of the widest rows in a few hundred megabytes, without spilling.
ROWS_PER_TASK = 500_000


def series_key(rows: DataFrame) -> str:
    """Return the name of the column that identifies a series.

    Stored layers only have the company. Rows computed from bars still have their ticker and are
    partitioned by it after a join, so preferring the ticker avoids a shuffle.
    """
    return "ticker" if "ticker" in rows.columns else "company"


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and keeps tasks within ``ROWS_PER_TASK``.

    Above the core count, round up to a power of two so each task's tickers span few buckets.
    """
    required = -(-row_count // ROWS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    return cores if required <= cores else 1 << (required - 1).bit_length()


def repartition_by_series(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition by series key, sizing the partition count for ``row_count`` rows.

    A window's implicit shuffle uses a fixed partition count, so its partitions grow with the table.
    """
    return rows.repartition(
        get_num_partitions(rows.sparkSession, row_count), series_key(rows)
    )


def with_hash_join_hint(ticker_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a table with one row per ticker, to keep series in date order.

    After a sort-merge join Spark would sort them again. Each task hashes only its own tickers.
    """
    return ticker_df.hint("shuffle_hash")


def series_window(rows: DataFrame) -> WindowSpec:
    """Return a window partitioned by series key and ordered by ascending trade date."""
    return Window.partitionBy(series_key(rows)).orderBy("trade_date")


def cumulative_window(sequence: WindowSpec) -> WindowSpec:
    """Return the window frame from the start of the partition through the current row."""
    return sequence.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(sequence: WindowSpec) -> WindowSpec:
    """Return the window frame from the start of the partition through the previous row."""
    return sequence.rowsBetween(Window.unboundedPreceding, -1)


def mean_of_previous(value: Column | str, rows: int, sequence: WindowSpec) -> Column:
    """Return the mean of the preceding ``rows`` rows, at a cost independent of the window size.

    This subtracts two running sums, so the values must be bounded in magnitude.
    """
    prefix_frame = sequence.rowsBetween(Window.unboundedPreceding, -rows - 1)
    total = F.sum(value).over(before(sequence)) - F.zeroifnull(
        F.sum(value).over(prefix_frame)
    )
    count = F.count(value).over(before(sequence)) - F.count(value).over(prefix_frame)
    return F.try_divide(total, count)


def earliness(day: str = "trade_date") -> Column:
    """Return a sort key that is larger for earlier dates, so ``max`` selects the earliest."""
    return F.negative(F.unix_date(day))
