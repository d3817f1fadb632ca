"""SparkSession setup and tuning for running jobs directly. Jobs also work in any other session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

WINDOW_BUFFER_ROWS_KEY = "spark.sql.windowExec.buffer.in.memory.threshold"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Fit a company's full history in the in-memory window buffer; the default holds 16 years.
    WINDOW_BUFFER_ROWS_KEY: "16384",
    # Jobs share most transformations, so let them reuse compiled code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# About four million bars in Parquet, which one task can sort in under 1 GB of memory.
_INPUT_BYTES_PER_PARTITION = 64 * 2**20

# Above this limit, per-partition overhead outweighs the savings from reduced spill.
_MAX_PARTITIONS = 200_000

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by the launcher."""
    builder = SparkSession.builder.appName("candlemill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def tune_parallelism(spark: SparkSession, input_bytes: int) -> None:
    """Set the session's parallelism from the input size, preserving explicitly set values."""
    for conf_key, num_tasks in compute_parallelism(
        input_bytes, spark.sparkContext.defaultParallelism
    ).items():
        if spark.conf.get(conf_key, None) is None:
            spark.conf.set(conf_key, num_tasks)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing parallelism, unless it is already configured.

    By default Spark starts a task per path, each of which sends kilobytes back to the driver.
    """
    cores = spark.sparkContext.defaultParallelism
    return _temporary_conf_if_unset(
        spark,
        LISTING_PARALLELISM_KEY,
        compute_parallelism(0, cores)[LISTING_PARALLELISM_KEY],
    )


def configure_window_buffer(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the window buffer size from ``SETTINGS``, unless one is already set."""
    return _temporary_conf_if_unset(
        spark, WINDOW_BUFFER_ROWS_KEY, SETTINGS[WINDOW_BUFFER_ROWS_KEY]
    )


def limit_batches_by_row_count(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches by row count only, unless a byte limit is already set.

    With any lower byte limit, Spark recomputes the size of every column in a batch after each row.
    """
    return _temporary_conf_if_unset(spark, BATCH_BYTES_KEY, 2**31 - 1)


def compute_parallelism(input_bytes: int, cores: int) -> dict[str, int]:
    """Compute the shuffle partition count and the parallelism for listing per-company folders.

    Adaptive query execution coalesces small partitions but never splits those of an aggregation
    or a window, so Spark's default of 200 is too low for large inputs.
    """
    num_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": max(num_partitions, cores),
        LISTING_PARALLELISM_KEY: max(4 * cores, 32),
    }


@contextmanager
def _temporary_conf_if_unset(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
