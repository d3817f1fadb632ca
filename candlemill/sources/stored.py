"""Plain Parquet storage for fully overwritten results and append-only batch logs."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import conform_to_schema, fields_of
from candlemill.sources import folders

COMPLETE_MARKER = "_COMPLETE"

# Codec for persistent tables. Wide decimals are mostly padding, which Snappy compresses far worse.
COMPACT_CODEC = "zstd"


def store(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch space, where it survives executor loss."""
    return store(rows, f"{folders.scratch_folder(rows.sparkSession)}/rows")


class IterationCheckpoint:
    """Checkpoint a loop's state to shared scratch space, retaining only the last two versions."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = folders.scratch_folder(spark)
        self._versions = 0

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the next version. It may depend on the previous version, but not on older ones."""
        self._versions += 1
        return store(rows, f"{self._folder}/{self._versions % 2}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_row = spark.range(1).selectExpr(
        *[f"null AS {field.name}" for field in fields_of(schema)]
    )
    return conform_to_schema(null_row, schema).limit(0)


def read_parts(spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
    """Read zero or more Parquet folders as a single DataFrame."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


class BatchLog:
    """An append-only table with one folder per micro-batch of a stream.

    Appends are idempotent: a batch replayed after a restart overwrites its own folder. Readers see
    a batch only once it is committed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit one batch."""
        folder = f"{self._path}/batch={batch_id}"
        conform_to_schema(rows, self._schema).write.mode("overwrite").parquet(folder)
        folders.mark(self._spark, folder, COMPLETE_MARKER)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batch_folders = folders.marked_subfolders(
            self._spark, self._path, COMPLETE_MARKER
        )
        return read_parts(
            self._spark,
            self._schema,
            [f"{self._path}/{name}" for name in batch_folders],
        )
