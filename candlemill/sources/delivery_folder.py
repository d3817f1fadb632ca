"""Read delivered CSV files from a folder by opening them by name on the executors.

Spark's built-in readers open every file in a folder, so one unrelated corrupt file fails the job,
and they skip names that start with ``_`` or ``.``. Here a DataFrame of file names determines what
is read. Access goes through PyArrow, which supports mounted paths, HDFS and common object stores.
"""

import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.defaults import FILE_SUFFIX
from candlemill.functions.names import decoded_file_name
from candlemill.sources import folders
from candlemill.sources.inputs import file_stream_options

BLOCK_BYTES = 4 * 2**20

_VALID_FILE_NAME = re.compile(rb"[^/\x00]{1,255}")
_BLANK_LINE = re.compile(rb"(?:\xef\xbb\xbf)*\r?\n?")


def with_size(files: DataFrame, folder: str) -> DataFrame:
    """Add the ``size`` in bytes of each ``file_name``, or null if it is not in the folder."""
    uri = resolve_arrow_uri(files.sparkSession, folder)

    def add_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            sizes = [
                (
                    filesystem.get_file_info(f"{root}/{name}").size
                    if _VALID_FILE_NAME.fullmatch(name.encode())
                    else None
                )
                for name in batch["file_name"].to_pylist()
            ]
            yield batch.append_column("size", pa.array(sizes, pa.int64()))

    return _repartition_across_tasks(files, "file_name").mapInArrow(
        add_file_sizes, f"{files.schema.toDDL()}, size long"
    )


def list_all_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` and ``size`` of every file, including hidden and empty files."""
    uri = resolve_arrow_uri(spark, folder)

    def list_folder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for _ in batches:
            files = [
                info
                for info in filesystem.get_file_info(fs.FileSelector(root))
                if info.is_file
            ]
            names = pa.array([file.base_name for file in files], pa.string())
            sizes = pa.array([file.size for file in files], pa.int64())
            yield pa.record_batch({"file_name": names, "size": sizes})

    return spark.range(1, numPartitions=1).mapInArrow(
        list_folder, "file_name string, size long"
    )


def read_blocks(
    files: DataFrame, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read each file with a non-null ``size`` as one or more rows with a ``header`` and ``body``.

    Each body contains the data lines that start within one block of ``block_bytes``, so a very
    large file is split across many tasks.
    """
    offsets = F.expr(f"explode(sequence(0L, greatest(size - 1, 0L), {block_bytes}L))")
    blocks = files.filter("size IS NOT NULL").withColumn("start", offsets)
    return _read(blocks, folder, block_bytes)


def read_headers(files: DataFrame, folder: str) -> DataFrame:
    """Read the ``header`` line of each file with a non-null ``size``."""
    return _read(
        files.filter("size IS NOT NULL").withColumn("start", F.lit(0)), folder, length=0
    )


def stream_arrivals(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``file_name`` of each new company file in the folder without opening the file."""
    reader = spark.readStream.format("binaryFile").options(
        **file_stream_options(files_per_batch)
    )
    files = reader.load(
        folder,
        schema="path string, modificationTime timestamp, length long, content binary",
        pathGlobFilter=f"*{FILE_SUFFIX}",
    )
    return files.select(
        decoded_file_name(F.col("_metadata.file_name")).alias("file_name")
    )


def is_ignored_by_stream() -> Column:
    """Return a predicate for hidden or empty files, which ``stream_arrivals`` skips."""
    return F.col("file_name").rlike("^[_.]") | (F.col("size") == 0)


def resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the PyArrow-compatible URI of a folder, which must exist."""
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    return re.sub("^s3[an]:", "s3:", folders.as_uri(spark, folder))


def _read(blocks: DataFrame, folder: str, length: int) -> DataFrame:
    uri = resolve_arrow_uri(blocks.sparkSession, folder)

    def read_header_and_body(
        file: io.BufferedReader, start: int
    ) -> tuple[bytes, bytes]:
        header = next((line for line in file if not _BLANK_LINE.fullmatch(line)), b"")
        if file.tell() < start:
            file.seek(start - 1)
            file.readline()
        remaining = start + length - file.tell()
        body = file.read(remaining - 1) + file.readline() if remaining > 0 else b""
        return header.removesuffix(b"\n"), body

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                path = f"{root}/{block['file_name']}"
                with io.BufferedReader(filesystem.open_input_file(path)) as file:
                    raw_parts = read_header_and_body(file, block["start"])
                header, body = (
                    pa.array([part.decode("utf-8", "replace")]) for part in raw_parts
                )
                row = batch.slice(row_index, 1)
                yield row.append_column("header", header).append_column("body", body)

    schema = f"{blocks.schema.toDDL()}, header string, body string"
    return _repartition_across_tasks(blocks, "file_name", "start").mapInArrow(
        read_partition, schema
    )


def _repartition_across_tasks(df: DataFrame, *key: str) -> DataFrame:
    """Repartition with an explicit count, as size-based coalescing would leave only a few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )
