"""Helpers for the cluster's shared file system, accessed through Spark's Hadoop configuration."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("brief_scratch", default=None)


def job_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return the job's subfolder of ``output_dir``, or a new scratch folder if that is not set."""
    return f"{output_dir}/{job}" if output_dir else scratch_folder(spark)


def scratch_folder(spark: SparkSession) -> str:
    """Return a new temporary folder accessible to all executors and deleted on application exit."""
    name = f"candlemill-{uuid.uuid4().hex}"
    if parent_dir := _scoped_scratch_dir.get():
        return f"{parent_dir}/{name}"
    filesystem, path = _resolve_hadoop_path(spark, f"{_shared_folder(spark)}/{name}")
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return path.toString()


@contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside this context when it exits."""
    scoped_dir = scratch_folder(spark)
    token = _scoped_scratch_dir.set(scoped_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        filesystem, path = _resolve_hadoop_path(spark, scoped_dir)
        filesystem.cancelDeleteOnExit(path)
        filesystem.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def as_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as Spark would resolve it."""
    _, path = _resolve_hadoop_path(spark, location)
    return path.toUri().toASCIIString()


def create(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within the same file system. The target must not already exist."""
    filesystem, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def mark(spark: SparkSession, folder: str, marker: str) -> None:
    """Write an empty marker file to a folder. Spark's readers skip names that start with ``_``."""
    filesystem, path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    filesystem.create(path).close()


def marked_subfolders(spark: SparkSession, folder: str, marker: str) -> list[str]:
    """Return the sorted names of the subfolders that contain the marker file."""
    filesystem, pattern = _resolve_hadoop_path(spark, f"{folder}/*/{marker}")
    statuses = filesystem.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def get_change_fingerprint(spark: SparkSession, location: str) -> tuple[int, int, int]:
    """Return the modification time, file count and size, used to detect overwrites and appends."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    summary = filesystem.getContentSummary(path)
    modified_at = filesystem.getFileStatus(path).getModificationTime()
    return modified_at, summary.getFileCount(), summary.getLength()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)
