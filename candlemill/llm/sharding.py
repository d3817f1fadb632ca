"""Partition a corpus into size-bounded shards using extendible hashing.

A shard contains the documents whose id hashes share a bit prefix. Starting from a single bucket,
only buckets over the size limit are split on the next bit. A document's shard can therefore be
looked up by id, and shards within the limit remain stable as the corpus grows. See
Fagin et al., "Extendible Hashing: A Fast Access Method for Dynamic Files" (1979).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import pack_row, unpack_row
from candlemill.operators.groups import broadcast_if_small
from candlemill.operators.ordering import with_row_number
from candlemill.sources.stored import materialize

MAX_SHARD_BYTES = 256 * 2**20
MIN_SHARD_LIMIT_BYTES = 128 * 2**10
TARGET_SHARD_COUNT = 64

_HASH_BITS = 63
_BITS_PER_LEVEL = 8
_OUTPUT_COLUMNS = ("n_bytes", "shard", "depth", "prefix", "max_bytes", "oversized")


@dataclass(frozen=True)
class _DirectoryLevel:
    """One directory level, mapping each ``cell`` (a ``depth``-bit hash prefix) to its ``bucket``.

    Cells with deeper buckets are resolved in the next level. A flat directory would double in size
    with every extra bit of depth in its deepest bucket.
    """

    depth: int
    cells: DataFrame
    has_overflow: bool


def default_shard_limit(total_bytes: int) -> int:
    """Return 256 MiB, or less if the corpus would have too few shards for parallel reads."""
    return min(
        MAX_SHARD_BYTES, max(MIN_SHARD_LIMIT_BYTES, total_bytes // TARGET_SHARD_COUNT)
    )


def with_shard(docs: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Assign every row of ``docs(doc_id, text)`` to a shard of at most ``max_bytes`` of UTF-8 text.

    Adds ``n_bytes``, ``shard`` (named after the ``depth`` bits of its ``prefix``), ``depth``,
    ``prefix``, ``max_bytes`` (from ``default_shard_limit`` by default) and ``oversized``.

    Null text counts as zero bytes. A text over the limit gets its own shard and is flagged
    ``oversized``. Rows with equal or null ids cannot be split by hash; if their combined size
    exceeds the limit, they go to numbered overflow shards.
    """
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _HASH_BITS)
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    rows = pack_row(docs, hash=id_hash, n_bytes=text_bytes)
    entries = materialize(rows.select("hash", "n_bytes"))
    total_bytes = entries.agg(F.sum("n_bytes")).first()[0] or 0
    limit = default_shard_limit(total_bytes) if max_bytes is None else max_bytes
    if limit < 1:
        raise ValueError("A shard must be allowed at least one byte")

    levels = _build_directory(
        entries, limit, first_depth=(total_bytes // limit).bit_length() + 2
    )
    sharded = _assign_buckets(rows, levels).select("row", "n_bytes", "bucket.*")
    sharded = sharded.withColumn(
        "shard", F.expr("'h' || lpad(bin(prefix), depth, '0')")
    )
    if any(level.has_overflow for level in levels):
        sharded = _with_overflow_shards(sharded, limit)
    limit_cols = {
        "max_bytes": F.lit(limit).cast("bigint"),
        "oversized": F.col("n_bytes") > limit,
    }
    return unpack_row(sharded.withColumns(limit_cols), *_OUTPUT_COLUMNS)


def repartition_by_shard(sharded: DataFrame) -> DataFrame:
    """Repartition by shard and sort each shard's rows by ``doc_id``."""
    return sharded.repartition("shard").sortWithinPartitions("shard", "doc_id")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per shard to a new path and return per-shard row and byte counts."""
    repartition_by_shard(sharded).write.partitionBy("shard").parquet(path)
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(path)
    agg_exprs = F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    return written.groupBy("shard", "depth", "prefix").agg(*agg_exprs)


def _build_directory(
    entries: DataFrame, limit: int, first_depth: int
) -> list[_DirectoryLevel]:
    """Split buckets until they fit the limit, resolving several bits per pass over the sizes."""
    levels: list[_DirectoryLevel] = []
    min_depth = 0
    max_depth = min(first_depth, _HASH_BITS)
    while True:
        buckets = materialize(_split_buckets(entries, min_depth, max_depth, limit))
        is_pending = F.col("splits") & (F.col("depth") == max_depth)
        width = F.expr(f"shiftleft(1L, {max_depth} - depth)")
        pending_count, cell_count, overflow_count = buckets.agg(
            F.count_if(is_pending),
            F.zeroifnull(F.sum(F.when(~F.col("splits"), width))),
            F.count_if("overflows"),
        ).first()

        first_cell = F.col("prefix") * width
        cells = buckets.filter("NOT splits").select(
            F.explode(F.sequence(first_cell, first_cell + (width - 1))).alias("cell"),
            F.struct("depth", "prefix", "largest", "overflows").alias("bucket"),
        )
        if cell_count or not (levels or pending_count):
            levels.append(
                _DirectoryLevel(
                    max_depth, broadcast_if_small(cells, cell_count), overflow_count > 0
                )
            )
        if not pending_count:
            return levels

        pending = broadcast_if_small(
            buckets.filter(is_pending).select("prefix"), pending_count
        )
        in_pending_bucket = _hash_prefix(max_depth) == F.col("prefix")
        entries = materialize(entries.join(pending, in_pending_bucket, "semi"))
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_LEVEL, _HASH_BITS)


def _split_buckets(
    entries: DataFrame, min_depth: int, max_depth: int, limit: int
) -> DataFrame:
    """Return the buckets created within a depth range, and whether each ``splits`` further."""
    agg_funcs = {
        "n_bytes": F.sum,
        "n_rows": F.sum,
        "largest": F.max,
        "low": F.min,
        "high": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    row_stats = entries.selectExpr(
        "*", "1L AS n_rows", "n_bytes AS largest", "hash AS low", "hash AS high"
    )
    cells = row_stats.groupBy(_hash_prefix(max_depth).alias("cell")).agg(*agg_exprs)

    exploded = cells.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    prefix = F.expr(f"shiftright(cell, {max_depth} - depth) AS prefix")
    buckets = exploded.groupBy("depth", prefix).agg(*agg_exprs)

    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_is_splittable = F.min("low").over(sibling_window) < F.max("high").over(
        sibling_window
    )
    parent_splits = (
        F.sum("n_bytes").over(sibling_window) > limit
    ) & parent_is_splittable
    valid = buckets.withColumn("is_real", parent_splits | (F.col("depth") == 0)).filter(
        "is_real"
    )
    return valid.selectExpr(
        "depth",
        "prefix",
        "largest",
        f"n_bytes > {limit} AND low < high AS splits",
        f"n_bytes > {limit} AND low = high AND n_rows > 1 AS overflows",
    )


def _assign_buckets(df: DataFrame, levels: list[_DirectoryLevel]) -> DataFrame:
    for level in levels:
        cells = level.cells.withColumnRenamed("bucket", f"bucket_{level.depth}")
        df = df.withColumn("cell", _hash_prefix(level.depth)).join(
            cells, "cell", "left"
        )
    return df.withColumn(
        "bucket", F.coalesce(*[f"bucket_{level.depth}" for level in levels])
    )


def _with_overflow_shards(sharded: DataFrame, limit: int) -> DataFrame:
    """Split each overflowing bucket into numbered shards, with capacity set by its largest row."""
    row_id = F.monotonically_increasing_id()
    overflow_rows = materialize(sharded.filter("overflows").withColumn("copy", row_id))
    numbered = with_row_number(
        overflow_rows, "number", "shard", [F.xxhash64("row.text"), "copy"]
    )
    shard_name = F.expr(
        f"shard || '-' || ((number - 1) div greatest({limit} div largest, 1))"
    )
    reassigned = numbered.withColumn("shard", shard_name).drop("copy", "number")
    return sharded.filter("NOT overflows").unionByName(reassigned)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - depth)
