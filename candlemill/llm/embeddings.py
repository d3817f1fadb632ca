"""Shared helpers for building and searching a neighbour graph."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.llm.texts import bounded_slices
from candlemill.operators.groups import broadcast_if_small

LINKS_SCHEMA = "array<struct<node: bigint, score: double>>"

_LINK_BATCH_SIZE = 2**16
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Return one valid ``embedding`` per id, keeping the maximum if there are several.

    Drops rows with a null id, and vectors that are null, all zero, or contain null or non-finite
    values.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = df.select(F.col(id_column).cast("bigint"), "embedding").dropna()
    valid = valid.where(f"{is_finite} AND exists(embedding, x -> x <> 0)")
    return valid.groupBy(id_column).agg(F.max("embedding").alias("embedding"))


def content_hash(embedding: Column) -> Column:
    """Hash a vector so that equal vectors get the same hash regardless of their precision."""
    return F.xxhash64(embedding.cast("array<double>"))


def node_block_id(node: Column, num_blocks: int) -> Column:
    """Return the id of the graph block that stores a node's neighbourhood."""
    return F.pmod(F.xxhash64(node), F.lit(num_blocks))


def salted_cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    max_keys: int,
    num_tasks: Column,
    salt_by: str,
) -> PandasCogroupedOps:
    """Cogroup ``left`` and ``right`` on ``key``, which has at most ``max_keys`` distinct values.

    ``num_tasks`` aggregates a key's left rows into the number of tasks they need. If that is more
    than one, the left rows are salted across the tasks and the right rows are replicated to each.
    """
    salt_counts = left.groupBy(key).agg(F.ceil(num_tasks).alias("copies"))
    salt_counts = broadcast_if_small(salt_counts, max_keys)
    salt = F.expr(f"pmod(xxhash64({salt_by}), copies)")
    all_salts = F.expr("explode(sequence(0L, copies - 1))")
    left = left.join(salt_counts, key).withColumn("copy", salt).drop("copies")
    right = right.join(salt_counts, key).withColumn("copy", all_salts).drop("copies")
    return left.groupBy(key, "copy").cogroup(right.groupBy(key, "copy"))


def top_n_per_group(
    df: DataFrame, n: int, group_by: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``rank``.

    Each task drops its excess rows before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def serialize_vectors(embedding: Column) -> Column:
    """Serialize equal-length vectors to float32 bytes, which are cheap to shuffle."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        float32_max = np.finfo(np.float32).max
        values = np.clip(flatten_lists(vectors), -float32_max, float32_max).astype(
            "<f4"
        )
        return pa.array(
            [row.tobytes() for row in values.reshape(len(vectors), -1)], pa.binary()
        )

    return pack(embedding.cast("array<double>"))


def deserialize_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``serialize_vectors`` into a matrix with one row per vector."""
    width = len(vectors[0].as_py())
    fixed = vectors.cast(pa.binary(width)).combine_chunks()
    values = np.frombuffer(
        fixed.buffers()[1], "<f4", len(fixed) * width // 4, fixed.offset * width
    )
    return values.reshape(len(fixed), -1)


def flatten_lists(
    lists: pa.Array | pa.ChunkedArray, field: str | None = None
) -> np.ndarray:
    """Flatten a list array, optionally extracting one struct field from its items."""
    items = pc.list_flatten(lists)
    return (pc.struct_field(items, field) if field else items).to_numpy(
        zero_copy_only=False
    )


def get_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the parent list index of each item produced by ``flatten_lists``."""
    return np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def select_top_links(
    parents: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each parent's top ``k`` distinct nodes, by descending score.

    Duplicate (parent, node) pairs keep their first occurrence.
    """
    unique_nodes, codes = np.unique(nodes, return_inverse=True)
    distinct = np.unique(
        parents.astype(np.int64) * len(unique_nodes) + codes, return_index=True
    )[1]
    ordered = distinct[np.lexsort((-scores[distinct], parents[distinct]))]
    sizes = np.bincount(parents[ordered])
    ranks = np.arange(len(ordered)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return ordered[ranks < k]


def to_list_array(parents: np.ndarray, num_lists: int, items: pa.Array) -> pa.Array:
    """Group items into ``num_lists`` lists. The input must be sorted by parent index."""
    offsets = np.searchsorted(parents, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)


def to_link_lists(
    parents: np.ndarray, num_lists: int, nodes: np.ndarray, scores: np.ndarray
) -> pa.Array:
    """Group links into ``num_lists`` lists. The input must be sorted by parent index."""
    links = pa.StructArray.from_arrays(
        [pa.array(nodes), pa.array(scores)], ["node", "score"]
    )
    return to_list_array(parents, num_lists, links)


def merge_top_links(
    existing: pa.Array,
    parents: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> tuple[pa.Array, pa.Array]:
    """Merge candidates into each link list, and return its top ``k`` links and newly added nodes."""
    parents = np.concatenate([get_parent_indices(existing), parents])
    nodes = np.concatenate([flatten_lists(existing, "node"), nodes])
    scores = np.concatenate([flatten_lists(existing, "score"), scores])
    top_idx = select_top_links(parents, nodes, scores, k)
    added_idx = top_idx[top_idx >= len(existing.flatten())]
    links = to_link_lists(
        parents[top_idx], len(existing), nodes[top_idx], scores[top_idx]
    )
    return links, to_list_array(
        parents[added_idx], len(existing), pa.array(nodes[added_idx])
    )


def with_top_links(df: DataFrame, candidates: DataFrame, key: str, k: int) -> DataFrame:
    """Keep the top ``k`` of each row's ``links`` and the ``offered`` candidates for its key.

    The ``newcomers`` column lists the nodes that were newly added to each row's links.
    """
    grouped = candidates.groupBy(key).agg(
        F.flatten(F.collect_list("offered")).alias("offered")
    )
    passthrough = df.drop("links", "newcomers")
    passthrough_cols = passthrough.columns

    def merge_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["offered"].value_lengths().fill_null(0).to_numpy() + k
            for chunk in bounded_slices(sizes, _LINK_BATCH_SIZE):
                offered = batch["offered"][chunk]
                flattened = (
                    get_parent_indices(offered),
                    flatten_lists(offered, "node"),
                    flatten_lists(offered, "score"),
                )
                links, added_nodes = merge_top_links(
                    batch["links"][chunk], *flattened, k
                )
                output = batch[chunk].select(passthrough_cols)
                yield output.append_column("links", links).append_column(
                    "newcomers", added_nodes
                )

    joined = df.drop("newcomers").join(grouped, key, "left")
    schema = (
        f"{passthrough.schema.toDDL()}, links {LINKS_SCHEMA}, newcomers array<bigint>"
    )
    return joined.mapInArrow(merge_candidates, schema)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each query finishes, so they don't accumulate across iterations."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
