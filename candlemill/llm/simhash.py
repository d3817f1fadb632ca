"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each fingerprint is described by its Hamming distances to a set of fixed fingerprints, the *pivots*.
By the triangle inequality, the difference between two fingerprints' distances to any pivot is a
lower bound on their own distance. Pairs are pruned by the largest such bound, and only the
remaining candidates are verified.

Pivot distances also drive candidate generation. The 64 bits are split into ``max_distance + 2``
blocks, and each pivot differs from a common origin in one block only. The distance to a pivot minus
the distance to the origin therefore depends on that block alone. Near duplicates match on at least
two full blocks, so they share the *cell* keyed by those blocks' relative distances, and there are
no false negatives. This holds for any block layout, so cells skewed by many near duplicates are
split again using a different layout.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.columns import pack_row, unpack_row
from candlemill.llm.texts import bounded_slices, map_text_chunks
from candlemill.operators.components import connected_components
from candlemill.operators.groups import (
    salted_left_join,
    with_group_minimum,
    with_group_size,
)
from candlemill.sources.stored import materialize

_HASH_SEED = 42
_PIVOTS_PER_ZONE = 12

# The most hashes that a uint16 counter can tally; also the batch size for comparing fingerprints.
_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """The shingle size in words and the maximum Hamming distance between near duplicates.

    Cells with more than ``tile_rows`` fingerprints are split across tasks; results are unaffected.
    """

    shingle_words: int = 3
    max_distance: int = 2
    tile_rows: int = 512


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a full text's 64-bit SimHash: the bits set in over half its XXH64 shingle hashes.

    Text is ASCII-lowercased and split into words on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms one shingle. Null text or text with no words has fingerprint 0.
    """

    def make_hasher() -> Callable[[list[bytes]], list[int]]:
        return lambda texts: [_compute_simhash(text, shingle_words) for text in texts]

    return map_text_chunks(text, make_hasher, "bigint")


def near_duplicate_groups(
    docs: DataFrame, likeness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each row of ``docs(doc_id, text)``.

    The component id is the smallest ``doc_id`` in the row's connected component of near duplicates.
    All texts with no words count as duplicates of each other. Duplicate rows are preserved. Rows
    with a null id are grouped as usual, and a component with only null ids gets a null id.
    """
    fingerprints = _fingerprint_documents(docs, F.col("doc_id"), likeness)
    representatives = _get_group_representatives(fingerprints, likeness).drop("member")
    grouped = salted_left_join(fingerprints, representatives, "fingerprint", "member")
    return grouped.selectExpr(
        "member AS doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest ``doc_id``.

    Null ids sort last. Ties on id are broken by text hash, and ties on both are broken arbitrarily.
    All null and empty texts belong to one group.
    """
    text_hash = F.xxhash64("text").alias("text")
    row_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", text_hash)
    groups = _get_group_representatives(
        _fingerprint_documents(docs, row_key, likeness), likeness
    )
    keys_to_keep = groups.filter("member = first").select(
        _format_identity(F.col("member")).alias("name")
    )
    # Duplicates are dropped map-side. The text is shuffled once; the join reuses that partitioning.
    deduplicated = pack_row(docs, name=_format_identity(row_key)).dropDuplicates(
        ["name"]
    )
    return unpack_row(deduplicated.join(keys_to_keep, "name"))


def fingerprint_links(
    fingerprints: DataFrame, likeness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(one, other)`` connecting each distinct ``fingerprint`` to its neighbors.

    Each task reduces its verified pairs to a spanning forest, so the edge count for a cluster of
    near duplicates is roughly its number of members.
    """
    origin, block_pivots = _build_pivots(likeness.max_distance)
    pivots = np.concatenate([[origin], *block_pivots])

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                batch["members"].value_lengths().to_numpy(), _BATCH_SIZE
            ):
                yield _build_spanning_forest(
                    batch["members"][chunk], pivots, likeness.max_distance
                )

    return comparison_tiles(fingerprints, likeness).mapInArrow(
        generate_edges, "one bigint, other bigint"
    )


def comparison_tiles(
    fingerprints: DataFrame, likeness: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Group distinct fingerprints into small ``members`` arrays that cover every matching pair."""
    candidates = _split_cells(fingerprints.withColumn("cell", F.lit(0)), likeness)

    # Split cells that are too large for one tile into parts, with one tile per pair of parts.
    part_count = F.ceil(F.col("size") / likeness.tile_rows)
    replicas = candidates.withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), part_count)
    )
    replicas = replicas.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), part_count - 1))
    )
    replicas = replicas.filter((F.col("part") != F.col("partner")) | (part_count == 1))
    tiles = replicas.groupBy(
        "cell", F.least("part", "partner"), F.greatest("part", "partner")
    )
    return tiles.agg(F.collect_list("fingerprint").alias("members")).select("members")


def _format_identity(row_key: Column) -> Column:
    return F.concat_ws(":", row_key["doc_id"], row_key["text"])


def _fingerprint_documents(
    docs: DataFrame, member_id: Column, likeness: SimHashConfig
) -> DataFrame:
    simhash = fingerprint(F.col("text"), likeness.shingle_words)
    return materialize(
        docs.select(member_id.alias("member"), simhash.alias("fingerprint"))
    )


def _get_group_representatives(
    fingerprints: DataFrame, likeness: SimHashConfig
) -> DataFrame:
    """Return the minimum ``member`` per fingerprint, and its component's minimum as ``first``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots = connected_components(fingerprint_links(distinct, likeness)).toDF(
        "fingerprint", "root"
    )
    linked = materialize(distinct.join(roots, "fingerprint"))
    representatives = with_group_minimum(linked, "first", "member", ["root"]).select(
        "fingerprint", "first"
    )
    joined = distinct.join(representatives, "fingerprint", "left")
    return joined.withColumn("first", F.coalesce("first", "member"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _split_cells(
    members: DataFrame, likeness: SimHashConfig, stride: int = 1
) -> DataFrame:
    """Split each ``cell`` using one block layout, keeping new cells with a ``size`` above one.

    A cell is split recursively if that replicates fewer rows than tiling it would.
    """
    origin, block_pivots = _build_pivots(likeness.max_distance, stride)
    cells = members.select(
        "fingerprint", F.explode(_compute_cell_keys(origin, block_pivots)).alias("cell")
    )
    candidates = materialize(
        with_group_size(cells, "size", "fingerprint", ["cell"]).filter("size > 1")
    )

    is_skewed = F.col("size") > math.comb(len(block_pivots), 2) * likeness.tile_rows
    skewed = candidates.filter(is_skewed)
    next_stride = stride * len(block_pivots)
    next_has_empty_block = next_stride * (len(block_pivots) - 1) >= 64
    if next_has_empty_block or skewed.isEmpty():
        return candidates
    return candidates.filter(~is_skewed).union(
        _split_cells(skewed, likeness, next_stride)
    )


def _build_pivots(
    max_distance: int, stride: int = 1
) -> tuple[np.int64, list[np.ndarray]]:
    """Return the origin and, for each block, pivots that differ from it only within that block.

    Bits are assigned to blocks round-robin, ``stride`` bits at a time.
    """
    rng = np.random.default_rng(_HASH_SEED)
    n_blocks = max_distance + 2
    origin = np.frombuffer(rng.bytes(8), "<i8")[0]
    block_ids = np.arange(64) // stride % n_blocks
    masks = [np.packbits(block_ids == block).view("<i8") for block in range(n_blocks)]
    noise = np.frombuffer(rng.bytes(8 * n_blocks * _PIVOTS_PER_ZONE), "<i8").reshape(
        n_blocks, -1
    )
    return origin, [
        origin ^ (flips & mask) for flips, mask in zip(noise, masks, strict=True)
    ]


def _compute_cell_keys(origin: np.int64, block_pivots: list[np.ndarray]) -> Column:
    """Return a fingerprint's cell key for each pair of blocks, scoped to its current ``cell``."""

    def distance_sql(pivot: np.int64) -> str:
        return f"bit_count(fingerprint ^ {pivot}L)"

    block_exprs = [
        ", ".join(f"{distance_sql(pivot)} - {distance_sql(origin)}" for pivot in pivots)
        for pivots in block_pivots
    ]
    pairs = enumerate(map(", ".join, combinations(block_exprs, 2)))
    return F.array(
        *[F.expr(f"xxhash64(cell, {pair_id}, {pair})") for pair_id, pair in pairs]
    )


def _build_spanning_forest(
    tiles: pa.ListArray, pivots: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return an edge from each non-root fingerprint to its component's root within its tile."""
    hashes = tiles.flatten().to_numpy().view(np.uint64)
    tile_ids = np.repeat(np.arange(len(tiles)), tiles.value_lengths().to_numpy())
    pivot_table = np.bitwise_count(hashes[:, None] ^ pivots.view(np.uint64)).view(
        np.int8
    )

    # Sort by tile and first pivot distance, so a row's candidates follow it, up to ``window_end``.
    sort_key = tile_ids * 256 + pivot_table[:, 0]
    order = np.lexsort((hashes, sort_key))
    hashes = hashes[order]
    pivot_table = pivot_table[order]
    sort_key = sort_key[order]
    window_end = np.searchsorted(sort_key, sort_key + max_distance, "right")

    roots = np.arange(len(hashes))
    rows, offset = roots.copy(), 1
    while len(rows := rows[rows + offset < window_end[rows]]):
        unmerged = rows[roots[rows] != roots[rows + offset]]
        candidates = unmerged[
            np.abs(pivot_table[unmerged] - pivot_table[unmerged + offset]).max(axis=1)
            <= max_distance
        ]
        distances = np.bitwise_count(hashes[candidates] ^ hashes[candidates + offset])
        verified = candidates[distances <= max_distance]
        roots = _union_sets(roots, verified, verified + offset)
        offset += 1
    non_roots = np.flatnonzero(roots != np.arange(len(hashes)))
    signed = hashes.view(np.int64)
    return pa.record_batch(
        {"one": signed[non_roots], "other": signed[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every row points to its set's smallest index."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
