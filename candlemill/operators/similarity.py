"""Similarity search over tickers' daily price changes."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.components import connected_components
from candlemill.operators.groups import with_group_size
from candlemill.operators.listing import with_known_industry
from candlemill.operators.vectors import (
    BLOCK_TICKERS,
    DAYS_IN_LEAP_YEAR,
    MIN_DAYS,
    Block,
    to_matrix,
    group_into_tiles,
    pack_vectors,
    split_tile,
)
from candlemill.sources.stored import materialize

# Compare correlations at this many decimals so that floating-point error never breaks a tie.
_COMPARISON_PLACES = 9


def industry_peers(
    vectors: DataFrame,
    companies: DataFrame,
    count: int = 3,
    min_days: int = MIN_DAYS,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Return each ticker's ``count`` most correlated peers in the same industry.

    The search is exact. Each tile emits only its local top peers for each ticker.
    """

    def find_tile_peers(tile: pd.DataFrame) -> pd.DataFrame:
        left, right, pair_mask = split_tile(tile)
        correlation, overlap = _compute_correlations(left, right, pair_mask, min_days)
        if left is right:
            directions = [(left, left, np.fmax(correlation, correlation.T), overlap)]
        else:
            directions = [
                (left, right, correlation, overlap),
                (right, left, correlation.T, overlap.T),
            ]
        top_peers = pd.concat(
            [_select_top_peers(*direction, count) for direction in directions]
        )
        return top_peers.assign(industry=tile["industry"].iloc[0])

    tiles = group_into_tiles(
        _pack_with_industry(vectors, companies), ["industry"], block_size
    )
    candidates = tiles.applyInPandas(
        find_tile_peers,
        """ticker string, peer string, industry string, shared_days bigint, correlation double,
        score double""",
    )
    rank = F.row_number().over(
        Window.partitionBy("ticker").orderBy(F.desc("score"), "peer")
    )
    return candidates.select(
        "ticker", rank.alias("place"), "peer", "industry", "shared_days", "correlation"
    ).where(F.col("place") <= count)


def find_comovement_groups(
    vectors: DataFrame,
    companies: DataFrame,
    min_correlation: float = 0.7,
    min_days: int = MIN_DAYS,
    block_size: int = BLOCK_TICKERS,
) -> DataFrame:
    """Find the connected components of highly correlated tickers within each industry.

    The full edge list is never materialized. Each tile emits only a ticker's degree and the
    smallest ticker in its local component, which is enough to merge components across tiles.
    """

    def find_tile_components(tile: pd.DataFrame) -> pd.DataFrame:
        left, right, pair_mask = split_tile(tile)
        correlation, _ = _compute_correlations(left, right, pair_mask, min_days)
        adjacency = np.round(correlation, _COMPARISON_PLACES) >= min_correlation
        return _find_local_components(left, right, adjacency).assign(
            industry=tile["industry"].iloc[0]
        )

    tiles = group_into_tiles(
        _pack_with_industry(vectors, companies), ["industry"], block_size
    )
    local_components = materialize(
        tiles.applyInPandas(
            find_tile_components,
            "ticker string, root string, links bigint, industry string",
        )
    )
    groups = connected_components(local_components.select("ticker", "root")).toDF(
        "ticker", "group_ticker"
    )
    members = local_components.groupBy("ticker", "industry").agg(
        F.sum("links").alias("link_count")
    )
    return members.join(
        with_group_size(groups, "group_size", "ticker", ["group_ticker"]), "ticker"
    )


def find_similar_pairs(
    vectors: DataFrame,
    min_similarity: float = 0.75,
    miss_rate: float = 0.01,
    block_size: int = BLOCK_TICKERS,
    seed: int = 0,
) -> DataFrame:
    """Find ticker pairs across all industries with cosine similarity at least ``min_similarity``.

    Random-hyperplane LSH assigns tickers to buckets of about one block each (Charikar, "Similarity
    Estimation Techniques from Rounding Algorithms", 2002), and only tickers in the same bucket are
    compared. Enough hash tables are used to miss a pair at the threshold with probability at most
    ``miss_rate``. Oversized buckets are tiled rather than truncated, and similarities are exact.
    """
    if not (0 < min_similarity < 1 and 0 < miss_rate < 1):
        raise ValueError("The similarity and the miss rate must lie between 0 and 1")
    nonzero_vectors = materialize(
        vectors.where("array_min(changes) < 0 OR array_max(changes) > 0")
    )
    num_planes = max(
        1, math.ceil(math.log2(max(nonzero_vectors.count(), 1) / block_size))
    )
    collision_probability = (1 - math.acos(min_similarity) / math.pi) ** num_planes
    num_tables = math.ceil(math.log(miss_rate) / math.log(1 - collision_probability))

    def find_tile_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        left, right, pair_mask = split_tile(tile)
        x = np.nan_to_num(left.changes)
        y = np.nan_to_num(right.changes)
        cosine = x @ y.T / np.sqrt(np.outer((x * x).sum(axis=1), (y * y).sum(axis=1)))
        i, j = np.nonzero(pair_mask & (cosine >= min_similarity))
        return pd.DataFrame(
            {"a": left.tickers[i], "b": right.tickers[j], "cosine": cosine[i, j]}
        )

    hashed = materialize(
        pack_vectors(
            nonzero_vectors.withColumn(
                "buckets", _lsh_buckets(num_planes, num_tables, seed)
            )
        )
    )
    members = hashed.select("ticker", F.posexplode("buckets").alias("repeat", "bucket"))
    return (
        group_into_tiles(
            hashed.drop("buckets"), ["repeat", "bucket"], block_size, members
        )
        .applyInPandas(find_tile_pairs, "a string, b string, cosine double")
        .groupBy(F.least("a", "b").alias("ticker"), F.greatest("a", "b").alias("peer"))
        .agg(F.max("cosine").alias("similarity"))
    )


def _pack_with_industry(vectors: DataFrame, companies: DataFrame) -> DataFrame:
    labelled = with_known_industry(vectors, companies).where("industry IS NOT NULL")
    return materialize(pack_vectors(labelled))


def _compute_correlations(
    left: Block, right: Block, pair_mask: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Pearson correlations over overlapping days, and the overlap counts.

    A correlation is NaN if the pair is outside ``pair_mask``, overlaps on fewer than ``min_days``
    days, or includes a constant series.
    """
    (x, has_x), (y, has_y) = _centre_on_median(left), _centre_on_median(right)
    overlap = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    squares_x = overlap * ((x * x) @ has_y.T)
    squares_y = overlap * (has_x @ (y * y).T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    both_vary = (scaled_var_x > 1e-14 * squares_x) & (scaled_var_y > 1e-14 * squares_y)
    var_product = np.where(
        pair_mask & both_vary & (overlap >= min_days),
        scaled_var_x * scaled_var_y,
        np.nan,
    )
    correlation = (overlap * (x @ y.T) - sum_x * sum_y) / np.sqrt(var_product)
    return np.clip(correlation, -1, 1), overlap.astype(np.int64)


def _centre_on_median(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return median-centred changes with missing days set to zero, and a mask of observed days.

    Centring keeps the sums small.
    """
    medians = np.array(
        [np.rint(np.median(row[~np.isnan(row)])) for row in block.changes]
    )
    return np.nan_to_num(block.changes - medians[:, None]), 1.0 - np.isnan(
        block.changes
    )


def _select_top_peers(
    block: Block,
    peer_block: Block,
    correlation: np.ndarray,
    overlap: np.ndarray,
    count: int,
) -> pd.DataFrame:
    """Select the ``count`` most correlated peers for each ticker in ``block``.

    Blocks are sorted by ticker, so a stable sort breaks ties by peer ticker.
    """
    score = np.round(correlation, _COMPARISON_PLACES)
    top_indices = np.argsort(-score, axis=1, kind="stable")[:, :count]
    i = np.indices(top_indices.shape)[0].ravel()
    j = top_indices.ravel()
    peers = {
        "ticker": block.tickers[i],
        "peer": peer_block.tickers[j],
        "shared_days": overlap[i, j],
        "correlation": correlation[i, j],
        "score": score[i, j],
    }
    return pd.DataFrame(peers).dropna()


def _find_local_components(
    left: Block, right: Block, adjacency: np.ndarray
) -> pd.DataFrame:
    """Return the degree and root (smallest reachable ticker) of each connected ticker in a tile."""
    tickers, node_ids = np.unique(
        np.concatenate([left.tickers, right.tickers]), return_inverse=True
    )
    i, j = np.nonzero(adjacency)
    src = node_ids[i]
    dst = node_ids[len(left.tickers) + j]
    root = np.arange(len(tickers))
    while (root[src] != root[dst]).any():
        edge_roots = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, edge_roots[1], edge_roots[0])
        root = root[root]
    degrees = np.bincount(np.concatenate([src, dst]), minlength=len(tickers))
    return pd.DataFrame({"ticker": tickers, "root": tickers[root], "links": degrees})[
        degrees > 0
    ]


def _lsh_buckets(num_planes: int, num_tables: int, seed: int) -> Column:
    """Return one LSH bucket ID per hash table, with one sign bit per random hyperplane."""

    @F.pandas_udf("array<bigint>")
    def hash_vectors(days: pd.Series, changes: pd.Series) -> pd.Series:
        normals = np.random.default_rng(seed).normal(
            size=(DAYS_IN_LEAP_YEAR, num_tables * num_planes)
        )
        sign_bits = np.nan_to_num(to_matrix(days, changes)) @ normals > 0
        return pd.Series(
            list(
                sign_bits.reshape(-1, num_tables, num_planes)
                @ (1 << np.arange(num_planes))
            )
        )

    return hash_vectors("days", "changes")
