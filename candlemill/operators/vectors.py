"""Per-ticker vectors of a year's daily changes, and tiling for pairwise comparison.

A self-join would produce a row for every ticker pair and send a large group to a single task.
Instead, each group is split into blocks of bounded size. Each pair of blocks is a *tile*, which
one task compares by matrix multiplication, returning only the few relevant pairs.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from candlemill.functions.returns import PERCENT_PLACES
from candlemill.functions.rounding import to_scaled_units
from candlemill.operators.groups import with_group_size
from candlemill.period import Period

MIN_DAYS = 60
BLOCK_TICKERS = 1000
DAYS_IN_LEAP_YEAR = 366


class Block(NamedTuple):
    """Tickers in ascending order and a row of daily changes for each, with NaN for missing days."""

    tickers: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(cls, vectors: pd.DataFrame) -> "Block":
        """Decode vectors produced by ``pack_vectors`` into a block."""
        sorted_vectors = vectors.sort_values("ticker")
        raw_bytes = np.frombuffer(
            b"".join(map(zlib.decompress, sorted_vectors["packed"])), np.uint8
        )
        bytes_by_day = (
            raw_bytes.reshape(-1, 8, DAYS_IN_LEAP_YEAR).transpose(0, 2, 1).copy()
        )
        return cls(
            sorted_vectors["ticker"].to_numpy(), bytes_by_day.view("<f8")[:, :, 0]
        )


def to_matrix(days: pd.Series, changes: pd.Series) -> np.ndarray:
    """Convert sparse vectors to a matrix with a column per day of the year, NaN where missing."""
    matrix = np.full((len(days), DAYS_IN_LEAP_YEAR), np.nan)
    for row, (columns, values) in enumerate(zip(days, changes, strict=True)):
        matrix[row, columns] = values
    return matrix


def build_change_vectors(
    bars: DataFrame, year: int, min_days: int = MIN_DAYS
) -> DataFrame:
    """Build a sparse vector for each ticker with at least ``min_days`` daily changes in a year.

    ``days`` holds zero-based days of the year. ``changes`` holds whole ten-thousandths of a
    percent, so dot products are exact and independent of how tickers are assigned to blocks.
    """
    point = F.struct(
        (F.dayofyear("trade_date") - 1).alias("day"),
        to_scaled_units("daily_pct_change", PERCENT_PLACES).alias("change"),
    )
    return (
        bars.where(Period.of_year(year).covers())
        .groupBy("ticker")
        .agg(
            F.collect_list(F.when(F.isnotnull("daily_pct_change"), point)).alias(
                "points"
            )
        )
        .where(F.size("points") >= min_days)
        .selectExpr("ticker", "points.day AS days", "points.change AS changes")
    )


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """Replace ``days`` and ``changes`` with a losslessly compressed binary ``packed`` column."""

    @F.pandas_udf("binary")
    def pack(days: pd.Series, changes: pd.Series) -> pd.Series:
        bytes_by_day = to_matrix(days, changes).astype("<f8")[:, :, None].view(np.uint8)
        # Integer-valued doubles are mostly zero bytes, so grouping by byte position compresses well.
        return pd.Series([zlib.compress(vector.T.tobytes()) for vector in bytes_by_day])

    return vectors.withColumn("packed", pack("days", "changes")).drop("days", "changes")


def group_into_tiles(
    vectors: DataFrame,
    group_keys: Sequence[str],
    block_size: int,
    members: DataFrame | None = None,
) -> GroupedData:
    """Group vectors into tiles so that each ticker pair in a group is compared in exactly one.

    Group membership comes from the vector's own columns or, if given, from ``members``, which may
    list a ticker in several groups. Blocks are assigned using only those keys, so vectors are
    replicated only for the final shuffle.
    """
    keys = (vectors if members is None else members).select("ticker", *group_keys)
    num_blocks = F.ceil(F.col("group_size") / block_size)
    block_id = F.pmod(F.xxhash64("ticker"), num_blocks).alias("block")
    assignments = (
        with_group_size(keys, "group_size", "ticker", group_keys)
        .groupBy("ticker")
        .agg(
            F.collect_list(
                F.struct(*group_keys, block_id, num_blocks.alias("blocks"))
            ).alias("seats")
        )
    )
    payload = vectors.drop(*group_keys)
    assigned = payload.join(assignments, "ticker").select(
        *payload.columns, F.inline("seats")
    )
    replicated = assigned.withColumn(
        "facing", F.expr("explode(sequence(0, blocks - 1))")
    )
    tile_keys = {
        "low": F.least("block", "facing"),
        "high": F.greatest("block", "facing"),
    }
    return (
        replicated.withColumns(tile_keys)
        .drop("facing", "blocks")
        .groupBy(*group_keys, "low", "high")
    )


def split_tile(tile: pd.DataFrame) -> tuple[Block, Block, np.ndarray]:
    """Return a tile's two blocks and a mask of the pairs to compare.

    When a block is paired with itself, the mask excludes duplicate pairs and self-pairs.
    """
    is_left = tile["block"] == tile["low"]
    left = Block.of(tile[is_left])
    if tile["low"].iloc[0] == tile["high"].iloc[0]:
        return left, left, ~np.tri(len(left.tickers), dtype=bool)
    right = Block.of(tile[~is_left])
    return left, right, np.ones((len(left.tickers), len(right.tickers)), dtype=bool)
