"""Filter a large table by series and date without shuffling it.

Each series' dates are packed into 64-day bitmasks. Dates tend to be consecutive, so the masks can
still be broadcast when the key set itself is far too large.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.groups import MAX_BROADCAST_ROWS

# At 12 bytes each, this many masks take 60 MB.
MAX_BROADCAST_MASKS = 5_000_000

_BLOCK = "shiftright(unix_date(trade_date), 6)"
_BIT = "shiftleft(1L, unix_date(trade_date) & 63)"


def can_broadcast(keys: DataFrame, series_col: str) -> bool:
    """Return whether ``join_on_day_masks`` can broadcast the masks for ``keys`` or any subset."""
    if keys.count() <= MAX_BROADCAST_ROWS:
        return True
    row_count, mask_count = (
        _build_day_masks(keys, series_col)
        .selectExpr("count(*)", "sum(size(_masks))")
        .first()
    )
    return row_count <= MAX_BROADCAST_ROWS and (mask_count or 0) <= MAX_BROADCAST_MASKS


def join_on_day_masks(
    rows: DataFrame,
    keys: DataFrame,
    series_col: str,
    how: Literal["left_semi", "left_anti"],
) -> DataFrame:
    """Semi- or anti-join on ``series_col`` and ``trade_date`` without shuffling ``rows``."""
    condition = F.expr(
        f"{series_col} = _series AND (try_element_at(_masks, {_BLOCK}) & {_BIT}) <> 0"
    )
    return rows.join(F.broadcast(_build_day_masks(keys, series_col)), condition, how)


def _build_day_masks(keys: DataFrame, series_col: str) -> DataFrame:
    blocks = keys.groupBy(
        F.col(series_col).alias("_series"), F.expr(_BLOCK).alias("block")
    )
    masks = blocks.agg(F.expr(f"bit_or({_BIT}) AS mask")).filter("block IS NOT NULL")
    masks_by_block = F.expr(
        "map_from_entries(collect_list(struct(block, mask))) AS _masks"
    )
    return masks.groupBy("_series").agg(masks_by_block)
