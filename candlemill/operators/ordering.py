"""Distributed row numbering and ranking for groups that are too large for one task.

Spark processes each window partition in a single task. That works for one company's bars, but not
for a year, an industry or the whole market, which grow with the number of tickers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.groups import with_group_minimum
from candlemill.sources.stored import materialize

# monotonically_increasing_id stores the row index within its partition in the lower 33 bits.
_ROW_BITS = 33


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's zero-based global ``position`` in the total order defined by ``order_by``.

    Rows are range-partitioned into roughly equal partitions, even if their values are skewed. The
    result is materialized because the range boundaries are sampled and would change on recomputation.
    A position is the row count of all earlier partitions plus the row's index within its own.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    partitioned = partitioned.withColumn("_slice", F.shiftright("_id", _ROW_BITS))

    # One row per shuffle partition, so both the global window and the broadcast are bounded.
    partition_sizes = partitioned.groupBy("_slice").count()
    rows_before = F.sum("count").over(Window.orderBy("_slice")) - F.col("count")
    offsets = F.broadcast(
        partition_sizes.select("_slice", rows_before.alias("_offset"))
    )

    position = F.col("_offset") + F.col("_id") % 2**_ROW_BITS
    return partitioned.join(offsets, "_slice").select(
        *df.columns, position.alias("position")
    )


def with_lead(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    order_by: Sequence[str],
    offset: int,
) -> DataFrame:
    """Add the ``value`` from ``offset`` rows ahead in the same group, like SQL's ``lead``."""
    indexed = with_position(df, [group_col, *order_by])
    shifted = indexed.select(
        group_col, F.expr(f"position - {offset} AS position"), value.alias(output_col)
    )
    return indexed.join(shifted, [group_col, "position"], "left").select(
        *df.columns, output_col
    )


def with_row_number(
    df: DataFrame, output_col: str, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add SQL's ``row_number`` per ``group_col`` under a total order. Null keys form one group."""
    indexed = with_group_minimum(
        with_position(df, [group_col, *order_by]), "_first", "position", [group_col]
    )
    return indexed.select(
        *df.columns, F.expr("position - _first + 1").alias(output_col)
    )


def with_descending_rank(
    df: DataFrame, output_col: str, group_col: str, score_col: str, key: str
) -> DataFrame:
    """Add SQL's ``rank`` per ``group_col`` by descending ``score_col``; null for a null score.

    ``key`` identifies a row within its group and spreads large sets of tied rows across tasks.
    """
    indexed = with_position(df, [group_col, F.desc_nulls_last(score_col), key])
    with_tie_start = with_group_minimum(
        indexed, "_tied", "position", [group_col, score_col]
    )
    with_group_start = with_group_minimum(
        with_tie_start, "_first", "position", [group_col]
    )
    rank = F.when(F.isnotnull(score_col), F.expr("_tied - _first + 1"))
    return with_group_start.select(*df.columns, rank.alias(output_col))
