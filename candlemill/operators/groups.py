"""Salted joins and group aggregates for data with skewed keys.

Each row gets a salt derived from a column that varies within its group. The other side of the join
is replicated once per salt present in the group, and the join key is the group plus the salt. This
spreads a hot key across tasks without replicating small groups for salts they do not use.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 256

# A million narrow rows produce a hash table of a few tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known ``max_row_count`` is within the broadcast limit."""
    return F.broadcast(df) if max_row_count <= MAX_BROADCAST_ROWS else df


def with_salt(df: DataFrame, column: str, salts: int = NUM_SALT_BUCKETS) -> DataFrame:
    """Add a ``salt`` hashed from ``column``, so it is deterministic across task retries."""
    return df.withColumn("salt", F.expr(f"pmod(xxhash64({column}), {salts})"))


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join skewed ``df`` to a lookup that is unique on ``join_key``, salting by ``spread_by``."""
    salted = with_salt(df, spread_by)
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def with_group_minimum(
    df: DataFrame, output_col: str, input_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add the minimum of ``input_col`` within each row's group. Group keys are matched null-safely."""
    return _with_group_aggregate(df, output_col, input_col, group_cols, F.min, F.min)


def with_group_size(
    df: DataFrame, output_col: str, key: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add the row count of each row's group. ``key`` identifies a row within its group."""
    return _with_group_aggregate(df, output_col, key, group_cols, F.count, F.sum)


def _with_group_aggregate(
    df: DataFrame,
    output_col: str,
    input_col: str,
    group_cols: Sequence[str],
    partial_agg: Callable[[str], Column],
    final_agg: Callable[[str], Column],
) -> DataFrame:
    salted = with_salt(df, input_col)
    key_aliases = {key: f"_same_{key}" for key in [*group_cols, "salt"]}
    aggregates = (
        salted.groupBy(*key_aliases)
        .agg(partial_agg(input_col).alias(output_col))
        .withColumn(
            output_col, final_agg(output_col).over(Window.partitionBy(*group_cols))
        )
        .withColumnsRenamed(key_aliases)
    )
    join_conditions = [
        F.expr(f"{key} <=> {alias}") for key, alias in key_aliases.items()
    ]
    return salted.join(aggregates, join_conditions, "left").select(
        *df.columns, output_col
    )
