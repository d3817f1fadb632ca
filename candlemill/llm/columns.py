"""Helpers for adding an operator's output columns to a DataFrame with arbitrary column names.

Every operator passes unknown columns through and overwrites any that share a name with its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once regardless of downstream use."""
    field_names = df.select(struct_col).schema[0].dataType.names
    passthrough_cols = [
        _quoted_col(name) for name in _exclude_columns(df.columns, field_names)
    ]
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with the working columns."""
    row_struct = F.struct(*map(_quoted_col, df.columns)).alias("row")
    return df.select(
        row_struct, *[column.alias(name) for name, column in working_cols.items()]
    )


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and append the given result columns."""
    fields = _exclude_columns(df.schema["row"].dataType.names, result_cols)
    return df.select(
        *[F.col("row").getField(name).alias(name) for name in fields], *result_cols
    )


def _exclude_columns(names: Sequence[str], excluded: Sequence[str]) -> list[str]:
    return [name for name in names if name.lower() not in excluded]


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
