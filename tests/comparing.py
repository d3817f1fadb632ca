"""Assertion helpers for comparing job output with expected rows or a reference SQL query."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from candlemill.sources.inputs import INPUT_SCHEMAS


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same columns and rows as the query, ignoring row order."""
    columns, expected = run_sql(data_dir, sql)
    assert result_df.columns == columns, f"{result_df.columns} instead of {columns}"
    assert_same_rows(collect_rows(result_df), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats with a 1e-9 tolerance, other values exactly."""
    actual = sorted(actual, key=_order)
    expected = sorted(expected, key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        matches = row == expected_row or all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"{row} instead of {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _order(row: Sequence) -> tuple[list, list]:
    """Build a sort key with non-float values first, so rounding error cannot misalign rows."""
    exact_key = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_key = [f"{value:.5e}" if isinstance(value, float) else "" for value in row]
    return exact_key, float_key
