"""Helpers for order-independent result comparison with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first."""

    def sort_key(value):
        return (
            (False, 0)
            if value is None
            else (True, float(f"{value:.9g}") if isinstance(value, float) else value)
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, (int, float)):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    def rows_equal(left: tuple, right: tuple) -> bool:
        return len(left) == len(right) and all(map(values_equal, left, right))

    actual, expected = collect_sorted_rows(df), sort_rows(expected)
    mismatches = [
        (got, want) for got, want in zip(actual, expected) if not rows_equal(got, want)
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}; first: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (actual, expected): {mismatches[:2]}"


def assert_matches_sql(df: DataFrame, connection, sql: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query."""
    expected = connection.sql(sql)
    types = [str(column_type).lower() for column_type in expected.types]
    assert df.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_rows(df, expected.fetchall())
