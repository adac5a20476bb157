"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def column_to_list(column: pa.ChunkedArray) -> list:
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        return [
            None if ts is None else ts / 1e6
            for ts in column.cast(pa.int64()).to_pylist()
        ]

    return list(zip(*map(column_to_list, table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, with timestamps as epoch seconds."""
    actual_rows = sorted(as_tuples(result), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _rows_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; found, wanted: {mismatches[:3]}"
    unpaired = actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    assert (
        not unpaired
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; unpaired: {unpaired[:3]}"


def assert_same_table(result: DataFrame, expected: pa.Table) -> None:
    """Assert that the result matches the expected table's column names, types and rows."""
    table = result.toArrow()
    assert table.column_names == expected.column_names
    assert [t.id for t in table.schema.types] == [t.id for t in expected.schema.types]
    assert_rows(table, as_tuples(expected))


def _sort_key(row: tuple) -> list[tuple]:
    def value_key(value: object) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, round(value + 1.2345e-7, 6) if isinstance(value, float) else value)

    return [value_key(value) for value in row]


def _rows_match(actual: tuple, expected: tuple) -> bool:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float | int):
            return math.isclose(a, b, rel_tol=1e-15, abs_tol=1e-7) or (
                a != a and b != b
            )
        return a == b

    return all(values_match(a, b) for a, b in zip(actual, expected, strict=True))
