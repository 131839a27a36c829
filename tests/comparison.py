"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tilltrace.plans.definitions import inline_shared_views


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def _normalize_value(column_name: str, value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset() if value.tzinfo else value
    if column_name == "data" and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return value


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return sorted row tuples with naive UTC timestamps, sorting on float columns last to tolerate rounding errors."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = [
        tuple(_normalize_value(name, value) for name, value in row.items())
        for row in table.to_pylist()
    ]
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def get_expected_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the sorted result rows of `sql`, which may reference the shared views of the SQL definitions."""
    return sorted_rows(run_sql(inline_shared_views(sql), data_dir))


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    types = (
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    )
    return list(zip(table.column_names, types))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{_get_column_types(table)} instead of {_get_column_types(expected)}"
    assert (
        table.num_rows == expected.num_rows
    ), f"{table.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(table), sorted_rows(expected)):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
