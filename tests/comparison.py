"""Helpers for comparing Spark results with DuckDB or with each other, ignoring row order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.schemas import INPUT_TABLES
from kerbside.sources.tables import get_table_path


def run_sql(data_dir: str, sql: str, tables: Iterable[str] = INPUT_TABLES) -> pa.Table:
    """Run a DuckDB query with the input tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table_name in tables:
            path = get_table_path(data_dir, table_name)
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(pattern).create_view(table_name)
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(plans: Iterable[str], substring: str) -> list[str]:
    """Return the FileScan nodes that contain `substring`, such as a path or column name."""
    nodes = (node for plan in plans for node in plan.splitlines())
    return [node for node in nodes if "FileScan" in node and substring in node]


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, to_sorted_rows(expected))


def assert_rows(actual: pa.Table | DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the table has exactly the expected rows, within floating-point tolerance."""
    actual = to_sorted_rows(actual)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: Sequence[object]) -> tuple:
    """Sort by non-float values first, so floating-point error rarely affects row order."""
    exact_key = [
        (v is None, v) for v in (None if isinstance(v, float) else v for v in row)
    ]
    return exact_key, [f"{v + 0.0:.7e}" if isinstance(v, float) else "" for v in row]
