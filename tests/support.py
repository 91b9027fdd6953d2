"""Test helpers for comparing tables and inspecting query plans."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmarket.jobs import definitions
from reelmarket.sources.tables import SCHEMAS

TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> "duckdb.DuckDBPyConnection":
    """Return an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    return pa.table(connect_duckdb(data_dir).sql(definitions.build_query(name)))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, preserving row order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that rows match, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_same(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert rows_match, f"found {left!r:.400}, expected {right!r:.400}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} != {_column_types(expected_table)}"
    assert_same_rows(actual_table, to_tuples(expected_table))


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error cannot reorder rows."""
    normalized = (
        value.timestamp() if isinstance(value, datetime) else value for value in row
    )
    exact_keys = [
        repr(key) for key, value in zip(normalized, row) if not isinstance(value, float)
    ]
    return exact_keys, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _is_same(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
