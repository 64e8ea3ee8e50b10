"""Helpers for comparing Spark results with DuckDB reference results over the same files."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from orderpulse.functions.times import to_micros
from orderpulse.plans import sql
from orderpulse.schemas import INPUT_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for every input table."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_reference_query(job: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL query in DuckDB."""
    with connect(data_dir) as connection:
        return connection.sql(sql.build_query(job)).to_arrow_table()


def run_query_with_shared_definitions(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the definitions shared by the reference queries in scope."""
    with connect(data_dir) as connection:
        return connection.sql(sql.with_shared_definitions(query)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    *,
    ordered: bool = False,
) -> None:
    """Assert that column names and rows match, with a float tolerance for differences in summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        [_normalize_value(row) for row in _timestamps_to_micros(table).to_pylist()]
        for table in (actual, expected)
    )
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _timestamps_to_micros(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to integers, since some values are outside the range of ``datetime``."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return to_micros(value) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_values = [None if isinstance(value, float) else repr(value) for value in row]
    return str(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b
