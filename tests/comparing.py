"""Helpers for order-insensitive row comparison with floating-point tolerance."""

import math
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from signalyard.plans import equivalent_sql

Row = dict[str, Any]


def collect_rows(df: DataFrame) -> list[Row]:
    """Collect a DataFrame's rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def run_named_query(name: str, data_dir: str) -> list[Row]:
    """Run one of the library's DuckDB statements against the tables in ``data_dir``."""
    return run_duckdb_sql(equivalent_sql.load_statement(name), data_dir)


def run_duckdb_sql(statement: str, data_dir: str) -> list[Row]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def drop_columns(rows: Sequence[Row], *columns: str) -> list[Row]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def index_by_key(rows: Sequence[Row], *key_columns: str) -> dict[tuple, Row]:
    """Index rows by ``key_columns``, asserting that the key is unique."""
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_columns} is not a key"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | Sequence[Row], expected: DataFrame | Sequence[Row]
) -> None:
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def nearest_rank(ascending: Sequence[float], percent: int) -> float:
    return ascending[-(-min(percent, 100) * len(ascending) // 100) - 1]


def _sort_key(row: Row) -> tuple[list[str], list[str]]:
    """Sort on exact values first, so that rounding differences cannot reorder rows that have a unique key."""
    exact, inexact = [], []
    for value in row.values():
        comparable = value.timestamp() if isinstance(value, datetime) else value
        (inexact if isinstance(value, float | list | dict) else exact).append(
            repr(comparable)
        )
    return exact, inexact


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, dict) and isinstance(wanted, dict):
        return list(got) == list(wanted) and _values_match(
            list(got.values()), list(wanted.values())
        )
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
