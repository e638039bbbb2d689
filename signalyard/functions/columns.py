"""Helpers for building named columns from SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_sql_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame's columns."""
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def case_when(rules: Iterable[tuple[str, str]], default: str | None = None) -> str:
    """Build a CASE expression returning the label of the first matching ``(label, condition)`` rule, or ``default``."""
    branches = " ".join(
        f"WHEN {condition} THEN '{label}'" for label, condition in rules
    )
    else_clause = "" if default is None else f" ELSE '{default}'"
    return f"CASE {branches}{else_clause} END"


def struct_of(column_names: Iterable[str]) -> str:
    """Build a struct expression from the given columns."""
    return f"struct({', '.join(column_names)})"
