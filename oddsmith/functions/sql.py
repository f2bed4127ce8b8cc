"""Safely escaped SQL fragments for generating per-feature expressions.

A fitted model compiles to thousands of comparisons. Passing them to Spark as SQL strings takes one JVM
call per column, whereas the Column API takes several per comparison.
"""

import math
from collections.abc import Iterable, Mapping
from numbers import Integral

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: bool | int | float | str | None) -> str:
    """Format a Python value as a SQL literal. Doubles keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The dollar sign is escaped because the SQL parser would substitute ${...}.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, Integral):
        return str(value)
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{float(value)}')"


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def double_array(values: Iterable[float | None]) -> str:
    """Build a large array of doubles from a single string, so Spark has only one literal to analyse."""
    csv_values = ",".join(
        "" if value is None else repr(float(value)) for value in values
    )
    return f"try_cast(split('{csv_values}', ',') AS array<double>)"


def total(terms: Iterable[str]) -> str:
    """Sum one or more SQL expressions, grouping the terms to keep the expression tree shallow."""
    terms = list(terms)
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 8])})" for i in range(0, len(terms), 8)]
    return terms[0]


def case_when(
    branches: Iterable[tuple[str, object]], otherwise: object, dtype: str
) -> str:
    """Build a CASE expression from (SQL condition, literal value) pairs and cast it to ``dtype``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in branches
    )
    case_expr = (
        f"CASE {when_clauses} ELSE {literal(otherwise)} END"
        if when_clauses
        else literal(otherwise)
    )
    return f"CAST({case_expr} AS {dtype})"


def translate(key_expr: str, mapping: Mapping[str | None, object], dtype: str) -> str:
    """Build a SQL lookup of ``key_expr`` in ``mapping``. A ``None`` key matches null; unmapped keys return null."""
    entries = {key: value for key, value in mapping.items() if key is not None}
    keys, values = (array(map(literal, items)) for items in (entries, entries.values()))
    lookup_expr = (
        f"try_element_at(map_from_arrays({keys}, {values}), {key_expr})"
        if entries
        else "NULL"
    )
    return f"CAST(if({key_expr} IS NULL, {literal(mapping.get(None))}, {lookup_expr}) AS {dtype})"


def is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NumericType)


def present(df: DataFrame, column: str) -> str:
    """Normalize NaN to null and -0 to 0, so missing-value and equality checks behave consistently."""
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return f"(nanvl({quote(column)}, NULL) + 0)"
    return quote(column)


def as_number(df: DataFrame, column: str) -> str:
    """Cast the column to double, with missing values as null."""
    return f"double({present(df, column)})"


def as_level(df: DataFrame, column: str) -> str:
    """Cast the column to a category level string. Fit and transform both use this representation."""
    return f"string({present(df, column)})"
