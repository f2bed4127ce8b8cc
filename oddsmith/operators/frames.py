"""Shared DataFrame helpers for small fitted tables and multi-column operations."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.functions import sql
from oddsmith.functions.evidence import CLASS_COUNTS, ClassTotals


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow embeds them in the query plan and avoids Python tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_within(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows of ``df``, or return None if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def class_totals(df: DataFrame) -> ClassTotals:
    """Count the rows labelled good and bad."""
    return ClassTotals(*df.selectExpr(*CLASS_COUNTS).first())


def with_sql(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def aggregate_by_feature(
    df: DataFrame,
    columns: Sequence[str],
    agg_exprs: Sequence[str],
    keys: Sequence[str] = (),
    to_sql: Callable[[DataFrame, str], str] = sql.as_number,
) -> DataFrame:
    """Compute SQL aggregates grouped by ``feature`` and ``keys``, for any number of columns in a single scan.

    ``agg_exprs`` can reference the columns of ``df``, each feature's ``value`` (as rendered by ``to_sql``)
    and its ``feature_no``.
    """
    grouped = (
        unpivot_features(df, columns, to_sql)
        .groupBy("feature_no", *map(F.expr, keys))
        .agg(*map(F.expr, agg_exprs))
    )
    return grouped.selectExpr(
        f"{feature_constant_sql(columns)} AS feature", "* EXCEPT (feature_no)"
    )


def unpivot_features(
    df: DataFrame,
    columns: Sequence[str],
    to_sql: Callable[[DataFrame, str], str] = sql.as_number,
) -> DataFrame:
    """Unpivot ``columns`` to long format, adding each column's index as ``feature_no`` and its ``value``."""
    values = sql.array(to_sql(df, column) for column in columns)
    packed = df.selectExpr("*", f"{values} AS _values").drop("feature_no", "value")
    return packed.selectExpr(
        "* EXCEPT (_values)", "posexplode(_values) AS (feature_no, value)"
    )


def feature_constant_sql(constants: Iterable) -> str:
    """Return SQL that selects a constant by ``feature_no`` in an unpivoted DataFrame."""
    return f"{sql.array(map(sql.literal, constants))}[feature_no]"


def bucketize(
    df: DataFrame, exceeds_edge: Callable[[str], str], n_edges: int, name: str
) -> DataFrame:
    """Add each row's bucket index (the number of ascending bin edges it exceeds) using binary search.

    ``exceeds_edge`` takes SQL for a 1-based edge index and returns a SQL predicate for rows beyond that edge.
    Comparing against the edges directly, rather than dividing by a bin width, keeps values exactly on an
    edge in the correct bucket. Group by the result but don't filter on it: predicate pushdown would
    inline every search step into the next.
    """
    steps, count = {}, "0"
    for bit in reversed(range(n_edges.bit_length())):
        probe = f"({count} + {1 << bit})"
        steps[f"_passed_{bit}"] = (
            f"{count} + if({probe} <= {n_edges} AND {exceeds_edge(probe)}, {1 << bit}, 0)"
        )
        count = f"_passed_{bit}"
    step_exprs = [f"{step} AS {alias}" for alias, step in steps.items()]
    return df.selectExpr("*", *step_exprs, f"{count} AS {name}").drop(*steps)
