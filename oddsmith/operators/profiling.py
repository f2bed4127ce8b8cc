"""Descriptive statistics for the charts in a data exploration report."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from oddsmith.functions import sql
from oddsmith.functions.evidence import CLASS_COUNTS
from oddsmith.operators.frames import (
    feature_constant_sql,
    create_local_df,
    bucketize,
    unpivot_features,
    aggregate_by_feature,
)
from oddsmith.operators.joins import join_aggregates
from oddsmith.operators.quantiles import quantiles, summarize_columns

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MOMENTS = (
    "count(value) AS n",
    "100 * count(value) / count(*) AS valid_pct",
    "avg(value) AS mean",
    "stddev_samp(value) AS std",
    "min(value) AS minimum",
    "max(value) AS maximum",
)
WHISKER_IQR_MULTIPLIER = 1.5
MAX_CATEGORY_VALUES = 10


class ColumnCounts(NamedTuple):
    """Row, missing and distinct non-missing counts for a column. Large distinct counts are approximate."""

    rows: int
    missing: int
    distinct: int

    @property
    def missing_share(self) -> float | None:
        return self.missing / self.rows if self.rows else None

    @property
    def values(self) -> int:
        """The number of distinct values, counting missing as one additional value."""
        return self.distinct + (self.missing > 0)


def _distinct_count_sql(expr: str, exact_up_to: int) -> str:
    """Build a SQL aggregate for a distinct count that is exact up to a limit and approximate beyond it.

    A theta sketch retains every hash until it reaches capacity, so it can check a cardinality threshold in
    constant memory and without shuffling the values.
    """
    lg_nom_entries = max(exact_up_to.bit_length() + 2, 6)
    return f"theta_sketch_estimate(theta_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {lg_nom_entries}))"


def profile_column_counts(
    df: DataFrame, columns: Sequence[str], exact_up_to: int = MAX_CATEGORY_VALUES
) -> dict[str, ColumnCounts]:
    """Count missing and distinct values per column in one scan. Distinct counts are exact at low cardinality."""
    exprs = [sql.present(df, column) for column in columns]
    row_count, valid_counts, distinct_counts = df.selectExpr(
        "count(*)",
        sql.array(f"count({expr})" for expr in exprs),
        sql.array(_distinct_count_sql(expr, exact_up_to) for expr in exprs),
    ).first()
    return {
        c: ColumnCounts(row_count, row_count - n, k)
        for c, n, k in zip(columns, valid_counts, distinct_counts)
    }


def split_by_role(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORY_VALUES
) -> tuple[list[str], list[str]]:
    """Split columns into continuous and categorical.

    Numeric columns with at most ``max_categories`` distinct values are treated as categorical.
    """
    numeric_counts = profile_column_counts(
        df, [column for column in columns if sql.is_numeric(df, column)], max_categories
    )
    continuous = [
        column
        for column, counts in numeric_counts.items()
        if counts.values > max_categories
    ]
    return continuous, [column for column in columns if column not in continuous]


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    to_expr: Callable[[DataFrame, str], str] = sql.as_level,
) -> DataFrame:
    """Count ``rows`` per ``feature`` and distinct ``value``, including null."""
    return aggregate_by_feature(df, columns, ["count(*) AS rows"], ["value"], to_expr)


def cardinality_profile(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORY_VALUES
) -> DataFrame:
    """Return the exact ``distinct_values``, ``has_missing`` and inferred ``role`` for each ``feature``."""

    def profile_columns(
        names: Sequence[str], to_expr: Callable, is_categorical_sql: str
    ) -> DataFrame:
        return (
            value_counts(df, names, to_expr)
            .groupBy("feature")
            .agg(
                F.expr("count(value) AS distinct_values"),
                F.expr("count(*) > count(value) AS has_missing"),
                F.expr(
                    f"if({is_categorical_sql}, 'categorical', 'continuous') AS role"
                ),
            )
        )

    numeric_columns = [column for column in columns if sql.is_numeric(df, column)]
    non_numeric_columns = [
        column for column in columns if column not in numeric_columns
    ]
    specs = [
        (numeric_columns, sql.as_number, f"count(*) <= {max_categories}"),
        (non_numeric_columns, sql.as_level, "true"),
    ]
    return reduce(
        DataFrame.unionByName, [profile_columns(*spec) for spec in specs if spec[0]]
    )


def missing_profile(df: DataFrame, buckets: int = 10) -> DataFrame:
    """Return the missing count, missing rate, rate ``bucket`` and that bucket's column count for each ``feature``."""
    count_exprs = [
        f"struct({sql.literal(c)}, count(*) - count({sql.present(df, c)}))"
        for c in df.columns
    ]
    return (
        df.selectExpr("count(*) AS all_rows", f"{sql.array(count_exprs)} AS counts")
        .selectExpr("all_rows", "inline(counts) AS (feature, missing)")
        .selectExpr(
            "feature",
            "missing",
            "try_divide(missing, all_rows) AS missing_share",
            f"int(least(missing * {buckets} div greatest(all_rows, 1) + 1, {buckets})) AS bucket",
        )
        .withColumn(
            "bucket_columns",
            F.count("*").over(Window.partitionBy("bucket")).cast("int"),
        )
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, valid percentage, mean, sample standard deviation, min, max and exact quartiles per ``feature``."""
    row_count = df.count()
    summaries = summarize_columns(df, columns, list(QUARTILES.values()))
    rows = [
        (column, n, 100 * n / row_count, *stats)
        for column, (n, *stats) in zip(columns, summaries)
        if row_count
    ]
    stats = ", ".join(
        f"{name} double"
        for name in ("valid_pct", "mean", "std", "minimum", *QUARTILES, "maximum")
    )
    return create_local_df(df.sparkSession, rows, f"feature string, n bigint, {stats}")


def _quartile_constants(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    quartiles = quantiles(df, columns, list(QUARTILES.values())).values()
    return {
        name: f"double({feature_constant_sql(values)})"
        for name, values in zip(QUARTILES, zip(*quartiles))
    }


def overview(
    df: DataFrame, numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> DataFrame:
    """Return completeness per ``feature``, with its level count if categorical or its moments if numeric."""
    grouped_counts = value_counts(df, categorical_columns).groupBy("feature")
    categorical_df = grouped_counts.agg(
        F.expr("sum(if(value IS NULL, 0, rows)) AS n"),
        F.expr("100 * sum(if(value IS NULL, 0, rows)) / sum(rows) AS valid_pct"),
        F.expr("count(value) AS levels"),
    )
    return categorical_df.unionByName(
        aggregate_by_feature(df, numeric_columns, MOMENTS), allowMissingColumns=True
    )


def sketch_profile(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Profile columns in a single scan using mergeable sketches.

    The standard error is below 0.02% for percentile ranks and below 1% for ``distinct_estimate``.
    """
    aggregates = [
        "count(value) AS n",
        "hll_sketch_estimate(hll_sketch_agg(if(value IS NULL, NULL, xxhash64(value)), 14)) AS distinct_estimate",
        "kll_sketch_agg_double(value, 10000) AS sketch",
    ]
    percentile_exprs = [
        f"if(n > 0, kll_sketch_get_quantile_double(sketch, {p / 100}D), NULL) AS p{p:02d}"
        for p in percentiles
    ]
    return aggregate_by_feature(df, columns, aggregates).selectExpr(
        "feature", "n", "distinct_estimate", *percentile_exprs
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return box plot statistics per ``feature``: exact quartiles, whiskers within 1.5 IQR and outlier counts."""
    quartiles = _quartile_constants(df, columns)
    q1, q3 = quartiles["q1"], quartiles["q3"]
    lower_fence = f"{q1} - {WHISKER_IQR_MULTIPLIER} * ({q3} - {q1})"
    upper_fence = f"{q3} + {WHISKER_IQR_MULTIPLIER} * ({q3} - {q1})"
    aggregates = [
        "count(value) AS n",
        *(f"min({constant}) AS {name}" for name, constant in quartiles.items()),
        f"min(least(if(value >= {lower_fence}, value, NULL), {q1})) AS whisker_low",
        f"max(greatest(if(value <= {upper_fence}, value, NULL), {q3})) AS whisker_up",
        f"count_if(value < {lower_fence}) AS outliers_low",
        f"count_if(value > {upper_fence}) AS outliers_up",
    ]
    return aggregate_by_feature(df, columns, aggregates)


def histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), buckets: int = 20
) -> DataFrame:
    """Compute an equal-width histogram of ``column`` for each ``by`` group, over that group's range.

    Buckets are left-closed, and the last is also right-closed. Empty buckets are included. A group
    with a single distinct value uses a range of 0.5 on either side of it. ``density`` integrates to 1.
    """
    is_integral = isinstance(df.schema[column].dataType, IntegralType)

    def edge_sql(k: str) -> str:
        # Multiply before dividing so that edges that fall on an integer are exact.
        return (
            f"lo + {k} * (hi - lo) / {buckets}"
            if is_integral
            else f"lo + {k} * ((hi - lo) / {buckets})"
        )

    values_df = df.selectExpr(*by, f"{sql.as_number(df, column)} AS _value").filter(
        "_value IS NOT NULL"
    )
    padding = "if(min(_value) = max(_value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(*by).agg(
        F.expr(f"min(_value) - {padding} AS lo"),
        F.expr(f"max(_value) + {padding} AS hi"),
    )
    bucketed_df = bucketize(
        join_aggregates(values_df, ranges_df, by),
        lambda k: f"{edge_sql(k)} <= _value",
        buckets - 1,
        "k",
    )
    counts_df = (
        bucketed_df.groupBy(*by, "lo", "hi", "k")
        .agg(F.count("*").alias("n"))
        .groupBy(*by, "lo", "hi")
        .agg(
            F.expr("sum(n) AS total"),
            F.expr("map_from_entries(collect_list(struct(k, n))) AS counts"),
        )
    )
    return counts_df.selectExpr(
        "*", f"explode(sequence(0, {buckets - 1})) AS k"
    ).selectExpr(
        *by,
        "k + 1 AS bucket",
        f"{edge_sql('k')} AS bucket_low",
        f"{edge_sql('(k + 1)')} AS bucket_up",
        "coalesce(try_element_at(counts, k), 0) AS n",
        f"try_divide(n, total * ((hi - lo) / {buckets})) AS density",
    )


def class_histograms(
    df: DataFrame, columns: Sequence[str], buckets: int = 20
) -> DataFrame:
    """Compute a :func:`histogram` for each ``feature`` and class."""
    values_df = unpivot_features(df.filter("is_bad IS NOT NULL"), columns, sql.present)
    histogram_df = histogram(values_df, "value", ["feature_no", "is_bad"], buckets)
    return histogram_df.selectExpr(
        f"{feature_constant_sql(columns)} AS feature", "* EXCEPT (feature_no)"
    )


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``good`` and ``bad`` rows per ``feature`` and ``level``, treating null as a level."""
    return aggregate_by_feature(
        df, columns, CLASS_COUNTS, ["value AS level"], sql.as_level
    )


def level_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return volume, bad rate and feature completeness per ``feature`` and ``level``, using labelled rows only."""
    labelled_df = df.filter("is_bad IS NOT NULL")
    count_exprs = [
        f"struct({sql.literal(c)}, count({sql.present(df, c)}), count(*))"
        for c in columns
    ]
    totals_df = labelled_df.selectExpr(
        f"inline({sql.array(count_exprs)}) AS (feature, valid_rows, all_rows)"
    )
    return join_aggregates(
        level_counts(labelled_df, columns), totals_df, ["feature"]
    ).selectExpr(
        "feature",
        "level",
        "good + bad AS n",
        "n / all_rows AS row_share",
        "bad / n AS bad_rate",
        "100 * valid_rows / all_rows AS valid_pct",
    )
