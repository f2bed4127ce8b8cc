"""Labelling, deduplication and missing value handling."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.operators.frames import with_sql

GOOD, BAD, INDETERMINATE, OTHER = 0, 1, 2, 3

# Placeholders for missing values, for consumers that can't handle nulls.
NUMERIC_SENTINEL = -7777
STRING_SENTINEL = "NA"


def outcome_class(
    status: Column, good: Collection, bad: Collection, indeterminate: Collection = ()
) -> Column:
    """Map a status to 0 (good), 1 (bad), 2 (indeterminate) or 3 (any other non-null value)."""
    return (
        F.when(status.isin(*good), GOOD)
        .when(status.isin(*bad), BAD)
        .when(status.isin(*indeterminate), INDETERMINATE)
        .when(status.isNotNull(), OTHER)
    )


def label_outcomes(
    df: DataFrame,
    status_col: str,
    good: Collection,
    bad: Collection,
    keep_others: bool = False,
) -> DataFrame:
    """Replace ``status_col`` with ``is_bad``. Rows neither good nor bad are dropped, or kept with a null label."""
    status = F.col(sql.quote(status_col))
    filtered = df if keep_others else df.filter(status.isin(*good, *bad))
    labelled = filtered.withColumn(
        "is_bad", F.when(status.isin(*bad), BAD).when(status.isin(*good), GOOD)
    )
    return labelled if status_col == "is_bad" else labelled.drop(status_col)


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise if any column is missing from ``df``, since a misspelt name could leave a leaky feature in a model."""
    missing_cols = [column for column in columns if column not in df.columns]
    if missing_cols:
        raise ValueError(f"the table has no columns {missing_cols}")


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns, all of which must exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_col``. Also supports streaming.

    Uses an aggregate instead of a window, so each task shuffles only one row per key, even for skewed keys.
    """
    value_cols = ", ".join(
        sql.quote(column) for column in df.columns if column not in keys
    )
    first_row = F.expr(
        f"min_by(struct({value_cols}), {sql.quote(order_col)}) AS _first"
    )
    key_cols = [sql.quote(key) for key in keys]
    return df.groupBy(*key_cols).agg(first_row).select(*key_cols, "_first.*")


def duplicate_counts(df: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return one row with ``rows_read``, ``distinct_rows`` and ``distinct_keys``. Duplicates share a ``row_id``."""
    row_counts = df.groupBy(sql.quote(key), sql.quote(row_id)).agg(
        F.count("*").alias("_copies")
    )
    key_counts = row_counts.groupBy(sql.quote(key)).agg(
        F.sum("_copies").alias("_read"), F.count("*").alias("_rows")
    )
    return key_counts.selectExpr(
        "coalesce(sum(_read), 0) AS rows_read",
        "coalesce(sum(_rows), 0) AS distinct_rows",
        "count(*) AS distinct_keys",
    )


def drop_empty_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that are null or NaN in all of ``columns``."""
    return df.dropna("all", subset=[sql.quote(column) for column in columns])


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows that are null or NaN in any of ``columns``, such as rows with unseen levels after encoding."""
    return df.dropna("any", subset=[sql.quote(column) for column in columns])


def fill_sentinels(
    df: DataFrame,
    columns: Sequence[str],
    numeric_fill: int = NUMERIC_SENTINEL,
    string_fill: str = STRING_SENTINEL,
) -> DataFrame:
    """Replace missing values with a sentinel based on the column's type."""
    sentinels = {
        column: numeric_fill if sql.is_numeric(df, column) else string_fill
        for column in columns
    }
    return with_sql(
        df,
        {
            c: f"coalesce({sql.present(df, c)}, {sql.literal(s)})"
            for c, s in sentinels.items()
        },
    )


def fill_means(df: DataFrame, columns: Sequence[str], train_df: DataFrame) -> DataFrame:
    """Impute missing numeric values with column means from ``train_df``, which should be the training set."""
    means = train_df.selectExpr(
        *(f"avg({sql.as_number(train_df, column)})" for column in columns)
    ).first()
    return with_sql(
        df,
        {
            c: f"coalesce({sql.as_number(df, c)}, {sql.literal(m)})"
            for c, m in zip(columns, means)
        },
    )
