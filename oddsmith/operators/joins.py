"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.operators.frames import collect_within, create_local_df, with_sql

BROADCAST_BYTES = 8 * 2**20
BROADCAST_ROWS = 100_000
INLINE_LEVELS = 512
# Upper limit of Spark's frequent-items sketch (approx_top_k).
MAX_HOT_KEYS = 100_000


def join_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` using null-safe key equality.

    A small table is broadcast. Otherwise a frequent-items sketch detects hot keys; their rows are
    salted across several tasks, and the matching lookup row is replicated for each salt value.
    """
    underestimated = _is_underestimated(table)
    if _estimated_bytes(table) <= BROADCAST_BYTES and not underestimated:
        return _null_safe_join(rows, F.broadcast(table), on, how)
    return _salted_join(
        rows,
        table,
        on,
        how,
        *_find_hot_keys(rows, [", ".join(map(sql.quote, on))]),
        shuffle=underestimated,
    )


def shuffle_join(
    rows: DataFrame, other_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the input and have a unique ``key``. Neither is broadcast.

    Spark's size estimates are based on the compressed source files and can be a hundred times too low.
    """
    return rows.join(other_df.hint("merge"), key, how)


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[dict[int, int]]:
    """For each SQL key expression, map the hashes of its hot values to their salt bucket counts, in a single scan."""
    n_buckets = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top_k = min(n_buckets, MAX_HOT_KEYS)
    sketches = [
        f"approx_top_k(xxhash64({key}), {top_k}, {max(10 * top_k, 10_000)})"
        for key in keys
    ]
    total, *top_items = rows.selectExpr("count(*)", *sketches).first()
    return [
        {
            key: math.ceil(n_buckets * n / total)
            for key, n in items
            if n_buckets * n > total
        }
        for items in top_items
    ]


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: dict[int, int],
    shuffle: bool = False,
) -> DataFrame:
    """Join with salting on ``hot_keys``. Set ``shuffle`` to also prevent Spark from auto-broadcasting the table."""
    if not hot_keys:
        return _null_safe_join(rows, table.hint("merge") if shuffle else table, on, how)
    # Safe to broadcast: at most MAX_HOT_KEYS rows.
    salt_counts = F.broadcast(
        create_local_df(
            rows.sparkSession, hot_keys.items(), "_hash bigint, _copies int"
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_hash", F.xxhash64(*map(sql.quote, on)))
            .join(salt_counts, "_hash", "left")
            .drop("_hash")
        )

    salted = with_salt_count(rows).selectExpr(
        "* EXCEPT (_copies)", "spark_partition_id() % coalesce(_copies, 1) AS _salt"
    )
    replicated = with_salt_count(table).selectExpr(
        "* EXCEPT (_copies)", "explode(sequence(0, nvl(_copies, 1) - 1)) AS _salt"
    )
    return _null_safe_join(
        salted, replicated.hint("merge") if shuffle else replicated, [*on, "_salt"], how
    ).drop("_salt")


def join_aggregates(
    rows: DataFrame,
    agg_df: DataFrame,
    on: Sequence[str],
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join each row to its group's aggregates in ``agg_df``.

    Spark can't estimate an aggregation's output cardinality, so the aggregates are materialized and counted
    first, then broadcast if there are at most ``max_rows``. Without join keys they are added as literals.
    """
    if not on:
        row = agg_df.first()
        return rows.withColumns(
            {
                field.name: F.lit(row[field.name]).cast(field.dataType)
                for field in agg_df.schema
            }
        )
    head = agg_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return join_lookup(rows, agg_df, on)
    return _null_safe_join(
        rows,
        F.broadcast(rows.sparkSession.createDataFrame(head, agg_df.schema)),
        on,
        "inner",
    )


def look_up(
    df: DataFrame, table: DataFrame, columns: Sequence[str], value: str
) -> DataFrame:
    """Add ``<column>_<value>`` from a fitted lookup table of ``feature``, ``level`` and ``value``.

    Null is treated as a regular level, and levels missing from the table map to null. A small table is
    inlined into the query plan to avoid joins; a large one is joined once per column.
    """
    table = table.filter(F.col("feature").isin(*columns)).select(
        "feature", "level", value
    )
    entries = collect_within(table, INLINE_LEVELS)
    if entries is None:
        return join_levels(
            df, table, {column: f"{column}_{value}" for column in columns}, value
        )

    def lookup_sql(column: str) -> str:
        mapping = {
            entry.level: entry[value] for entry in entries if entry.feature == column
        }
        return sql.translate(
            sql.as_level(df, column),
            mapping,
            table.schema[value].dataType.simpleString(),
        )

    return with_sql(df, {f"{column}_{value}": lookup_sql(column) for column in columns})


def join_levels(
    df: DataFrame, table: DataFrame, output_names: Mapping[str, str], value: str
) -> DataFrame:
    """Run the per-column joins for :func:`look_up`. ``output_names`` maps input columns to output column names."""
    is_small = _estimated_bytes(table) <= BROADCAST_BYTES
    hot_keys = (
        []
        if is_small
        else _find_hot_keys(df, [sql.as_level(df, column) for column in output_names])
    )
    for i, (column, name) in enumerate(output_names.items()):
        lookup = (
            table.filter(F.col("feature") == column)
            .select("level", value)
            .toDF("_level", name)
        )
        rows = with_sql(df, {"_level": sql.as_level(df, column)})
        on = ["_level"]
        joined = (
            _null_safe_join(rows, F.broadcast(lookup), on, "left")
            if is_small
            else _salted_join(rows, lookup, on, "left", hot_keys[i])
        )
        df = joined.drop("_level")
    return df


def _null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    keys = {column: f"_key_{i}" for i, column in enumerate(on)}
    join_condition = " AND ".join(
        f"{sql.quote(column)} <=> {key}" for column, key in keys.items()
    )
    return rows.join(table.withColumnsRenamed(keys), F.expr(join_condition), how).drop(
        *keys.values()
    )


def _is_underestimated(table: DataFrame) -> bool:
    """Check whether Spark's size estimate would allow broadcasting a table that has too many rows.

    The estimate is a fraction of the compressed file size and counts each array as one element, so
    millions of points can be estimated at only a few megabytes.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    within_threshold = _estimated_bytes(table) <= max(BROADCAST_BYTES, threshold)
    return within_threshold and table.limit(BROADCAST_ROWS + 1).count() > BROADCAST_ROWS


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
