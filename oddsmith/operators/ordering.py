"""Row numbers and running sums over groups of any size.

A window function processes each group in a single task. These operators range-partition and sort the
rows instead, then join each partition's starting offset from a table with one row per group and partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.operators.joins import join_aggregates
from oddsmith.session import checkpoint


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding ``_stretch`` (partition id) and ``_place`` (consecutive within a partition).

    Spark resamples the range boundaries on every evaluation, so the result is checkpointed.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_columns = {
        "_stretch": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_columns))


def row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number the rows of each ``by`` group from 1. ``order_by`` must not produce ties."""
    sorted_df = range_partition_and_sort(df, [*by, *order_by])
    partition_stats_df = sorted_df.groupBy(*by, "_stretch").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offset = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_stretch")) - F.col(
        "_last"
    )
    joined_df = join_aggregates(
        sorted_df,
        partition_stats_df.select(*by, "_stretch", offset.alias("_offset")),
        [*by, "_stretch"],
    )
    return joined_df.withColumn(name, F.expr("_place + _offset")).drop(
        "_stretch", "_place", "_offset"
    )


def running_sums(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<column>``, the running sum including the current row, and ``all_<column>``, the group total."""
    sorted_df = range_partition_and_sort(df, [*by, *order_by])
    partition_sums_df = sorted_df.groupBy(*by, "_stretch").agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    group_window = Window.partitionBy(*by)
    offsets_df = partition_sums_df.select(
        *by,
        "_stretch",
        *(
            (F.sum(c).over(group_window.orderBy("_stretch")) - F.col(c)).alias(
                f"cum_{c}"
            )
            for c in columns
        ),
        *(F.sum(c).over(group_window).alias(f"all_{c}") for c in columns),
    )
    partition_window = (
        Window.partitionBy(*by, "_stretch")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = {
        f"cum_{c}": F.col(f"cum_{c}") + F.sum(c).over(partition_window) for c in columns
    }
    return (
        join_aggregates(sorted_df, offsets_df, [*by, "_stretch"])
        .withColumns(cumulative_sums)
        .drop("_stretch", "_place")
    )
