"""Train/test splits and cross-validation folds of exact sizes.

Split thresholds are computed as order statistics. Rows are then assigned by comparison with those
constants, which avoids sorting or shuffling the table.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import draws, sql
from oddsmith.operators.quantiles import SortedValues, sorted_values

CLASS_FILTERS = ("is_bad = 0", "is_bad = 1")
ALL_ROWS_FILTERS = ("true",)


def even_sizes(rows: int, num_splits: int) -> list[int]:
    """Return near-equal split sizes, distributing the remainder over the first splits."""
    return [rows // num_splits + (i < rows % num_splits) for i in range(num_splits)]


def consecutive_folds(
    df: DataFrame, key: str, folds: int, stratified: bool = False
) -> Column:
    """Assign 1-based folds by contiguous ranges of a unique numeric ``key``, per class if ``stratified``."""
    group_filters = CLASS_FILTERS if stratified else ALL_ROWS_FILTERS
    return (
        _part_number(
            df,
            group_filters,
            F.col(sql.quote(key)),
            lambda _, rows: even_sizes(rows, folds),
        )
        + 1
    )


def split_rows(
    df: DataFrame, key: str, test_share: float = 0.2, folds: int = 1, seed: int = 0
) -> DataFrame:
    """Add a ``split`` column: 'test' for a random ``test_share`` of each class, otherwise 'train'.

    Training rows also get a random, stratified, 1-based ``fold``. The result is deterministic for the
    same keys and seed.
    """

    def get_split_sizes(label: int, rows: int) -> list[int]:
        test_size = math.floor(rows * test_share + 0.5)
        # Assign each class's remainder to opposite ends so that total fold sizes also stay balanced.
        return [test_size, *even_sizes(rows - test_size, folds)[:: -1 if label else 1]]

    split_index = _part_number(
        df, CLASS_FILTERS, draws.lot(seed, "split", sql.quote(key)), get_split_sizes
    )
    assigned_df = df.withColumn("fold", split_index)
    return assigned_df.withColumns(
        {
            "split": F.expr("if(fold = 0, 'test', 'train')"),
            "fold": F.expr("nullif(fold, 0)"),
        }
    )


def exact_sample_condition(
    df: DataFrame, key: str, sample_size: int, seed: int = 0
) -> Column:
    """Return a filter matching exactly ``sample_size`` random rows of ``df``, or all rows if there are fewer."""
    random_key = draws.lot(seed, "distinct draw", sql.quote(key))
    return (
        _part_number(
            df, ALL_ROWS_FILTERS, random_key, lambda _, rows: [sample_size, rows]
        )
        == 0
    )


def _part_number(
    df: DataFrame,
    group_filters: Sequence[str],
    sort_key: Column,
    get_sizes: Callable[[int, int], list[int]],
) -> Column:
    """Assign 0-based splits per group in ``sort_key`` order. ``get_sizes`` takes a group's index and row count."""

    def get_offsets(group: int, stats: SortedValues) -> list[int]:
        return [
            offset
            for offset in accumulate(get_sizes(group, stats.n))
            if offset < stats.n
        ]

    key_exprs = [f"if({condition}, _order, NULL)" for condition in group_filters]
    order_stats = sorted_values(
        df.withColumn("_order", sort_key),
        key_exprs,
        lambda i, values: map(values.run_at, get_offsets(i, values)),
    )
    split_index = F.lit(None).cast("int")
    for group, stats in enumerate(order_stats):
        group_split = F.lit(0)
        for index, offset in enumerate(get_offsets(group, stats), 1):
            group_split = F.when(sort_key >= stats.at(offset), index).otherwise(
                group_split
            )
        split_index = F.when(F.expr(group_filters[group]), group_split).otherwise(
            split_index
        )
    return split_index
