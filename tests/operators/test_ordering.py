import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oddsmith.operators.ordering import (
    row_numbers,
    running_sums,
    range_partition_and_sort,
)
from oddsmith.operators.quantiles import quantiles, sorted_values

SKEWED_ROWS = [
    (None if i % 11 == 0 else "hot" if i % 3 else f"g{i % 7}", i * 7919 % 1000, i % 5)
    for i in range(1000)
]


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_numbers_and_running_sums_span_partitions(table, many_partitions, by):
    df = table("g string, k int, v int", SKEWED_ROWS)
    pdf = pd.DataFrame(SKEWED_ROWS, columns=["g", "k", "v"])
    groups = (
        pdf.assign(whole=0)
        .sort_values("k", ascending=False)
        .set_index("k")
        .groupby(by or "whole", dropna=False)
        .v
    )
    assert (
        dict(row_numbers(df, [F.desc("k")], by).select("k", "position").collect())
        == (groups.cumcount() + 1).to_dict()
    )
    sums_pdf = running_sums(df, ["v"], [F.desc("k")], by).toPandas().set_index("k")
    assert sums_pdf.cum_v.to_dict() == groups.cumsum().to_dict()
    assert sums_pdf.all_v.to_dict() == groups.transform("sum").to_dict()


def test_skewed_group_is_split_across_partitions(table, many_partitions):
    partitioned_df = range_partition_and_sort(
        table("g string, k int, v int", SKEWED_ROWS), ["g", "k"]
    ).where("g = 'hot'")
    assert partitioned_df.select("_stretch").distinct().count() >= 4


def test_row_numbers_handles_empty_input(table):
    assert row_numbers(table("k int", []), ["k"]).count() == 0


def test_order_statistics_handle_ties_and_extreme_values(table, monkeypatch):
    monkeypatch.setattr("oddsmith.operators.quantiles.SUBDIVISIONS", 10)
    rng = np.random.default_rng(0)
    columns = [
        rng.normal(size=3000),
        np.where(rng.random(3000) < 0.4, 5.0, rng.lognormal(1.6, 3, 3000)),
        1e15 + rng.integers(0, 500, 3000),
        rng.choice(
            [-1.7e308, -1e40, -5e-324, 0.0, 1e-300, 1e-299, 1e300, 1.7e308], 3000
        ),
    ]
    ranks = [0, 1, 150, 1499, 2850, 2999]
    df = table("a double, b double, c double, d double", zip(*columns))
    results = sorted_values(
        df, list("abcd"), lambda _, order_stats: map(order_stats.run_at, ranks)
    )
    for column, order_stats in zip(map(np.sort, columns), results):
        for rank in ranks:
            assert order_stats.at(rank) == column[rank]
            assert order_stats.below(rank) == max(
                column[column < column[rank]], default=column[0]
            )
            assert order_stats.above(rank) == min(
                column[column > column[rank]], default=column[-1]
            )


def test_integers_beyond_double_precision_stay_exact(spark):
    (result,) = sorted_values(
        spark.range(2**62, 2**62 + 9_000),
        ["id"],
        lambda _, order_stats: [order_stats.run_at(4_321)],
    )
    assert result.at(4_321) == 2**62 + 4_321


def test_quantiles_interpolate_and_ignore_missing_values(table):
    df = table(
        "`a.b` double, none double",
        [(v, None) for v in (4.0, None, 1.0, float("nan"), 2.0, 10.0)],
    )
    assert quantiles(df, ["a.b", "none"], [0, 0.25, 0.5, 1]) == {
        "a.b": [1, 1.75, 3, 10],
        "none": [None] * 4,
    }
