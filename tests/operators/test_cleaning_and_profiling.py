import numpy as np
import pandas as pd
import pytest

from oddsmith.operators import cleaning, profiling
from tests.helpers import assert_same_rows, collect_sorted_rows

NAN = float("nan")


def test_labels_only_good_and_bad_outcomes(table):
    df = table(
        "id int, status string", enumerate(["paid", "lost", "late", "Paid", None])
    )
    assert collect_sorted_rows(
        cleaning.label_outcomes(df, "status", ["paid"], ["lost"])
    ) == [(0, 0), (1, 1)]
    assert (
        cleaning.label_outcomes(
            df, "status", ["paid"], ["lost"], keep_others=True
        ).count()
        == 5
    )
    classes_df = df.select(
        "id", cleaning.outcome_class(df.status, ["paid"], ["lost"], ["late"])
    )
    assert [label for _, label in collect_sorted_rows(classes_df)] == [0, 1, 2, 3, None]


def test_drop_columns_rejects_unknown_column(table):
    with pytest.raises(ValueError, match="grdae"):
        cleaning.drop_columns(table("id int, grade string", []), ["grdae"])


def test_deduplication_keeps_entire_first_row_per_key(table):
    df = table(
        "k int, seq int, v string",
        [(1, 5, "late"), (1, 2, None), (1, 2, None), (None, 3, "x"), (None, 4, "y")],
    )
    assert collect_sorted_rows(cleaning.first_per_key(df, ["k"], "seq")) == [
        (None, 3, "x"),
        (1, 2, None),
    ]
    assert collect_sorted_rows(cleaning.duplicate_counts(df, "k", "seq")) == [(5, 4, 2)]


def test_drops_and_imputes_missing_values(table):
    df = table(
        "id int, `x.y` double, t string",
        [(1, NAN, None), (2, None, ""), (3, 4.0, None), (4, 8.0, "NA")],
    )
    assert collect_sorted_rows(cleaning.drop_empty_rows(df, ["x.y", "t"]), "id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(
        cleaning.drop_incomplete_rows(df, ["x.y", "t"]), "id"
    ) == [(4,)]
    assert collect_sorted_rows(cleaning.fill_sentinels(df, ["x.y", "t"])) == [
        (1, -7777, "NA"),
        (2, -7777, ""),
        (3, 4, "NA"),
        (4, 8, "NA"),
    ]
    assert [
        row[1]
        for row in collect_sorted_rows(
            cleaning.fill_means(df, ["x.y"], df.where("id < 4"))
        )
    ] == [4, 4, 4, 8]


def test_profiles_cardinality_and_infers_column_roles(table):
    strings = ["", "NA", "é", "é", None]
    data = [
        (i % 10, None if i == 0 else i % 10, (0.0, -0.0, NAN)[i % 3], strings[i % 5])
        for i in range(60)
    ]
    df = table("ten int, ten_and_null int, zero double, value string", data)
    assert collect_sorted_rows(profiling.cardinality_profile(df, df.columns)) == [
        ("ten", 10, False, "categorical"),
        ("ten_and_null", 10, True, "continuous"),
        ("value", 4, True, "categorical"),
        ("zero", 1, True, "categorical"),
    ]
    assert list(profiling.profile_column_counts(df, df.columns).values()) == [
        (60, 0, 10),
        (60, 1, 10),
        (60, 20, 1),
        (60, 12, 4),
    ]
    assert profiling.split_by_role(df, df.columns) == (
        ["ten_and_null"],
        ["ten", "zero", "value"],
    )
    assert profiling.split_by_role(df, ["value"]) == ([], ["value"])


def test_missing_rates_are_bucketed_exactly(table):
    df = table(
        "a int, b int, c double", [(i, None if i < 3 else i, NAN) for i in range(10)]
    )
    assert collect_sorted_rows(profiling.missing_profile(df)) == [
        ("a", 0, 0, 1, 1),
        ("b", 3, 0.3, 4, 1),
        ("c", 10, 1, 10, 1),
    ]


def test_describes_constant_single_value_and_all_missing_columns(table):
    df = table(
        "flat double, lone double, none double",
        [(0.1, 7.0, NAN), (0.1, None, None), (0.1, NAN, None)],
    )
    expected = [
        ("flat", 3, 100, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1),
        ("lone", 1, 100 / 3, 7, None, 7, 7, 7, 7, 7),
        ("none", 0, 0, *[None] * 7),
    ]
    assert_same_rows(collect_sorted_rows(profiling.describe(df, df.columns)), expected)
    assert collect_sorted_rows(profiling.sketch_profile(df, df.columns, [50])) == [
        ("flat", 3, 1, 0.1),
        ("lone", 1, 1, 7),
        ("none", 0, 0, None),
    ]


def test_box_plot_whiskers_are_clamped_to_quartiles(table):
    df = table("x int, none int", [(x, None) for x in (0, 100, 100, 100)])
    assert collect_sorted_rows(profiling.box_stats(df, df.columns)) == [
        ("none", 0, *[None] * 5, 0, 0),
        ("x", 4, 75, 100, 100, 75, 100, 1, 0),
    ]


def test_histogram_edges(table):
    df = table(
        "g string, x int", [*(("spread", x) for x in (0, 3, 3, 9, 12, None)), (None, 5)]
    )
    histogram_df = profiling.histogram(df, "x", ["g"], buckets=4)
    assert collect_sorted_rows(histogram_df, "g", "bucket_low", "n") == [
        *zip([None] * 4, (4.5, 4.75, 5, 5.25), (0, 0, 1, 0)),
        *zip(["spread"] * 4, (0, 3, 6, 9), (1, 2, 0, 2)),
    ]
    assert histogram_df.selectExpr("sum(density * (bucket_up - bucket_low))").first()[
        0
    ] == pytest.approx(2)
