from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from oddsmith.operators import encoding, features, joins
from oddsmith.operators.bins import RANGE, Bin, Bins
from oddsmith.operators.encoding import OneHotVocabulary
from tests.helpers import (
    THREE_BINS,
    make_labelled_rows,
    physical_plan,
    collect_sorted_rows,
)

NAN = float("nan")


@pytest.fixture(params=["inline", "joined"])
def lookup_path(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(joins, "INLINE_LEVELS", 1)
    return request.param


def test_woe_and_iv_match_hand_computed_values(table):
    woe_df = encoding.fit_woe(
        table("x int, is_bad int", make_labelled_rows(THREE_BINS)), ["x"]
    )
    assert dict(woe_df.select("level", "woe").collect()) == pytest.approx(
        {"1": -1.232144, "2": 0.154151, "3": 1.252763}, abs=1e-6
    )
    assert encoding.information_values(woe_df).first().iv == pytest.approx(
        0.953481, abs=1e-6
    )


def test_woe_is_null_for_single_class_input(table):
    woe_df = encoding.fit_woe(table("x string, is_bad int", [("a", 0)]), ["x"])
    assert collect_sorted_rows(woe_df) == [("x", "a", 1, 0, None, None)]


def test_woe_encode_handles_unseen_levels_and_nulls(table, lookup_path):
    train_df = table(
        "a string, b string, is_bad int",
        [("NA", "k", 0), ("NA", "k", 1), (None, "k", 1)],
    )
    woe_df = encoding.fit_woe(train_df, ["a", "b"])
    new_df = table(
        "id int, a string, b string", [(1, None, "k"), (2, "na", "k"), (3, "NA", None)]
    )
    encoded_df = encoding.woe_encode(new_df, woe_df, ["a", "b"])
    assert collect_sorted_rows(encoded_df, "id", "a_woe", "b_woe") == [
        (1, pytest.approx(np.log(0.5 / 0.00001)), 0),
        (2, None, 0),
    ]
    assert ("Join" in physical_plan(encoded_df)) == (lookup_path == "joined")
    assert (
        encoding.woe_encode(new_df, woe_df, ["a", "b"], on_new_null="keep").count() == 3
    )
    with pytest.raises(SparkRuntimeException, match="no null in b"):
        encoding.woe_encode(new_df, woe_df, ["a", "b"], on_new_null="raise").collect()


def test_one_hot_round_trip(spark, table):
    train_df = table(
        "z string, a string", [("rent", "NA"), ("RENT", None), ("a.b", "NA")]
    )
    vocabulary = OneHotVocabulary.from_table(
        OneHotVocabulary.fit(train_df, ["z", "a"]).to_table(spark)
    )
    assert vocabulary.widen(train_df).columns == [
        "z_RENT",
        "z_a.b",
        "z_rent#2",
        "a_NA",
        "a_NA#2",
    ]
    vectors_df = train_df.withColumn("v", vocabulary.vector(train_df)).withColumn(
        "back", vocabulary.decode("v")
    )
    assert collect_sorted_rows(vectors_df) == [
        ("RENT", None, [1, 0, 0, 0, 1], ["RENT", None]),
        ("a.b", "NA", [0, 1, 0, 1, 0], ["a.b", "NA"]),
        ("rent", "NA", [0, 0, 1, 1, 0], ["rent", "NA"]),
    ]
    new_df = table("z string, a string", [(None, "x"), ("Rent", "NA"), ("rent", None)])
    assert collect_sorted_rows(new_df.select("z", vocabulary.status(new_df))) == [
        (None, "new_null"),
        ("Rent", "unseen"),
        ("rent", "ok"),
    ]


def test_one_hot_can_exclude_null_level(table):
    df = table("a string", [("x",), (None,)])
    vocabulary = OneHotVocabulary.fit(df, ["a"], null_is_level=False)
    assert collect_sorted_rows(
        df.select(vocabulary.vector(df), vocabulary.active_names(df))
    ) == [([0], []), ([1], ["a_x"])]


def test_label_encoding_uses_code_point_order_and_round_trips(table, many_partitions):
    titles = ["b", "B", "", " b", "￮", "𠮷", "é", *(f"t{i}" for i in range(100))]
    df = table("title string", zip([*titles, "b", None]))
    vocabulary_df = encoding.fit_labels(df, "title")
    decoded_df = encoding.label_decode(
        encoding.label_encode(df, "title", vocabulary_df), "code", vocabulary_df, "back"
    )
    assert set(collect_sorted_rows(decoded_df)) == {
        (title, code, title) for code, title in enumerate(sorted(titles))
    } | {(None,) * 3}
    with pytest.raises(SparkRuntimeException, match="lacks new"):
        encoding.label_encode(
            table("title string", [("new",)]), "title", vocabulary_df
        ).collect()
    assert collect_sorted_rows(
        encoding.fit_labels(table("n int", [(10,), (9,)]), "n")
    ) == [(9, 0), (10, 1)]


def test_ordinal_encode_maps_levels_to_ranks(table):
    encoded_df = encoding.ordinal_encode(
        table("a string", zip([None, "A1", "NA", "a1"])), {"a": {"NA": 1, "A1": 4}}
    )
    assert [rank for _, rank in collect_sorted_rows(encoded_df)] == [1, 4, 1, None]


def test_sparse_vectors_skip_nulls_and_zeros(table, lookup_path):
    df = table(
        "id int, m double, c string, z string",
        [(1, 2.5, "y", "k"), (2, 0.0, "x", None), (3, NAN, None, None)],
    )
    dimensions_df = encoding.fit_dimensions(df, ["m"], ["c", "z"])
    assert collect_sorted_rows(dimensions_df, "dimension", "name") == list(
        enumerate(["c=x", "c=y", "m", "z=k"])
    )
    vectors = collect_sorted_rows(
        encoding.sparse_vectors(df, dimensions_df, ["c", "z"]),
        "id",
        "n_dims",
        "indices",
        "entries",
    )
    assert vectors == [(1, 4, [1, 2, 3], [1, 2.5, 1]), (2, 4, [0], [1]), (3, 4, [], [])]


def test_months_elapsed_rounds_half_to_even(table):
    start = date(2020, 1, 1)
    df = table(
        "a date, b date",
        [(start, start + timedelta(days)) for days in (45, 75, -45)] + [(start, None)],
    )
    assert collect_sorted_rows(df.select(features.months_elapsed(df.a, df.b))) == [
        (None,),
        (-2,),
        (2,),
        (2,),
    ]


def test_ratios_are_capped_and_never_infinite(table):
    df = table(
        "id int, a double, b double",
        [(1, 1.0, 4.0), (2, 9.0, 1.0), (3, 1.0, 0.0), (4, NAN, 1.0), (5, 1.0, None)],
    )
    assert [
        ratio
        for _, ratio in collect_sorted_rows(
            df.select("id", features.safe_ratio(df.a, df.b, cap=2))
        )
    ] == [0.25, 2, None, None, None]


def test_standardizer_uses_only_training_statistics(spark, table):
    train_df = table(
        "x double, flat double", [(1.0, 0.1), (5.0, 0.1), (NAN, 0.1), (None, None)]
    )
    scaler = features.Standardizer.from_table(
        features.Standardizer.fit(train_df, train_df.columns).to_table(spark)
    )
    assert scaler.scales == {"x": (3, pytest.approx(2**0.5)), "flat": (0.1, 1)}
    new_df = table("x double, flat double", [(None, 0.1)])
    z_score_exprs = [
        scaler.standard_score(new_df, "x"),
        scaler.standard_score(new_df, "x", fill=False),
        scaler.standard_score(new_df, "flat"),
    ]
    assert collect_sorted_rows(new_df.selectExpr(*z_score_exprs)) == [(0, None, 0)]


def test_feature_crosses_capture_xor_interaction(table):
    bins = Bins(
        bin_
        for feature in "ab"
        for bin_ in (Bin(feature, 1, RANGE, bin_up=0.0), Bin(feature, 7, RANGE, 0.0))
    )
    train_df = table(
        "a int, b int, is_bad int", [(a, b, a ^ b) for a in (0, 1) for b in (0, 1)]
    )
    crosses = features.FeatureCrosses(bins, ["b", "a"])
    woe_df = crosses.fit_woe(train_df)
    assert collect_sorted_rows(woe_df, "bin_a", "bin_b", "bad") == [
        (1, 1, 0),
        (1, 7, 1),
        (7, 1, 1),
        (7, 7, 0),
    ]
    encoded_df = crosses.encode(
        table("a int, b int", [(None, 1), (0, 0), (0, 1)]), woe_df
    )
    assert [
        row[-1] and np.sign(row[-1]) for row in collect_sorted_rows(encoded_df)
    ] == [None, -1, 1]


def test_pca_projects_new_rows_after_table_round_trip(spark, table):
    train_df = table(
        "x double, y double",
        [
            (10 - 3 * t + 0.4 * s, 20 + 4 * t + 0.3 * s)
            for t in (-1, 1)
            for s in (-1, 1)
        ],
    )
    pca = features.PrincipalComponents.from_table(
        features.PrincipalComponents.fit(train_df, ["x", "y"]).to_table(spark)
    )
    assert pca.project(table("x double, y double", [(4.0, 28.0)])).first()[
        2:
    ] == pytest.approx((10, 0))
