import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from oddsmith.operators.bins import LEVELS, MISSING, RANGE, Bin, Bins
from oddsmith.operators.split_search import (
    METHODS,
    BinningRule,
    CellBoundary,
    SplitSearch,
    best_cut,
    partition_score,
    run_searches,
)
from tests import naive_binning
from tests.helpers import THREE_BINS, collect_sorted_rows

NAN = float("nan")


def test_partition_scores_match_hand_computed_values():
    good, bad = zip(*THREE_BINS.values())
    assert [partition_score(m, good, bad) for m in METHODS] == pytest.approx(
        [18.518519, 0.953481, 0.154998], abs=1e-6
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 12), st.integers(0, 6)).filter(any),
        min_size=2,
        max_size=14,
    ),
    st.sampled_from(METHODS),
)
def test_split_search_matches_brute_force_with_ties_and_single_class_cells(
    cells, method
):
    rule = BinningRule(method, min_bins=3, max_bins=7, min_gain=0.05)
    boundaries = np.array(
        [(i, *naive_binning.total(cells[:i])) for i in range(len(cells) + 1)]
    )
    search = SplitSearch(rule, CellBoundary(*boundaries[-1].tolist()))
    run_searches(
        {"x": search},
        lambda requests: [best_cut(method, span, boundaries) for _, span in requests],
    )
    expected_bins, expected_steps = naive_binning.search_splits(cells, rule)
    assert [
        (span.start.cells, span.end.cells) for span in search.spans
    ] == expected_bins
    assert [step.gain for step in search.steps] == pytest.approx(
        [gain for _, gain in expected_steps], abs=1.1e-4
    )


@pytest.mark.parametrize("listed_levels", [1, 2])
def test_assigns_bins_after_round_trip_with_or_without_joins(
    spark, table, monkeypatch, listed_levels
):
    monkeypatch.setattr("oddsmith.operators.bins.LISTED_LEVELS", listed_levels)
    original_bins = [
        Bin("x", 1, RANGE, bin_up=10.0),
        Bin("x", 2, RANGE, 10.0, 20.0),
        Bin("x", 3, RANGE, 20.0),
        Bin("a.b_BIN", 1, LEVELS, members=("50%", "NA")),
        Bin("a.b_BIN", 2, MISSING),
        Bin("n", 1, LEVELS, members=("0.0", "1.0E7")),
    ]
    bins = Bins.from_table(Bins(original_bins).to_table(spark))
    assert set(bins.listed(2)) == set(original_bins) and len(bins.unlisted) == (
        2 if listed_levels == 1 else 0
    )
    assert collect_sorted_rows(bins.to_table(spark)) == collect_sorted_rows(
        Bins(original_bins).to_table(spark)
    )
    data = [
        (10.0, "NA", -0.0),
        (10.5, "50%", 1e7),
        (20.0, "na", 1.0),
        (21.0, None, None),
        (NAN, "50", NAN),
        (None, "", 0.0),
    ]
    df = table(
        "id int, x double, `a.b_BIN` string, n double",
        [(i, *row) for i, row in enumerate(data)],
    )
    bin_numbers = [row[1:] for row in collect_sorted_rows(bins.assign(df, suffix=""))]
    assert bin_numbers == [
        (1, 1, 1),
        (2, 1, 1),
        (2, 2, None),
        (3, 2, None),
        (None, 2, None),
        (None, 2, 1),
    ]
    assert collect_sorted_rows(bins.fully_binned(df), "id") == [(0,), (1,)]
