"""Check the paired AUC test against a brute-force computation over all (bad, good) row pairs."""

import math

import numpy as np
import pytest

from oddsmith.operators import joins
from oddsmith.operators.comparison import compare_aucs
from tests.helpers import assert_same_rows, collect_sorted_rows


def brute_force_auc_comparison(y, scores_a, scores_b):
    concordance_a, concordance_b = (
        (1 + np.sign(np.subtract.outer(x[y == 1], x[y == 0]))) / 2
        for x in (scores_a, scores_b)
    )
    diffs = concordance_a - concordance_b
    variance = sum(
        means.var(ddof=1) / len(means)
        for means in (diffs.mean(axis=0), diffs.mean(axis=1))
    )
    return (
        *diffs.shape[::-1],
        concordance_a.mean(),
        concordance_b.mean(),
        diffs.mean(),
        math.sqrt(variance),
    )


def test_matches_brute_force_with_ties_and_skew_across_partitions(
    table, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = np.random.default_rng(0)
    y = (rng.random(600) < 0.25).astype(int)
    strong_scores = 2 * y + rng.normal(size=600)
    weak_scores = np.where(rng.random(600) < 0.5, 0, strong_scores.round())
    groups = {
        "better": (strong_scores, weak_scores),
        "worse": (weak_scores, strong_scores),
        None: (strong_scores, np.exp(strong_scores)),
    }
    rows = [(name, *row) for name, scores in groups.items() for row in zip(y, *scores)]
    result_df = compare_aucs(
        table("team string, is_bad int, rival double, `a.b` double", rows),
        "rival",
        "a.b",
        ["team"],
    )
    expected = [
        (name, *brute_force_auc_comparison(y, *scores), name or "undecided")
        for name, scores in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize(
    "complete, expected",
    [
        ([], (0, 0, None, None, None)),
        ([(0, 1.0, 1), (0, 2.0, 2)], (2, 0, None, None, None)),
        ([(0, 1.0, 1), (0, 2.0, 2), (1, 3.0, 1)], (2, 1, 1.0, 0.25, 0.75)),
    ],
)
def test_verdict_is_undecided_with_too_few_complete_rows(table, complete, expected):
    df = table(
        "is_bad int, a double, b int",
        [*complete, (1, math.nan, 1), (1, 1.0, None), (None, 1.0, 1)],
    )
    assert collect_sorted_rows(compare_aucs(df, "a", "b")) == [
        (*expected, None, "undecided")
    ]
