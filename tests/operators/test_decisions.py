import math

from oddsmith.operators.bins import LEVELS, RANGE, Bin, Bins
from oddsmith.operators.decisions import Cutoffs, decide
from oddsmith.operators.scorecard import Scorecard
from tests.helpers import assert_same_rows, collect_sorted_rows


def test_best_cutoff_breaks_ties_by_lowest_score(table):
    scored_df = table(
        "score int, is_bad int", [(500, 1), (510, 0), (520, 1), (530, 0), (None, 1)]
    )
    cutoffs = Cutoffs(scored_df)
    expected = [
        (500, 3, 0.75, 1 / 3, 0.5),
        (510, 2, 0.5, 0.5, 0),
        (520, 1, 0.25, 0, 0.5),
        (530, 0, 0, None, 0),
    ]
    assert_same_rows(cutoffs.to_table().collect(), expected)
    assert (
        cutoffs.best() == 500 and Cutoffs(scored_df.filter("is_bad = 0")).best() is None
    )


def test_decline_reasons_are_sorted_by_points_lost_descending(table):
    age_bins = [
        Bin("age", 1, RANGE, -math.inf, 30),
        Bin("age", 2, RANGE, 30, 50),
        Bin("age", 3, RANGE, 50, math.inf),
    ]
    job_bins = [
        Bin("job", bin_no, LEVELS, members=(level,))
        for bin_no, level in enumerate("abc", 1)
    ]
    points = dict(
        zip(
            [(bin_.feature, bin_.bin_no) for bin_ in age_bins + job_bins],
            [-20, -10, -5, -30, -5, 10],
        )
    )
    scorecard = Scorecard(Bins(age_bins + job_bins), {}, points, 500)
    df = table(
        "id int, age int, job string",
        [(1, 20, "a"), (2, 20, "b"), (3, 60, "a"), (4, 40, "b"), (5, 20, "?")],
    )
    assert collect_sorted_rows(
        decide(df, scorecard, 475), "id", "score", "decision", "reasons"
    ) == [
        (1, 450, "decline", ["job", "age"]),
        (2, 475, "decline", ["age", "job"]),
        (3, 465, "decline", ["job"]),
        (4, 485, "approve", []),
        (5, None, "refer", []),
    ]
    assert collect_sorted_rows(
        decide(df, scorecard, None).select("cutoff", "decision", "reasons").distinct()
    ) == [(None, "refer", [])]
