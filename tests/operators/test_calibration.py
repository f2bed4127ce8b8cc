"""Test calibration against the isotonic regression min-max formula, and reliability tables against hand-computed values."""

import math
import re

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from oddsmith.operators.calibration import (
    CalibrationModel,
    Calibrator,
    calibration_errors,
    reliability_table,
)
from tests.helpers import assert_same_rows, physical_plan, collect_sorted_rows

PREDICTION_SCHEMA = "id int, is_bad int, p_bad double"


def get_calibrated_probabilities(model, rows):
    return [
        prob
        for _, prob in collect_sorted_rows(model.transform(rows), "id", "p_calibrated")
    ]


def test_reloaded_model_matches_isotonic_regression_across_partitions_and_ties(
    table, many_partitions, tmp_path
):
    rng = np.random.default_rng(0)
    scores = np.where(rng.random(900) < 1 / 3, 20, rng.integers(60, size=900))
    y = (rng.random(900) < (scores / 60) ** 2).astype(int)
    df = table(PREDICTION_SCHEMA, zip(range(900), y, scores / 60))
    Pipeline(stages=[Calibrator()]).fit(df).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))

    bad_rates = {
        (lo, hi): y[(lo <= scores) & (scores <= hi)].mean()
        for hi in range(60)
        for lo in range(hi + 1)
    }
    expected = [
        max(min(bad_rates[lo, hi] for hi in range(i, 60)) for lo in range(i + 1))
        for i in range(60)
    ]
    np.testing.assert_allclose(
        get_calibrated_probabilities(model, df), np.take(expected, scores), atol=1e-12
    )
    scored_df = model.transform(df)
    assert scored_df.columns == [*df.columns, "p_calibrated"] and not re.search(
        "UDF|Exchange", physical_plan(scored_df)
    )


def test_interpolates_linearly_between_knots_and_clamps_outside_range(table):
    model = CalibrationModel(
        inputCol="a.b",
        outputCol="p_calibrated",
        knots=[1, 3, 5],
        rates=[0.25, 0.25, 0.75],
    )
    scores = [-math.inf, 1, 2, 4, 5, math.inf, math.nan, None]
    probs = get_calibrated_probabilities(
        model, table("id int, `a.b` double", enumerate(scores))
    )
    assert probs == [0.25, 0.25, 0.25, 0.5, 0.75, 0.75, None, None]


def test_filter_keeps_physical_plan_small_with_thousands_of_knots(spark):
    knots = list(range(0, 10_000, 2))
    model = CalibrationModel(
        inputCol="id",
        outputCol="rate",
        knots=knots,
        rates=[knot / 2**14 for knot in knots],
    )
    high_risk_df = model.transform(spark.range(10_000)).filter("rate >= 0.5")
    assert (
        high_risk_df.count() == 10_000 - 2**13
        and physical_plan(high_risk_df).count("aggregate(") <= 2
    )


def test_fit_ignores_invalid_labels_and_non_finite_scores(table):
    invalid_rows = [
        (0, None, 0.5),
        (1, 2, 0.5),
        (2, 1, math.inf),
        (3, 1, math.nan),
        (4, 1, None),
    ]
    df = table(PREDICTION_SCHEMA, [*invalid_rows, (5, 0, 0.9), (6, 1, 0.9)])
    assert get_calibrated_probabilities(Calibrator().fit(df), df) == [
        0.5,
        0.5,
        0.5,
        None,
        None,
        0.5,
        0.5,
    ]
    with pytest.raises(ValueError, match="no rows"):
        Calibrator().fit(table(PREDICTION_SCHEMA, invalid_rows))


def test_reliability_table_and_calibration_errors_match_hand_computed_values(table):
    outcomes = [
        (0, 0.0),
        (0, 0.25),
        (1, 0.25),
        (1, 0.5),
        (0, 1.0),
        (None, 0.5),
        (1, math.nan),
    ]
    reliability_df = reliability_table(
        table("is_bad int, p_bad double", outcomes), "p_bad"
    )
    expected = [
        (0.0, 1 / 1025, 1, 0, 0.0, None, 0.0),
        (1 / 5, 1 / 3, 2, 1, 0.5, 0.5 / math.sqrt(3 / 8), 5 / 16),
        (1 / 2, 2 / 3, 1, 1, 0.5, 1.0, 0.25),
        (1024 / 1025, 1.0, 1, 0, 1.0, None, 1.0),
    ]
    assert_same_rows(reliability_df.collect(), expected)
    assert_same_rows(
        calibration_errors(reliability_df).collect(), [(0.4, 0.4, 0.4, 0.375)]
    )
