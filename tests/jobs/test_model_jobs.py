"""Check that each model performs close to a logistic regression baseline on the test set and reports correct metrics."""

import math

import numpy as np
import pandas as pd
import pytest

from oddsmith.models import ensembles
from oddsmith.models.storage import model_from_table
from oddsmith.operators.features import Standardizer
from oddsmith.plans import risk_models
from oddsmith.plans.encoding import STANDARD_SCORES, standard_scores
from oddsmith.plans.inputs import labelled_applications
from oddsmith.plans.training import ModelInputs
from oddsmith.sources.columns import (
    CATEGORICAL_FEATURES,
    CREDIT_FEATURES,
    LOAN_CATEGORIES,
    LOAN_FREE_TEXTS,
    LOAN_MEASURES,
    NUMERIC_FEATURES,
)
from oddsmith.sources.runs import LatestRun
from tests.helpers import (
    auc,
    fit_newton_logistic,
    build_baseline_features,
    baseline_logistic_auc,
)

# Maximum test AUC shortfall for each model relative to the logistic regression baseline.
ALLOWED_SHORTFALL = {
    risk_models.woe_logistic_model: 0.04,
    risk_models.crossed_feature_model: 0.10,
    risk_models.leaf_feature_model: 0.04,
    risk_models.factorization_machine_model: 0.06,
    risk_models.decision_tree_model: 0.16,
    risk_models.neural_network_model: 0.07,
    risk_models.linear_svm_model: 0.04,
    risk_models.kernel_svm_model: 0.05,
    risk_models.random_forest_model: 0.08,
    risk_models.adaboost_model: 0.05,
    risk_models.gradient_boosting_model: 0.07,
    risk_models.second_order_boosting_model: 0.07,
    risk_models.blended_model: 0.07,
    risk_models.stacked_model: 0.04,
}
PERSISTED_MODEL_JOBS = (
    risk_models.neural_network_model,
    risk_models.kernel_svm_model,
    risk_models.decision_tree_model,
    risk_models.random_forest_model,
    risk_models.gradient_boosting_model,
)
SCORE_FACTOR = 20 / math.log(2)


def assert_stratified_holdout(rows):
    assert all(
        (group.split == "test").sum() == round(len(group) / 5)
        for _, group in rows.groupby("is_bad")
    )


@pytest.mark.parametrize("job", ALLOWED_SHORTFALL, ids=lambda job: job.__name__)
def test_holdout_auc_is_close_to_baseline(run_job, applications, job):
    result, read_output = run_job(job)
    rows = result.merge(applications, validate="1:1")
    risk_col = "p_bad" if "p_bad" in result else "margin"
    assert len(rows) == len(result) == len(applications)
    assert_stratified_holdout(rows)
    assert rows[rows.split == "train"][risk_col].notna().all() and list(
        rows.predicted.isna()
    ) == list(rows[risk_col].isna())

    scored = rows.dropna(subset=risk_col)
    assert list(scored.predicted) == list(
        scored.margin > 0 if "margin" in scored else scored.p_bad > 0.5
    )
    assert risk_col == "margin" or scored.p_bad.between(0, 1).all()
    input_cols = [*CREDIT_FEATURES, *(["fold"] if "fold" in scored else [])]
    assert scored.groupby(input_cols, dropna=False)[risk_col].nunique().max() == 1

    test = scored[scored.split == "test"]
    shortfall = baseline_logistic_auc(
        rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    ) - auc(test.is_bad, test[risk_col])
    assert shortfall <= ALLOWED_SHORTFALL[job]
    assert read_output("test_power").auc[0] == pytest.approx(
        auc(test.is_bad, test[risk_col])
    )
    assert read_output("test_confusion").accuracy[0] == pytest.approx(
        (test.predicted == test.is_bad).mean()
    )


def test_logistic_model_writes_curves_and_uses_best_hyperparameters(run_job):
    result, read_output = run_job(risk_models.woe_logistic_model)
    search = read_output("search")
    assert (
        len(search) == 21 and search.mean_f1[search.best].item() == search.mean_f1.max()
    )
    assert set(zip(result.c, result.bad_weight)) == set(
        zip(search.c[search.best], search.bad_weight[search.best])
    )
    assert (
        len(read_output("test_roc_curve"))
        == result[result.split == "test"].p_bad.nunique()
    )
    assert set(read_output("precision_recall_curves").split) == {"train", "test"}
    assert len(read_output("test_density")) == 200


@pytest.mark.parametrize("job", PERSISTED_MODEL_JOBS, ids=lambda job: job.__name__)
def test_persisted_model_reproduces_predictions(
    spark, data_dir, output_dir, run_job, job
):
    result, _ = run_job(job)
    woe_maps, scales, model = map(
        LatestRun(spark, job.__name__, output_dir).table,
        ("woe_maps", "scales", "model"),
    )
    features = standard_scores(
        labelled_applications(spark, data_dir),
        woe_maps,
        Standardizer.from_table(scales),
        ["app_id"],
    )
    rescored = (
        ModelInputs(features, STANDARD_SCORES)
        .with_probability(model_from_table(model))
        .toArrow()
        .to_pandas()
    )
    np.testing.assert_array_equal(
        rescored.sort_values("app_id").p_bad, result.sort_values("app_id").p_bad
    )


def test_tree_probability_equals_weighted_leaf_bad_rate(run_job):
    result, _ = run_job(risk_models.decision_tree_model)
    assert result.p_bad.nunique() <= 2 ** result.depth[0]
    for p_bad, leaf in result[result.split == "train"].groupby("p_bad"):
        weighted_bad = leaf.is_bad.sum() * result.bad_weight[0]
        assert p_bad == pytest.approx(
            weighted_bad / (weighted_bad + (leaf.is_bad == 0).sum())
        )


def test_leaf_features_respect_tree_and_leaf_limits(run_job):
    leaves = np.stack(run_job(risk_models.leaf_feature_model)[0].leaves.dropna())
    assert leaves.shape[1] <= 20 and set(np.unique(leaves)) <= {1, 2, 3, 4}


def test_kernel_svm_probability_is_monotonic_in_margin(run_job):
    assert (
        run_job(risk_models.kernel_svm_model)[0]
        .dropna()
        .sort_values("margin")
        .p_bad.is_monotonic_increasing
    )


def test_forest_importances_sum_to_one(run_job):
    assert run_job(risk_models.random_forest_model)[1](
        "importances"
    ).importance.sum() == pytest.approx(1)


def test_second_order_boosting_selects_best_of_500_tree_finalists(run_job):
    result, read_output = run_job(risk_models.second_order_boosting_model)
    search = read_output("search")
    param_grid = risk_models.SECOND_ORDER_AXES
    assert all(set(search[name]) == set(values) for name, values in param_grid.items())
    finalists = search[search.trees == 500]
    assert (
        len(finalists) == 2
        and finalists.mean_f1[finalists.best].item() == finalists.mean_f1.max()
    )
    assert list(result)[-4:] == list(param_grid) and len(
        result.merge(finalists[finalists.best])
    ) == len(result)


def test_adaboost_reports_staged_accuracy(run_job):
    result, read_output = run_job(risk_models.adaboost_model)
    staged = read_output("staged_accuracy").sort_values("rounds")
    assert list(staged.rounds) == list(range(1, result.rounds[0] + 1))
    for split, group in result.dropna().groupby("split"):
        assert staged[f"{split}_accuracy"].iloc[-1] == pytest.approx(
            (group.predicted == group.is_bad).mean()
        )


def test_blend_is_weighted_sum_of_base_model_probabilities(run_job):
    result = run_job(risk_models.blended_model)[0].dropna()
    weights = result.weights.iloc[0]
    assert weights.sum() == pytest.approx(1)
    np.testing.assert_allclose(result.p_bad, np.stack(result.member_p) @ weights)


def test_stacked_model_uses_five_evenly_sized_folds(run_job):
    result, _ = run_job(risk_models.stacked_model)
    fold_sizes = result.fold.value_counts()
    assert (
        set(fold_sizes.index) == {1, 2, 3, 4, 5}
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    assert list(result.fold.isna()) == list(result.split == "test")


def test_saved_model_scores_valid_requests_and_rejects_unseen_categories(
    run_job, db, applications
):
    result, _ = run_job(risk_models.predict_with_saved_model)
    rows = (
        db.sql("SELECT DISTINCT * FROM live_apps")
        .to_arrow_table()
        .to_pandas()
        .merge(result, validate="1:1")
    )
    is_unseen = np.column_stack(
        [~rows[feature].isin(applications[feature]) for feature in CATEGORICAL_FEATURES]
    )
    has_new_null = (is_unseen & rows[list(CATEGORICAL_FEATURES)].isna()).any(axis=1)
    assert len(rows) == len(result)
    assert list(rows.status) == list(
        np.where(
            has_new_null, "new_null", np.where(is_unseen.any(axis=1), "unseen", "ok")
        )
    )
    assert (
        list(rows.p_bad.notna())
        == list(rows.member_p.notna())
        == list(rows.status == "ok")
    )

    accepted = rows[rows.status == "ok"]
    x = build_baseline_features(
        pd.concat([applications, accepted]), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    baseline = (
        x[len(applications) :]
        @ fit_newton_logistic(x[: len(applications)], applications.is_bad.to_numpy())[
            :-1
        ]
    )
    rank_corr = pd.DataFrame(
        np.column_stack([baseline, accepted.p_bad, np.stack(accepted.member_p)])
    ).corr("spearman")[0]
    assert rank_corr[1] >= 0.9 and rank_corr.min() >= 0.5


def test_exhaustive_grid_search_evaluates_every_combination(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        risk_models,
        "GRADIENT_AXES",
        {"trees": (2, 4), "depth": (2, 3), "rate": (0.21, 0.41)},
    )
    risk_models.gradient_boosting_model(
        spark, data_dir, str(tmp_path), exhaustive=True, max_cells=16
    )
    assert (
        LatestRun(spark, "gradient_boosting_model", str(tmp_path))
        .table("search")
        .distinct()
        .count()
        == 8
    )


def test_stacked_model_averages_holdout_predictions_across_folds(
    spark, data_dir, tmp_path, monkeypatch
):
    for params in (ensembles.MEMBER_FOREST, ensembles.MEMBER_BOOSTING):
        monkeypatch.setitem(params, "trees", 3)
    result = risk_models.stacked_model(
        spark, data_dir, str(tmp_path), average_folds=True
    ).where("split = 'test'")
    woe_maps, scales, model = map(
        LatestRun(spark, "stacked_model", str(tmp_path)).table,
        ("woe_maps", "scales", "model"),
    )
    features = standard_scores(
        labelled_applications(spark, data_dir),
        woe_maps,
        Standardizer.from_table(scales),
        ["app_id"],
    )
    rows = (
        result.select("app_id", "member_p").join(features, "app_id").dropna().toPandas()
    )
    fold_probs = [
        member.probabilities(rows[list(STANDARD_SCORES)].to_numpy())
        for member in model_from_table(model).members
    ]
    np.testing.assert_allclose(np.stack(rows.member_p), np.mean(fold_probs, axis=0))
