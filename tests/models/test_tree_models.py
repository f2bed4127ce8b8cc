import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import FMClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Observation
from pyspark.sql import functions as F

from oddsmith.functions import draws
from oddsmith.models import boosting, ensembles, forest, trees
from oddsmith.models.linear import sigmoid
from oddsmith.models.prediction import VECTOR_COLUMN, with_mllib_probability
from oddsmith.models.search import Trial
from oddsmith.operators.blocks import Block, RowBlocks
from tests.helpers import collect_sorted_rows
from tests.models.conftest import FEATURE_COLUMNS


def reference_leaves(x, rows, depth, criterion) -> list[np.ndarray]:
    """Return the row indices of each leaf, found by trying every threshold with missing values on either side."""
    columns = x[rows].T if depth else []
    masks = [
        (column <= cut) | missing
        for column in columns
        for cut in np.unique(column)
        for missing in (np.isnan(column), False)
    ]
    masks = [mask for mask in masks if 0 < mask.sum() < len(rows)]
    left = max(
        masks,
        key=lambda mask: round(criterion(rows[mask]) + criterion(rows[~mask]), 9),
        default=None,
    )
    if (
        left is None
        or criterion(rows[left]) + criterion(rows[~left]) < criterion(rows) + 1e-9
    ):
        return [rows]
    return reference_leaves(x, rows[left], depth - 1, criterion) + reference_leaves(
        x, rows[~left], depth - 1, criterion
    )


def test_cut_points(table):
    data = [(2019 + i % 3, 1e9 + i, None if i % 2 else 1.0, None) for i in range(640)]
    cuts = trees.CutPoints.of(
        table("year int, far double, flag double, none double", data),
        ["year", "far", "flag", "none"],
    )
    cells = cuts.cells(np.array(data, dtype=float))
    assert [len(np.unique(column)) for column in cells] == [3, 254, 2, 1]
    assert np.bincount(cells[1]).max() <= 3


def test_frequent_value_uses_one_bin_and_remaining_bins_cover_tail(spark):
    df = spark.range(20_000).selectExpr(
        "id", "greatest(id - 19599, 0) AS x", "int(x > 200) AS is_bad"
    )
    cuts = trees.CutPoints.of(df, ["x"])
    assert (
        len(cuts.thresholds[0]) == 253
        and len(trees.CutPoints.of(df, ["x"], 32).thresholds[0]) == 31
    )
    (model,) = boosting.adaboost(cuts, trees=1, rate=1)(
        RowBlocks.of(df, ["x"], "is_bad"), [Trial({})]
    )
    assert model.probability(
        np.array([[10.0], [198.0], [203.0], [390.0]])
    ) == pytest.approx([0, 0, 1, 1], abs=0.02)


def make_gini_criterion(y, weight):
    return lambda rows: (weight[rows] @ y[rows]) ** 2 / weight[rows].sum()


def test_gini_tree_matches_brute_force(sample):
    leaf = trees.descend(
        trees.fit_gini_tree(sample.blocks, sample.cuts, 3), sample.cuts.cells(sample.x)
    )
    expected = reference_leaves(
        sample.x,
        np.arange(len(leaf)),
        3,
        make_gini_criterion(sample.y, np.ones(len(leaf))),
    )
    assert sorted(
        np.flatnonzero(leaf == leaf_id).tolist() for leaf_id in set(leaf)
    ) == sorted(map(list, expected))


@pytest.mark.parametrize(
    "kind, settings",
    [(RandomForestClassifier, {"numTrees": 2}), (FMClassifier, {"maxIter": 2})],
)
def test_mllib_models_predict_after_session_uses_observation(sample, kind, settings):
    row_count = sample.rows.observe(Observation(), F.count("*")).count()
    vector_df = sample.rows.withColumn(
        VECTOR_COLUMN, array_to_vector(F.array(*FEATURE_COLUMNS))
    )
    model = kind(featuresCol=VECTOR_COLUMN, labelCol="is_bad", **settings).fit(
        vector_df
    )
    assert (
        with_mllib_probability(vector_df, F.col(VECTOR_COLUMN), model)
        .where("p_bad >= 0")
        .count()
        == row_count
    )


@pytest.mark.parametrize("depth", [2, 4])
@pytest.mark.parametrize(
    "kind",
    [
        boosting.gradient_boosting,
        boosting.second_order_boosting,
        boosting.BoostingLearner,
    ],
)
def test_boosted_splits_are_optimal_for_current_gradients_across_checkpoints(
    sample, monkeypatch, kind, depth
):
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 2)
    learner = kind(sample.cuts, depth=depth, rate=0.3, bad_weight=2)
    small_model, model = learner(
        sample.blocks, [Trial({"trees": 3}), Trial({"trees": 8})]
    )
    assert (len(small_model.stages), len(model.stages)) == (3, 8)

    row_hashes = np.array(
        collect_sorted_rows(sample.rows.selectExpr("id", "xxhash64(id)"))
    )[:, 1].astype(np.uint64)
    block = Block(sample.x, sample.y, sample.fold, row_hashes)
    margin = np.full(len(row_hashes), model.start)
    for tree_idx, leaf in enumerate(model.leaf_numbers(sample.x).T):
        salt, features = learner.draws(tree_idx)
        is_sampled = (learner.roles(block) == boosting.TRAINING) & (
            block.uniform(salt) < learner.row_share
        )
        weight = is_sampled * (1 + sample.y)
        neg_gradient, hessian = weight * (sample.y - sigmoid(margin)), weight * sigmoid(
            margin
        ) * sigmoid(-margin)

        def score_node(rows):
            hessian_sum = hessian[rows].sum()
            return (
                neg_gradient[rows].sum() ** 2 / (hessian_sum + learner.l2)
                if hessian_sum >= learner.min_child_weight
                else -np.inf
            )

        for rows in reference_leaves(
            sample.x[:, sorted(features)], np.flatnonzero(weight), depth, score_node
        ):
            assert (
                np.flatnonzero((leaf == leaf[rows[0]]) & (weight > 0)).tolist()
                == rows.tolist()
            )
            margin[leaf == leaf[rows[0]]] += (
                0.3 * neg_gradient[rows].sum() / (hessian[rows].sum() + learner.l2)
            )
    np.testing.assert_allclose(model.margin(sample.x), margin, atol=1e-5)


@pytest.mark.parametrize("depth", [1, 3])
def test_missing_values_are_routed_to_maximise_gain(gappy, depth):
    (model,) = boosting.BoostingLearner(
        gappy.cuts, trees=4, depth=depth, rate=0.5, l2=1
    )(gappy.blocks, [Trial({})])
    margin = np.full(len(gappy.y), model.start)
    for _ in range(4):
        neg_gradient, hessian = gappy.y - sigmoid(margin), sigmoid(margin) * sigmoid(
            -margin
        )

        def score_node(rows):
            return (
                neg_gradient[rows].sum() ** 2 / (hessian[rows].sum() + 1)
                if hessian[rows].sum() >= 1
                else -np.inf
            )

        for rows in reference_leaves(
            gappy.x, np.arange(len(margin)), depth, score_node
        ):
            margin[rows] += 0.5 * neg_gradient[rows].sum() / (hessian[rows].sum() + 1)
    np.testing.assert_allclose(model.margin(gappy.x), margin, atol=1e-5)
    assert {
        (tree["input"][0], tree["missing_right"][0]) for tree, _ in model.stages
    } == {(0, 1), (1, 0)}


def test_histogram_is_built_only_for_lower_weight_child(sample, monkeypatch):
    pass_totals = []

    def record_totals(blocks, summarise, original_total=RowBlocks.total):
        pass_totals.append(original_total(blocks, summarise))
        return pass_totals[-1]

    monkeypatch.setattr(RowBlocks, "total", record_totals)
    boosting.BoostingLearner(sample.cuts, trees=1, depth=4, start=0.0)(
        sample.blocks, [Trial({})]
    )
    root_weight, *level_weights = (
        histograms[0].imag.sum() for ((_, histograms),) in pass_totals
    )
    assert len(level_weights) == 3 and max(level_weights) <= root_weight / 2


def test_resumed_fit_reuses_existing_trees_and_matches_fresh_fit(sample):
    learner = boosting.second_order_boosting(sample.cuts, depth=3)
    resumable = learner.resumable()
    (initial,), (resumed,) = (
        resumable(sample.blocks, [Trial({"trees": num_trees}, 2)])
        for num_trees in (3, 7)
    )
    assert all(
        original is reused for original, reused in zip(initial.stages, resumed.stages)
    )
    (expected,) = learner(sample.blocks, [Trial({"trees": 7}, 2)])
    np.testing.assert_allclose(
        resumed.margin(sample.x), expected.margin(sample.x), atol=1e-6
    )


def test_batched_fits_match_individual_fits(sample, monkeypatch):
    learner = boosting.second_order_boosting(sample.cuts, trees=3)
    trials = [Trial({"depth": 1}, held_out=1), Trial({"depth": 2, "bad_weight": 3})]
    batched_models = learner(sample.blocks, trials)
    monkeypatch.setattr(boosting, "FITS_PER_PASS", 1)
    for batched, individual in zip(batched_models, learner(sample.blocks, trials)):
        np.testing.assert_array_equal(
            batched.margin(sample.x), individual.margin(sample.x)
        )


def test_boosting_recovers_from_cache_eviction_with_nondeterministic_row_order(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "UPDATES_PER_CHECKPOINT", 2)
    learner = boosting.second_order_boosting(sample.cuts, trees=8, depth=2)
    (expected,) = learner(sample.blocks, [Trial({})])
    existing_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    def permute_rows(block):
        order = np.random.default_rng().permutation(len(block.y))
        return Block(*(column[order] for column in block[:4]))

    def evict_cache_and_aggregate(blocks, summarise, original_total=RowBlocks.total):
        for rdd_id, rdd in spark.sparkContext._jsc.getPersistentRDDs().items():
            if rdd_id not in existing_rdd_ids:
                rdd.unpersist(True)
        return original_total(blocks, summarise)

    monkeypatch.setattr(RowBlocks, "total", evict_cache_and_aggregate)
    (recovered,) = learner(sample.blocks.map(permute_rows), [Trial({})])
    np.testing.assert_allclose(
        recovered.margin(sample.x), expected.margin(sample.x), atol=1e-9
    )


def test_adaboost_matches_brute_force(sample):
    (model,) = boosting.adaboost(sample.cuts, trees=10, rate=0.5)(
        sample.blocks, [Trial({})]
    )
    y, weight, scores, accuracy = (
        sample.y,
        np.ones(len(sample.y)),
        np.zeros(len(sample.y)),
        [],
    )
    for _ in range(10):
        for rows in reference_leaves(
            sample.x,
            np.arange(len(y)),
            1,
            lambda r: (weight[r] @ y[r]) ** 2 / weight[r].sum(),
        ):
            scores[rows] += (
                0.5
                * np.log(
                    (weight[rows] @ y[rows] + 0.5)
                    / (weight[rows] @ (1 - y[rows]) + 0.5)
                )
                / 2
            )
        weight = np.exp((1 - 2 * y) * scores)
        accuracy.append(((scores > 0) == y).mean())
    np.testing.assert_allclose(model.margin(sample.x), 2 * scores, atol=1e-5)
    assert model.staged_accuracy(sample.blocks) == pytest.approx(accuracy)


def test_boosting_stops_early_and_splits_on_missing_values(table):
    rng = np.random.default_rng(0)
    df = table(
        "id int, x double, is_bad int",
        [
            (i, None if i % 2 else 1.0, int(rng.random() < 0.2 + i % 2 / 2))
            for i in range(600)
        ],
    )
    learner = boosting.gradient_boosting(
        trees.CutPoints.of(df, ["x"]), trees=300, depth=1, rate=0.5
    )
    (model,) = learner(RowBlocks.of(df, ["x"], "is_bad", key="id"), [Trial({})])
    assert len(model.stages) < 30
    assert model.probability(np.array([[1.0], [np.nan]])) == pytest.approx(
        [0.2, 0.7], abs=0.1
    )


def test_held_out_fold_does_not_leak_into_base_models(sample, monkeypatch):
    monkeypatch.setitem(ensembles.MEMBER_FOREST, "trees", 3)
    monkeypatch.setitem(ensembles.MEMBER_BOOSTING, "trees", 3)

    def fit(rows):
        learner = forest.ForestLearner(rows, FEATURE_COLUMNS, "id", sample.cuts)
        with RowBlocks.of(rows, FEATURE_COLUMNS, "is_bad", "fold", "id") as blocks:
            return ensembles.fit_members(learner, blocks, sample.cuts, [1, 2])

    perturbations = (
        "a + int(fold = 2) AS a",
        "if(fold = 2, 1 - is_bad, is_bad) AS is_bad",
    )
    baseline = fit(sample.rows)
    perturbed = fit(sample.rows.selectExpr("* EXCEPT (a, is_bad)", *perturbations))
    before, after = (
        ensembles.predict_out_of_fold(members, sample.x, sample.fold)
        for members in (baseline, perturbed)
    )
    np.testing.assert_allclose(before[sample.fold == 2], after[sample.fold == 2])
    assert (np.abs(before - after)[sample.fold == 1].max(axis=0) > 0.01).all()
    mean_probs = np.mean(
        [members.probabilities(sample.x) for members in baseline], axis=0
    )
    np.testing.assert_allclose(
        ensembles.predict_out_of_fold(baseline, sample.x, 0 * sample.fold), mean_probs
    )
