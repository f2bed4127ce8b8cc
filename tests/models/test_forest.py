"""Test probability trees and forests against brute-force references and MLlib, and on imbalanced data."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from oddsmith.models import ensembles, forest, trees
from oddsmith.models.forest import ForestLearner
from oddsmith.models.search import Trial, parameter_grid, tune
from oddsmith.operators.blocks import Block, RowBlocks
from tests.helpers import auc, fit_newton_logistic, collect_sorted_rows
from tests.models.conftest import FEATURE_COLUMNS
from tests.models.test_tree_models import make_gini_criterion, reference_leaves


def make_learner(sample):
    return ForestLearner(sample.rows, FEATURE_COLUMNS, "id", sample.cuts)


def entropy(y, weight):
    class_totals = np.array([weight @ y, weight @ (1 - y)])
    return -sum(
        total * np.log(total / class_totals.sum()) for total in class_totals if total
    )


@pytest.mark.parametrize("rows", ["sample", "gappy"])
def test_gini_tree_leaf_probabilities_match_brute_force_at_each_depth(request, rows):
    sample = request.getfixturevalue(rows)
    weight = 1 + 2 * sample.y
    train_idx = np.flatnonzero(sample.fold != 3)
    trials = [
        Trial({"depth": depth, "bad_weight": 3}, held_out=3) for depth in (1, 2, 4)
    ]
    for trial, tree in zip(trials, make_learner(sample)(None, trials)):
        for leaf in reference_leaves(
            sample.x,
            train_idx,
            trial.settings["depth"],
            make_gini_criterion(sample.y, weight),
        ):
            assert tree.probability(sample.x[leaf]) == pytest.approx(
                np.average(sample.y[leaf], weights=weight[leaf])
            )


def test_gini_tree_matches_mllib_regression_tree(sample):
    (tree,) = make_learner(sample)(None, [Trial({"depth": 3, "bad_weight": 2})])
    df = sample.rows.withColumns(
        {
            "features": array_to_vector(F.array(*FEATURE_COLUMNS)),
            "weight": F.col("is_bad") + 1,
        }
    )
    mllib_df = (
        DecisionTreeRegressor(labelCol="is_bad", weightCol="weight", maxDepth=3)
        .fit(df)
        .transform(df)
    )
    np.testing.assert_allclose(
        tree.probability(sample.x),
        [p for _, p in collect_sorted_rows(mllib_df, "id", "prediction")],
    )


def test_forest_splits_maximise_information_gain_on_sampled_rows_and_features(sample):
    learner = make_learner(sample)
    (model,) = learner(
        None, [Trial({"trees": 4, "depth": 4, "bad_weight": 2}, held_out=1)]
    )
    row_hashes = np.array(
        collect_sorted_rows(sample.rows.selectExpr("id", "xxhash64(id)"))
    )[:, 1].astype(np.uint64)
    block = Block(sample.x, sample.y, sample.fold, row_hashes)
    cells = sample.cuts.cells(sample.x)
    tree_probs = []
    for tree_idx, tree in enumerate(model.trees):
        bootstrap_counts = forest.times_drawn(
            block, learner.draws(tree_idx, 0, 1)[0]
        ) * (sample.fold != 1)
        weight = bootstrap_counts * (1 + sample.y)
        assert abs((bootstrap_counts > 0).sum() - 632) < 75
        for level in range(4):
            nodes = trees.find_impure_nodes(tree, level, 50)
            row_nodes = trees.descend(trees.truncate_tree(tree, level), cells)
            for node, features in zip(
                nodes, learner.draws(tree_idx, level, len(nodes))[1]
            ):
                in_node, parent_entropy = row_nodes == node, entropy(
                    sample.y, weight * (row_nodes == node)
                )
                splits = [
                    (in_node & (x <= cut), in_node & (x > cut))
                    for x in sample.x.T[features]
                    for cut in np.unique(x)
                ]
                valid_splits = [
                    split
                    for split in splits
                    if min(bootstrap_counts @ side for side in split) >= 25
                ]
                gains = [
                    parent_entropy
                    - sum(entropy(sample.y, weight * side) for side in split)
                    for split in valid_splits
                ]
                assert tree["gain"][node] == pytest.approx(max(gains, default=0))
        leaf = trees.descend(tree, cells)
        tree_probs.append(
            np.bincount(leaf, weight * sample.y)[leaf] / np.bincount(leaf, weight)[leaf]
        )
    np.testing.assert_allclose(model.probability(sample.x), np.mean(tree_probs, axis=0))
    assert model.importances().sum() == pytest.approx(1) and model.importances()[3] == 0


def test_forest_is_invariant_to_partitioning_batching_and_warm_start(
    spark, sample, monkeypatch
):
    params = {"trees": 20, "depth": 5, "bad_weight": 2}
    (baseline,) = make_learner(sample)(None, [Trial(params, held_out=1)])
    assert (
        auc(
            sample.y[sample.fold == 1], baseline.probability(sample.x[sample.fold == 1])
        )
        > 0.75
    )
    monkeypatch.setattr(forest, "PATCH_COUNTS", 700)
    monkeypatch.setattr(forest, "MERGE_FAN_IN", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    try:
        with ForestLearner(
            sample.rows.repartition(5), FEATURE_COLUMNS, "id", sample.cuts
        ) as learner:
            learner(None, [Trial(params | {"trees": 3, "depth": 2}, held_out=1)])
            (warm_started,) = learner(None, [Trial(params, held_out=1)])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    np.testing.assert_array_equal(
        warm_started.probability(sample.x), baseline.probability(sample.x)
    )


def test_refit_alongside_gives_same_result_in_fewer_passes(sample, monkeypatch):
    passes, add_level = [], ForestLearner._add_level
    monkeypatch.setattr(
        ForestLearner,
        "_add_level",
        lambda self, names: (passes.append(self), add_level(self, names)),
    )
    stages = [parameter_grid(depth=[1, 2], bad_weight=[1, 2])]
    separate = make_learner(sample)
    combined = make_learner(sample)
    expected = tune(sample.blocks, separate, stages)
    tuned = tune(sample.blocks, combined, stages, refit_alongside=True)
    assert tuned.scores == expected.scores and passes.count(
        combined
    ) == 2 < passes.count(separate)
    np.testing.assert_array_equal(
        tuned.model.probability(sample.x), expected.model.probability(sample.x)
    )


def test_split_is_kept_when_both_children_have_same_majority_class(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id",
        "1 AS fold",
        "id % 2 AS half",
        "hash(id) % 3 AS noise",
        "int(id div 2 % 100 < 1 + 11 * half) AS is_bad",
    )
    features = ["half", "noise"]
    learner = ForestLearner(df, features, "id", trees.CutPoints.of(df, features))
    for model in learner(
        None, [Trial(ensembles.MEMBER_FOREST), Trial({"depth": 1, "bad_weight": 2})]
    ):
        assert model.probability(np.array([[0.0, 0], [1, 0]])) == pytest.approx(
            [2 / 101, 24 / 112], abs=0.02
        )
        assert model.importances()[0] > 0.9


def test_tuned_forest_auc_is_close_to_logistic_regression_on_imbalanced_data(table):
    rng = np.random.default_rng(0)
    features = list("abcdef")
    x = rng.integers(-3, 4, size=(24_000, 6)).astype(float)
    fold = np.arange(24_000) % 4
    y = (0.17 * x.sum(axis=1) + rng.logistic(size=len(x)) > 3.5).astype(int)
    ddl = "id int, is_bad int, fold int, " + ", ".join(
        f"{name} double" for name in features
    )
    train_df = table(ddl, zip(range(len(y)), y, fold, *x.T)).filter("fold > 0")
    stages = [parameter_grid(trees=[20], depth=[1, 2, 5], bad_weight=[1])]
    with ForestLearner(
        train_df, features, "id", trees.CutPoints.of(train_df, features)
    ) as learner:
        tuned = tune(
            RowBlocks.of(train_df, features, "is_bad", "fold", "id"),
            learner,
            stages,
            tie_break="auc",
        )
    assert (
        y.mean() < 0.045
        and {f1 for _, f1 in tuned.scores} == {0}
        and tuned.settings["depth"] == 5
    )
    is_test = fold == 0
    logistic_coefs = fit_newton_logistic(x[fold > 0], y[fold > 0])[:-1]
    assert (
        auc(y[is_test], tuned.model.probability(x[is_test]))
        >= auc(y[is_test], x[is_test] @ logistic_coefs) - 0.08
    )


def test_single_class_predicts_constant_and_empty_input_raises(sample):
    trial = Trial({"trees": 2, "depth": 2, "bad_weight": 1})
    (model,) = ForestLearner(
        sample.rows.filter("is_bad = 0"), FEATURE_COLUMNS, "id", sample.cuts
    )(None, [trial])
    assert (
        set(model.probability(sample.x)) == {0}
        and model.importances().tolist() == [0.25] * 4
    )
    with pytest.raises(ValueError, match="no rows"):
        ForestLearner(sample.rows.filter("id < 0"), FEATURE_COLUMNS, "id", sample.cuts)(
            None, [trial]
        )


def test_leaf_batch_applies_bootstrap_counts_for_any_block_size(sample):
    row_hashes = np.random.default_rng(0).integers(
        2**64, size=len(sample.y), dtype=np.uint64
    )
    cells = sample.cuts.cells(sample.x)
    feature_mask = np.array([[True, False, True, True]])
    open_leaves = forest._OpenLeaves(
        0, trees.init_tree(), np.array([0]), 12_345_678_987_654_321, feature_mask
    )
    batch = forest._LeafBatch(forest._TreeGroup(2, 1, True), sample.cuts, [open_leaves])
    full_block = Block(cells, sample.y, sample.fold, row_hashes)
    bootstrap_counts = forest.times_drawn(full_block, open_leaves.salt) * (
        sample.fold != 2
    )
    expected = np.zeros((2, sample.cuts.starts[-1]), dtype=int)
    for i in (0, 2, 3):
        np.add.at(
            expected, (sample.y, sample.cuts.starts[i] + cells[i]), bootstrap_counts
        )
    for parts in ([slice(None)], [slice(40), slice(40, None)]):
        blocks = [
            Block(cells[:, part].copy(), *(column[part] for column in full_block[1:4]))
            for part in parts
        ]
        counts = batch.count(
            [(block, sample.cuts.bundles(block.x)) for block in blocks]
        )
        np.testing.assert_array_equal(batch.total([counts]), expected.ravel())


def test_leaves_shared_across_tree_groups_are_counted_once(sample, monkeypatch):
    row_hashes = np.random.default_rng(0).integers(
        2**64, size=len(sample.y), dtype=np.uint64
    )
    blocks = [Block(sample.cuts.cells(sample.x).T, sample.y, sample.fold, row_hashes)]
    open_leaves = forest._OpenLeaves(
        0,
        trees.init_tree(),
        np.array([0]),
        12_345_678_987_654_321,
        np.ones((1, 4), dtype=bool),
    )
    batches = [
        forest._LeafBatch(forest._TreeGroup(fold, 1, True), sample.cuts, [open_leaves])
        for fold in (1, 2, 3, None)
    ]
    expected = [
        batch.count(forest._bundle_blocks(blocks, sample.cuts)) for batch in batches
    ]
    block_sizes, times_drawn = [], forest.times_drawn
    monkeypatch.setattr(
        forest,
        "times_drawn",
        lambda block, salt: (
            block_sizes.append(len(block.y)),
            times_drawn(block, salt),
        )[1],
    )
    for batch_idx, counts in forest._count_leaf_batches(batches, sample.cuts, blocks):
        np.testing.assert_array_equal(counts, expected[batch_idx])
    assert sum(block_sizes) == len(sample.y)
