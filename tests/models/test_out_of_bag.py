"""Test out-of-bag (OOB) probabilities and feature importances against per-row reference forests."""

from dataclasses import replace

import numpy as np
import pytest

from oddsmith.models import forest, trees
from oddsmith.models.forest import ForestLearner
from oddsmith.models.out_of_bag import OutOfBag
from oddsmith.models.search import Trial
from oddsmith.operators.blocks import Block
from tests.helpers import physical_plan, collect_sorted_rows
from tests.models.conftest import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def fitted(gappy):
    """Return the OOB evaluator of a small forest, all rows as one block, and each tree's OOB row mask."""
    learner = ForestLearner(gappy.rows, FEATURE_COLUMNS, "id", gappy.cuts, seed=3)
    (model,) = learner(None, [Trial({"trees": 6, "depth": 3, "bad_weight": 2})])
    row_hashes = np.array(
        collect_sorted_rows(gappy.rows.selectExpr("id", "xxhash64(id)"))
    )[:, 1].astype(np.uint64)
    block = Block(gappy.x, gappy.y, gappy.fold, row_hashes)
    bootstrap_counts = np.array(
        [
            forest.times_drawn(block, learner.draws(tree_idx, 0, 1)[0])
            for tree_idx in range(6)
        ]
    )
    assert [tree["sums"][0] for tree in model.trees] == list(
        bootstrap_counts @ (gappy.y + 1j)
    )
    return (
        OutOfBag(model, FEATURE_COLUMNS, "id", learner.seed),
        block,
        bootstrap_counts == 0,
    )


def test_each_row_is_scored_by_exactly_its_oob_trees(gappy, fitted):
    evaluator, _, oob_mask = fitted
    scored_df = evaluator.with_probability(gappy.rows)
    assert (
        "Exchange" not in physical_plan(scored_df)
        and physical_plan(scored_df).count("judge_batch") == 1
    )
    for row_id, num_oob_trees, p_bad in collect_sorted_rows(
        scored_df, "id", "voters", "p_bad"
    ):
        oob_model = replace(
            evaluator.model,
            trees=[
                tree
                for tree, is_oob in zip(evaluator.model.trees, oob_mask[:, row_id])
                if is_oob
            ],
        )
        assert num_oob_trees == len(oob_model.trees)
        assert p_bad == (
            pytest.approx(oob_model.probability(gappy.x[[row_id]])[0])
            if num_oob_trees
            else None
        )
    assert not oob_mask.any(axis=0).all()


def test_permutation_importances_match_reference_after_repartitioning(gappy, fitted):
    evaluator, block, oob_mask = fitted
    cells = gappy.cuts.cells(gappy.x)

    def compute_oob_errors(cells):
        tree_probs = np.array(
            [
                evaluator.model.bad_shares(tree)[trees.descend(tree, cells)]
                for tree in evaluator.model.trees
            ]
        )
        return (1 + gappy.y) * (
            (tree_probs * oob_mask).sum(axis=0) / oob_mask.sum(axis=0).clip(1) - gappy.y
        ) ** 2

    importances = (
        evaluator.importances(gappy.rows.repartition(5)).toPandas().set_index("feature")
    )
    for i, resampled in enumerate(
        evaluator.scrambled_cells(block, [np.bincount(column) for column in cells])
    ):
        assert np.bincount(resampled) / len(resampled) == pytest.approx(
            np.bincount(cells[i]) / len(resampled), abs=0.04
        )
        perturbed_cells = cells.copy()
        perturbed_cells[i] = resampled
        error_increase = compute_oob_errors(perturbed_cells) - compute_oob_errors(cells)
        expected = [
            error_increase.mean(),
            error_increase.std() / len(error_increase) ** 0.5,
        ]
        assert importances.loc[
            FEATURE_COLUMNS[i], ["error_rise", "standard_error"]
        ].tolist() == pytest.approx(expected)


def test_high_cardinality_noise_has_higher_impurity_importance_but_is_not_informative(
    spark,
):
    df = spark.range(0, 6_000, 1, 3).selectExpr(
        "id",
        "1 AS fold",
        "id % 2 AS flag",
        "hash(id) AS `a.b`",
        "int(pmod(hash(id, 1), 100) < 5 + 7 * flag) AS is_bad",
    )
    features = ["flag", "a.b"]
    with ForestLearner(
        df, features, "id", trees.CutPoints([[0], np.linspace(-(2**31), 2**31, 250)])
    ) as learner:
        (model,) = learner(None, [Trial({"trees": 30, "depth": 6, "bad_weight": 1})])
    noise, flag = sorted(OutOfBag(model, features, "id").importances(df).collect())
    assert (
        noise.impurity_share > flag.impurity_share
        and flag.is_informative
        and not noise.is_informative
    )


def test_each_tree_is_traversed_once_for_all_resampled_features(
    gappy, fitted, monkeypatch
):
    (evaluator, block, _), traversals, descend = fitted, [], trees.descend
    resampled = evaluator.scrambled_cells(
        block, [np.bincount(column) for column in gappy.cuts.cells(gappy.x)]
    )
    monkeypatch.setattr(
        trees, "descend", lambda *args: (traversals.append(1), descend(*args))[1]
    )
    _, predictions = evaluator._votes(block, resampled)
    assert (
        len(traversals) == len(evaluator.model.trees)
        and (predictions[1] != predictions[0]).any()
    )
