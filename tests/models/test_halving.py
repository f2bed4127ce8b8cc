"""Test successive halving with stubbed learning curves and real boosted trees."""

import numpy as np
import pytest

from oddsmith.models import boosting, search
from oddsmith.models.search import (
    Trial,
    parameter_grid,
    held_out_scores,
    tune_by_halving,
)

SIZES = (16, 32, 63, 125, 250, 500)
# Validation scores for each learning rate at the tree counts in SIZES.
CURVES = {
    0.9: (0.60, 0.59, 0.57, 0.55, 0.52, 0.50),
    0.7: (0.61, 0.61, 0.60, 0.58, 0.56, 0.54),
    0.5: (0.60, 0.62, 0.62, 0.61, 0.60, 0.58),
    0.3: (0.58, 0.62, 0.64, 0.65, 0.66, 0.65),
    0.1: (0.43, 0.51, 0.57, 0.61, 0.64, 0.67),
    0.0: (0.30, 0.30, 0.30, 0.30, 0.30, 0.30),
}


def test_finds_optimum_that_only_appears_at_max_trees(monkeypatch):
    def fake_scores(_, trials, *unused):
        return np.array(
            [
                CURVES[params["rate"]][SIZES.index(params["trees"])]
                for params, _ in trials
            ]
        )

    monkeypatch.setattr(search, "held_out_scores", fake_scores)
    tuned = tune_by_halving(
        None, lambda _, trials: trials, [parameter_grid(rate=CURVES)], trees=500
    )
    assert tuned.model == Trial({"rate": 0.1, "trees": 500})
    max_trees_by_rate = {params["rate"]: params["trees"] for params, _ in tuned.scores}
    assert max_trees_by_rate == {0.9: 32, 0.7: 32, 0.5: 63, 0.3: 500, 0.1: 500, 0.0: 32}


def test_reported_scores_match_fresh_fits_with_same_params(sample):
    learner = boosting.second_order_boosting(sample.cuts)
    stages = [
        parameter_grid(depth=[1], rate=[0.5], bad_weight=[1, 2]),
        parameter_grid(depth=[1, 2], rate=[0.1, 0.5]),
    ]
    tuned = tune_by_halving(
        sample.blocks, learner.resumable(), stages, trees=12, halvings=2
    )
    trials = [Trial(params, fold) for params, _ in tuned.scores for fold in (1, 2, 3)]
    expected = (
        held_out_scores(sample.blocks, trials, learner(sample.blocks, trials), "f1")
        .reshape(-1, 3)
        .mean(axis=1)
    )
    assert [score for _, score in tuned.scores] == pytest.approx(expected)
    final_round = [entry for entry in tuned.scores if entry[0]["trees"] == 12]
    assert (
        len(final_round) == 2
        and tuned.settings == max(final_round, key=lambda entry: entry[1])[0]
    )
    assert len(tuned.model.stages) == 12


def test_best_model_refit_shares_most_passes_with_cross_validation(monkeypatch):
    tree_counts, sequential_rounds = {}, []

    def fake_scores(_, trials, *unused):
        return np.array(
            [
                CURVES[params["rate"]][SIZES.index(params["trees"])]
                for params, _ in trials
            ]
        )

    def fake_resumable_learner(_, trials):
        previous_counts = dict(tree_counts)
        for params, fold in trials:
            tree_counts[params["rate"], fold] = max(
                tree_counts.get((params["rate"], fold), 0), params["trees"]
            )
        sequential_rounds.append(
            max(
                num_trees - previous_counts.get(key, 0)
                for key, num_trees in tree_counts.items()
            )
        )
        return trials

    monkeypatch.setattr(search, "held_out_scores", fake_scores)
    tuned = tune_by_halving(
        None, fake_resumable_learner, [parameter_grid(rate=CURVES)], trees=500
    )
    assert tuned.model == Trial({"rate": 0.1, "trees": 500})
    assert [
        rate
        for (rate, fold), num_trees in tree_counts.items()
        if fold is None and num_trees == 500
    ] == [0.1]
    assert sum(sequential_rounds) <= 563
