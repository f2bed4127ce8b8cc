"""Ensemble models: blending, stacking, and logistic regression on tree leaf features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.functions import sql
from oddsmith.models.boosting import (
    BoostedTrees,
    gradient_boosting,
    second_order_boosting,
)
from oddsmith.models.forest import ForestLearner
from oddsmith.models.kernel import fit_calibrated_svms
from oddsmith.models.linear import LinearModel, fit_logistic, tune_logistic
from oddsmith.models.rules import RuleTable
from oddsmith.models.search import TUNING_FOLDS, Model, Trial, Tuned
from oddsmith.models.trees import NO_CUT, CutPoints
from oddsmith.operators.blocks import Block, RowBlocks
from oddsmith.operators.frames import with_sql
from oddsmith.session import run_concurrently

# Hyperparameters of the three base models used for blending and stacking.
MEMBER_FOREST = {"trees": 100, "depth": 3, "bad_weight": 2}
MEMBER_BOOSTING = {
    "trees": 100,
    "depth": 2,
    "rate": 0.02,
    "min_child_weight": 2,
    "bad_weight": 2,
}
MEMBER_SVM = {"c": 0.5, "gamma": 0.1, "bad_weight": 2}
NUM_MEMBERS = 3

BLEND_C = 0.1
LEAF_BOOSTING_PARAMS = {"trees": 20, "depth": 2, "rate": 0.1}


@dataclass(frozen=True)
class Members:
    """The base models of an ensemble: a forest, a boosted model and a kernel SVM trained on the same rows."""

    models: Sequence[Model]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([model.probability(x) for model in self.models])


def fit_members(
    forest: ForestLearner, blocks: RowBlocks, cuts: CutPoints, held_out: Sequence[int]
) -> list[Members]:
    """Fit base models per ``held_out`` fold, excluding that fold. ``forest`` must hold the same rows as ``blocks``."""
    fit_jobs = [
        partial(forest, blocks, [Trial(MEMBER_FOREST, fold) for fold in held_out]),
        partial(
            second_order_boosting(cuts),
            blocks,
            [Trial(MEMBER_BOOSTING, fold) for fold in held_out],
        ),
        partial(fit_calibrated_svms, blocks, MEMBER_SVM, held_out),
    ]
    return [
        Members(models) for models in zip(*run_concurrently(forest.spark, fit_jobs))
    ]


@dataclass(frozen=True)
class Blend:
    """A weighted sum of the base models' probabilities; the weights sum to 1."""

    members: Members
    weights: np.ndarray

    def predict(self, x: np.ndarray) -> dict[str, np.ndarray]:
        member_p = self.members.probabilities(x)
        return {"member_p": member_p, "p_bad": member_p @ self.weights}


def fit_blend(
    forest: ForestLearner,
    blocks: RowBlocks,
    cuts: CutPoints,
    member_fold: int,
    weight_fold: int,
) -> Blend:
    """Train the base models on one of two folds and fit their weights by logistic regression on the other."""
    (members,) = fit_members(forest, blocks, cuts, [weight_fold])
    with blocks.map(
        lambda block: block._replace(x=members.probabilities(block.x)), NUM_MEMBERS
    ) as predictions:
        (meta_model,) = fit_logistic(predictions, [Trial({"c": BLEND_C}, member_fold)])
    return Blend(members, meta_model.weights / meta_model.weights.sum())


def predict_out_of_fold(
    members: Sequence[Members], x: np.ndarray, fold: np.ndarray
) -> np.ndarray:
    """Predict each row's probabilities with the base models trained without its fold.

    Fold 0 marks unseen rows, which get the mean prediction across all folds' base models.
    """
    member_p = np.zeros((len(x), NUM_MEMBERS))
    for fold_no, fold_members in enumerate(members, 1):
        weight = (fold == fold_no) + (fold == 0) / len(members)
        if weight.any():
            member_p[weight > 0] += weight[
                weight > 0, None
            ] * fold_members.probabilities(x[weight > 0])
    return member_p


@dataclass(frozen=True)
class Stack:
    """Per-fold base models and a tuned logistic meta-model on the features and base model probabilities."""

    members: Sequence[Members]
    top: Tuned

    def predict(self, x: np.ndarray, fold: np.ndarray) -> dict[str, np.ndarray]:
        member_p = predict_out_of_fold(self.members, x, fold)
        return {
            "member_p": member_p,
            "p_bad": self.top.model.probability(np.hstack([x, member_p])),
        }


def fit_stack(
    forest: ForestLearner, blocks: RowBlocks, cuts: CutPoints, num_folds: int
) -> Stack:
    """Train the base models once per held-out fold, then the meta-model on their out-of-fold probabilities."""
    members = fit_members(forest, blocks, cuts, range(1, num_folds + 1))

    def add_meta_features(block: Block) -> Block:
        x = np.hstack([block.x, predict_out_of_fold(members, block.x, block.fold)])
        return block._replace(x=x, fold=(block.lot % TUNING_FOLDS).astype(int) + 1)

    with blocks.map(add_meta_features, blocks.width + NUM_MEMBERS) as meta_blocks:
        return Stack(members, tune_logistic(meta_blocks))


@dataclass(frozen=True)
class LeafModel:
    """A tuned logistic model on the features and one-hot encoded leaves of small boosted trees (He et al., 2014)."""

    trees: BoostedTrees
    top: Tuned

    def score(self, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        """Add ``leaves`` and ``p_bad`` columns without a Python worker. Both are null if any feature is missing.

        Weights are looked up by leaf index, so the one-hot encoding is never materialized.
        """
        indexed_trees = [
            (tree, np.cumsum(tree["cut"] == NO_CUT)) for tree, _ in self.trees.stages
        ]
        rules = RuleTable.of_boosted(
            BoostedTrees(self.trees.cuts, 0, indexed_trees), feature_cols
        )
        leaves = sql.array(
            rules.by_leaf(lambda *leaf: int(rules.rules[leaf].leaf_value))
        )
        has_missing = " OR ".join(
            f"{sql.present(df, name)} IS NULL" for name in feature_cols
        )
        leaves_df = rules.evaluate(df, "leaves", f"if({has_missing}, NULL, {leaves})")

        ends = np.cumsum(
            [
                len(feature_cols),
                *(leaf_indices[-1] for _, leaf_indices in indexed_trees),
            ]
        )
        feature_weights, *leaf_weights = np.split(self.top.model.weights, ends[:-1])
        leaf_terms = (
            f"element_at({sql.double_array(weights)}, leaves[{i}])"
            for i, weights in enumerate(leaf_weights)
        )
        margin = sql.total(
            [
                LinearModel(feature_weights, self.top.model.intercept).margin_sql(
                    feature_cols
                ),
                *leaf_terms,
            ]
        )
        return with_sql(leaves_df, {"p_bad": f"1 / (1 + exp(-{margin}))"})


def fit_leaf_model(blocks: RowBlocks, cuts: CutPoints) -> LeafModel:
    """Fit small boosted trees, then tune a logistic model on the features and leaf indicators."""
    (trees,) = gradient_boosting(cuts)(blocks, [Trial(LEAF_BOOSTING_PARAMS)])
    width = _with_leaf_indicators(trees, np.zeros((1, blocks.width))).shape[1]
    return LeafModel(
        trees,
        tune_logistic(
            blocks.map(lambda b: b._replace(x=_with_leaf_indicators(trees, b.x)), width)
        ),
    )


def _with_leaf_indicators(trees: BoostedTrees, x: np.ndarray) -> np.ndarray:
    return np.hstack([x, trees.leaf_indicators(x)])
