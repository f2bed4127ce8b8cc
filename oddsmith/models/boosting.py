"""Boosted trees: gradient and second-order boosting (Chen and Guestrin, 2016) and real AdaBoost.

MLlib's boosted trees lack Hessians, leaf regularization, early stopping patience and missing value
support, and train one model at a time. Here all trials train together, one tree level per pass, and every
split uses gradients that reflect all previous trees. Only the sibling with the smaller weight has its
histogram computed; the other's is derived by subtracting it from the parent's.

Speculative root splits often save a pass. While a tree's last level is built, the next tree's root split is
estimated. The child histograms sum to the root histogram, so the following pass can verify that this
split is the best one. If it is not, the same pass yields the correct split at no extra cost.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from oddsmith.models import trees
from oddsmith.models.histograms import BlockCells, at
from oddsmith.models.linear import sigmoid
from oddsmith.models.search import Learner, Trial
from oddsmith.models.trees import CutPoints, SplitCriterion
from oddsmith.operators.blocks import Block, RowBlocks

LOG_LOSS = "log_loss"
SQUARED_ERROR = "squared_error"
EXPONENTIAL = "exponential"
ERROR_RATE = "error_rate"
UNUSED, TRAINING, VALIDATION = range(3)

# Each active fit that shares a pass caches five bytes per row.
FITS_PER_PASS = 64
# Finished trees are applied on the fly for a few passes, then added to the cached margins.
PASSES_PER_UPDATE = 8
UPDATES_PER_CHECKPOINT = 8
BLOCK_ROWS = 100_000
# If a histogram needs more than this fraction of the rows, a full scan is cheaper than gathering them by index.
FULL_SCAN_FRACTION = 0.75
# Keeps the vote of a pure AdaBoost leaf finite (Schapire and Singer, 1999).
VOTE_SMOOTHING = 0.5

# A finished tree and the value that each of its leaves adds to the margin.
Stage = tuple[np.ndarray, np.ndarray]

_ROOT = np.zeros(1, dtype=np.intp)


@dataclass(frozen=True)
class BoostedTrees:
    """A base margin plus additive boosting stages. For classifiers, the margin is the log odds of the bad class."""

    cuts: CutPoints
    start: float
    stages: list[Stage]

    def margin(self, x: np.ndarray) -> np.ndarray:
        return _add_stages(np.full(len(x), self.start), self.stages, self.cuts.cells(x))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))

    @staticmethod
    def probabilities(
        models: Sequence["BoostedTrees"], x: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Compute :meth:`probability` for several models, some of which may be prefixes of others."""
        specs = (
            (
                model.cuts,
                model.start,
                [(tree, values.view) for tree, values in model.stages],
            )
            for model in models
        )
        return map(sigmoid, trees.sum_leaf_values(specs, x))

    def leaf_numbers(self, x: np.ndarray) -> np.ndarray:
        """Return each row's 1-based leaf index, with one column per tree."""
        bins = self.cuts.cells(x)
        indices = [
            np.searchsorted(trees.leaves(tree), trees.descend(tree, bins)) + 1
            for tree, _ in self.stages
        ]
        return np.array(indices, dtype=np.int32).T

    def leaf_indicators(self, x: np.ndarray) -> np.ndarray:
        """One-hot encode each row's leaf in every tree."""
        counts = [len(trees.leaves(tree)) for tree, _ in self.stages]
        return np.hstack(
            [
                np.eye(count)[indices - 1]
                for count, indices in zip(counts, self.leaf_numbers(x).T)
            ]
        )

    def split_counts(self) -> np.ndarray:
        """Count the splits on each feature."""
        split_features = [
            tree["input"][tree["cut"] != trees.NO_CUT] for tree, _ in self.stages
        ]
        return np.bincount(
            np.concatenate(split_features), minlength=len(self.cuts.thresholds)
        )

    def staged_accuracy(self, blocks: RowBlocks) -> list[float]:
        """Compute the accuracy on ``blocks`` after each boosting stage in a single pass."""

        def count_correct(block: Block) -> tuple[int, np.ndarray]:
            bins = self.cuts.cells(block.x)
            margin = np.full(len(block.y), self.start)
            num_correct = [
                ((_add_stages(margin, [stage], bins) > 0) == block.y).sum()
                for stage in self.stages
            ]
            return len(block.y), np.array(num_correct)

        num_rows, num_correct = blocks.total(count_correct)
        return (num_correct / num_rows).tolist()


@dataclass(frozen=True)
class BoostingLearner:
    """Fits boosted trees; a trial's settings override the fields.

    Each tree samples ``row_share`` of the rows and ``input_share`` of the features. Setting ``patience``
    enables early stopping: a random ``validation_share`` of the rows is held out, and training stops after
    ``patience`` trees without improvement in the ``watch`` metric (:data:`ERROR_RATE`, :data:`LOG_LOSS` or
    :data:`SQUARED_ERROR`). ``start`` is the base margin and defaults to the best constant prediction.
    """

    cuts: CutPoints
    objective: str = LOG_LOSS
    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    bad_weight: float = 1
    l2: float = 0.0
    min_child_weight: float = 1
    row_share: float = 1.0
    input_share: float = 1.0
    patience: int | None = None
    validation_share: float = 0.1
    watch: str = LOG_LOSS
    start: float | None = None
    seed: int = 0

    def __call__(
        self, blocks: RowBlocks, trials: Sequence[Trial]
    ) -> list[BoostedTrees]:
        return self._continue({}, blocks, trials)

    def resumable(self) -> Learner:
        """Return a warm-start learner for a single dataset. Requesting more trees resumes its earlier fits."""
        return partial(self._continue, {})

    def _continue(
        self, fits: dict["_Task", "_Fit"], blocks: RowBlocks, trials: Sequence[Trial]
    ) -> list[BoostedTrees]:
        learners = [replace(self, **trial.settings) for trial in trials]
        # A shorter model is a prefix of a longer one, so trials that differ only in tree count share a fit.
        tasks = [
            _Task(replace(learner, trees=0), trial.held_out)
            for learner, trial in zip(learners, trials)
        ]
        for task, learner in zip(tasks, learners):
            fit = fits.setdefault(task, _Fit(task))
            fit.length = max(fit.length, learner.trees)
        # Batch by depth, since fits of equal depth need a similar number of passes.
        unfinished = sorted(
            (fit for fit in fits.values() if fit.running),
            key=lambda fit: -fit.task.learner.depth,
        )
        for offset in range(0, len(unfinished), FITS_PER_PASS):
            _boost(blocks, self.cuts, unfinished[offset : offset + FITS_PER_PASS])
        return [
            fits[task].model(learner.trees) for task, learner in zip(tasks, learners)
        ]

    @property
    def subsamples(self) -> bool:
        return min(self.row_share, self.input_share) < 1

    def roles(self, block: Block, held_out: int | None = None) -> np.ndarray:
        """Assign each row to :data:`UNUSED`, :data:`TRAINING` or :data:`VALIDATION`."""
        salt = int(np.random.default_rng(self.seed).integers(2**63))
        val_mask = block.uniform(salt) < (
            0 if self.patience is None else self.validation_share
        )
        return np.where(
            block.fold == held_out, UNUSED, np.where(val_mask, VALIDATION, TRAINING)
        ).astype(np.uint8)

    def class_weights(self, y: np.ndarray) -> np.ndarray:
        return 1 + (self.bad_weight - 1.0) * (y == 1).view(np.uint8)

    def draws(self, tree_no: int) -> tuple[int, list[int]]:
        """Return a tree's row-sampling salt for :meth:`Block.uniform` and its sampled feature indices."""
        rng = np.random.default_rng([self.seed, 1, tree_no])
        num_features = len(self.cuts.thresholds)
        num_sampled = max(round(self.input_share * num_features), 1)
        return (
            int(rng.integers(2**63)),
            rng.permutation(num_features)[:num_sampled].tolist(),
        )


def adaboost(cuts: CutPoints, **settings) -> BoostingLearner:
    """Create a real AdaBoost (SAMME.R) learner on decision stumps (Friedman, Hastie and Tibshirani, 2000)."""
    return BoostingLearner(cuts, EXPONENTIAL, depth=1, min_child_weight=0, **settings)


def gradient_boosting(cuts: CutPoints, **settings) -> BoostingLearner:
    """Create a learner with 80% row and feature subsampling and early stopping (patience 3, 10% validation split)."""
    return BoostingLearner(
        cuts,
        row_share=0.8,
        input_share=0.8,
        patience=3,
        validation_share=0.1,
        **settings,
    )


def second_order_boosting(cuts: CutPoints, **settings) -> BoostingLearner:
    """Create a learner with L2 leaf regularization and 80% row and feature subsampling."""
    return BoostingLearner(cuts, l2=1.0, row_share=0.8, input_share=0.8, **settings)


class _PartialTree(NamedTuple):
    """A tree in progress: its finalized ``levels``, the leaves awaiting histograms, and its row and feature sample."""

    tree: np.ndarray
    levels: int
    nodes: np.ndarray
    salt: int
    inputs: list[int]


class _RowState(NamedTuple):
    """The cached per-row state of one fit for one block."""

    margin: np.ndarray
    roles: np.ndarray


class _Task(NamedTuple):
    """The part of a fit that runs on the executors."""

    learner: BoostingLearner
    held_out: int | None

    def tally(
        self,
        block: Block,
        bins: BlockCells,
        sample_rows: Callable[[int, float], np.ndarray],
        state: _RowState,
        recent: Sequence[Stage],
        partial_trees: Sequence[_PartialTree],
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the finished trees' validation metric, the current tree's histogram and, optionally, the
        histogram for the next tree's speculative root split. ``state`` does not yet include the ``recent`` trees.
        """
        learner, lookups, histograms = (
            self.learner,
            trees.build_leaf_lookups(recent, block.x),
            [],
        )

        def compute_margin(rows: np.ndarray | None) -> np.ndarray:
            margin = at(state.margin, rows).astype(np.float64)
            for table, indices in lookups:
                margin += at(table, at(indices, rows).astype(np.intp))
            return margin

        val_mask, metric = state.roles == VALIDATION, None
        for tree, _, nodes, salt, features in partial_trees:
            if histograms:
                lookups += trees.build_leaf_lookups(
                    [_make_stage(learner, partial_trees[0].tree)], block.x
                )
            slots = np.full(len(tree), len(nodes), dtype=np.min_scalar_type(len(nodes)))
            slots[nodes] = np.arange(len(nodes))
            row_slots = trees.leaf_labels(tree, slots, block.x)
            row_mask = (state.roles == TRAINING) & (row_slots < len(nodes))
            if learner.row_share < 1:
                row_mask &= sample_rows(salt, learner.row_share)
            if np.count_nonzero(row_mask) > FULL_SCAN_FRACTION * len(row_mask):
                rows, row_slots = None, np.maximum(
                    row_slots, ~row_mask * slots.dtype.type(len(nodes))
                )
            else:
                rows = np.flatnonzero(row_mask)
            margin, y = compute_margin(rows), at(block.y, rows)
            if metric is None and rows is None and learner.watch == ERROR_RATE:
                metric = float(np.count_nonzero(((margin > 0) != y) & val_mask))
            elif metric is None:
                val_rows = np.flatnonzero(val_mask)
                metric = _measure(
                    learner.watch, compute_margin(val_rows), at(block.y, val_rows)
                )
            grad_hess = _gradient_and_hessian(learner.objective, margin, y)
            if learner.bad_weight != 1:
                weights = learner.class_weights(y)
                grad_hess = [
                    np.multiply(values, weights, out=values) for values in grad_hess
                ]
            histograms.append(
                bins.sums(rows, at(row_slots, rows), len(nodes), grad_hess, features)
            )
        return metric, histograms


class _Fit:
    """The finished and partial trees of one fit. Runs until it has ``length`` trees or stops early (``given_up``)."""

    def __init__(self, task: _Task):
        self.task = task
        self.start = task.learner.start
        self.length = 0
        self.given_up = False
        self.stages: list[Stage] = []
        self.growing: list[_PartialTree] = []
        self.best = (np.inf, 0)
        # Parent histograms of the leaves being aggregated, kept for histogram subtraction.
        self._parents: np.ndarray | None = None

    @property
    def running(self) -> bool:
        return len(self.stages) < self.length and not self.given_up

    def model(self, num_trees: int) -> BoostedTrees:
        return BoostedTrees(self.task.learner.cuts, self.start, self.stages[:num_trees])

    def plant(self) -> None:
        """Ensure a tree is in progress. At its last level, queue the next too if subsampling needs a new histogram."""
        self.growing = self.growing[:1] or [self._seedling(len(self.stages))]
        learner, (tree, levels, *_) = self.task.learner, self.growing[0]
        if learner.subsamples and 0 < max(levels, len(tree) > 1) == learner.depth - 1:
            self.growing.append(self._seedling(len(self.stages) + 1))

    def _seedling(self, tree_no: int) -> _PartialTree:
        return _PartialTree(
            trees.init_tree(), 0, _ROOT, *self.task.learner.draws(tree_no)
        )

    def update(self, metric: float, histograms: Sequence[np.ndarray]) -> None:
        """Check for early stopping, then split nodes using the histograms and finalize the tree if it is complete."""
        learner = self.task.learner
        current = self.growing[0]
        if learner.patience is not None and self.stages:
            self.best = min(self.best, (metric, len(self.stages)))
            self.given_up = len(self.stages) - self.best[1] >= learner.patience
        if self.given_up:
            return
        tree, levels, nodes, node_hists = self._settled(current, histograms[0])
        if tree["level"][-1] == levels < learner.depth:
            is_split = tree["cut"][nodes] != trees.NO_CUT
            left = tree["left"][nodes[is_split]]
            weight = tree["sums"].imag
            self._parents = node_hists[is_split]
            self.growing = [
                current._replace(
                    tree=tree,
                    levels=levels,
                    nodes=left + (weight[left + 1] < weight[left]),
                )
            ]
            return
        self.stages.append(_make_stage(learner, tree))
        estimates = list(zip(self.growing[1:], histograms[1:]))
        if levels > 1 and not learner.subsamples:
            estimates = [
                (
                    self._seedling(len(self.stages)),
                    _estimate_residual_histogram(
                        self.stages[-1], nodes, node_hists, learner.cuts
                    ),
                )
            ]
        roots = [
            (next_tree, self._deeper(next_tree.tree, _ROOT, estimate))
            for next_tree, estimate in estimates
        ]
        self.growing = [
            next_tree._replace(tree=root, nodes=trees.leaves(root))
            for next_tree, root in roots
        ]

    def _settled(
        self, current: _PartialTree, histograms: np.ndarray
    ) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
        """Return the tree after a pass, its finalized level count, and the last evaluated nodes and histograms."""
        if current.levels:
            # Left children have odd indices.
            nodes = np.concatenate(
                [current.nodes, current.nodes + np.where(current.nodes % 2, 1, -1)]
            )
            sibling_hists = self._parents - histograms
            node_hists = np.concatenate(
                [
                    histograms,
                    np.where(
                        sibling_hists.imag > trees.EPSILON * self._parents.imag,
                        sibling_hists,
                        0,
                    ),
                ]
            )
            return (
                self._deeper(current.tree, nodes, node_hists),
                current.levels + 1,
                nodes,
                node_hists,
            )
        root_hist = histograms.sum(axis=0, keepdims=True)
        root = self._deeper(trees.init_tree(), _ROOT, root_hist)
        if len(root) > 1 and all(
            root[field][0] == current.tree[field][0]
            for field in ("input", "cut", "missing_right")
        ):
            return (
                self._deeper(root, current.nodes, histograms),
                2,
                current.nodes,
                histograms,
            )
        return root, 1, _ROOT, root_hist

    def _deeper(
        self, tree: np.ndarray, nodes: np.ndarray, found: np.ndarray
    ) -> np.ndarray:
        learner = self.task.learner
        criterion = SplitCriterion(
            l2=learner.l2,
            min_child_weight=learner.min_child_weight,
            min_gain=trees.EPSILON,
        )
        return trees.split_leaves(tree, nodes, found, learner.cuts, criterion)


def _estimate_residual_histogram(
    stage: Stage, nodes: np.ndarray, histograms: np.ndarray, cuts: CutPoints
) -> np.ndarray:
    """Estimate the root histogram after a stage, to first order, from the histograms of its last ``nodes``."""
    tree, values = stage
    deltas = np.repeat(values[nodes, None], histograms.shape[1], axis=1)
    for node_deltas, node in zip(deltas, tree[nodes]):
        split_deltas = node_deltas[
            cuts.starts[node["input"]] : cuts.starts[node["input"] + 1]
        ]
        split_deltas[:] = values[
            node["left"] + (np.arange(len(split_deltas)) > node["cut"])
        ]
        split_deltas[0] = values[node["left"] + node["missing_right"]]
    return (histograms - histograms.imag * deltas).sum(axis=0, keepdims=True)


def _make_stage(learner: BoostingLearner, tree: np.ndarray) -> Stage:
    return tree, learner.rate * _leaf_values(learner, tree["sums"])


def _boost(blocks: RowBlocks, cuts: CutPoints, fits: Sequence[_Fit]) -> None:
    """Train fits over shared passes. The binned rows are cached once, alongside the state of each active fit."""
    rebalanced = (
        blocks.map(partial(_compact_block, cuts)).in_even_tasks().enlarged(BLOCK_ROWS)
    )
    transposed = rebalanced.map(
        lambda block: block._replace(x=np.ascontiguousarray(block.x.T))
    )
    with transposed.persist(checkpoint=True, compact=True) as binned:
        _fit_base_margins(binned, [fit for fit in fits if fit.start is None])
        states = binned.map(
            partial(_init_row_states, [(fit.task, fit.start) for fit in fits])
        )
        num_applied, num_passes = dict.fromkeys(range(len(fits)), 0), 0
        try:
            while running := {i: fit for i, fit in enumerate(fits) if fit.running}:
                previous_states = states
                if num_passes % PASSES_PER_UPDATE == 0:
                    update = partial(
                        _update_row_states,
                        {i: fit.stages[num_applied[i] :] for i, fit in running.items()},
                    )
                    num_applied = {i: len(fit.stages) for i, fit in running.items()}
                    should_checkpoint = (
                        num_passes // PASSES_PER_UPDATE + 1
                    ) % UPDATES_PER_CHECKPOINT == 0
                    states = (
                        binned.with_state(states)
                        .map(update)
                        .persist(checkpoint=should_checkpoint, compact=True)
                    )
                    rows = binned.with_state(states)
                for fit in running.values():
                    fit.plant()
                requests = [
                    (i, fit.task, fit.stages[num_applied[i] :], fit.growing)
                    for i, fit in running.items()
                ]
                for fit, stats in zip(
                    running.values(),
                    rows.total(partial(_compute_block_stats, cuts, requests)),
                ):
                    fit.update(*stats)
                num_passes += 1
                if previous_states is not states:
                    previous_states.unpersist()
        finally:
            states.unpersist()


def _compact_block(cuts: CutPoints, block: Block) -> Block:
    """Encode each feature, and the label if binary, as one byte, since every pass reads the entire block."""
    is_bad = (block.y == 1).view(np.uint8)
    return block._replace(
        x=cuts.cells(block.x).T,
        y=is_bad if np.array_equal(is_bad, block.y) else block.y,
    )


def _fit_base_margins(blocks: RowBlocks, fits: Sequence[_Fit]) -> None:
    """Set each fit's base margin to the best constant prediction for its training rows."""
    tasks = [fit.task for fit in fits]

    def sum_labels(block: Block) -> list[complex]:
        labels = [
            block.y[learner.roles(block, held_out) == TRAINING]
            for learner, held_out in tasks
        ]
        return [
            task.learner.class_weights(y) @ (y + 1j) for task, y in zip(tasks, labels)
        ]

    for fit, sums in zip(fits, blocks.total(sum_labels) if fits else ()):
        if fit.task.learner.objective == LOG_LOSS:
            fit.start = math.log(max(sums.real, 1) / max(sums.imag - sums.real, 1))
        else:
            fit.start = (
                sums.real / max(sums.imag, 1)
                if fit.task.learner.objective == SQUARED_ERROR
                else 0.0
            )


def _init_row_states(
    starts: Sequence[tuple[_Task, float]], block: Block
) -> dict[int, _RowState]:
    return {
        i: _RowState(
            np.full(len(block.y), base_margin, dtype=np.float32),
            task.learner.roles(block, task.held_out),
        )
        for i, (task, base_margin) in enumerate(starts)
    }


def _update_row_states(
    recent: dict[int, list[Stage]], block: Block
) -> dict[int, _RowState]:
    """Return the row states of the active fits with their ``recent`` trees applied."""
    return {
        i: _advance_state(block.state[i], stages, block.x)
        for i, stages in recent.items()
    }


def _compute_block_stats(
    cuts: CutPoints, orders: Sequence[tuple], block: Block
) -> list[tuple]:
    """Compute each fit's metric and histograms, sharing feature bundles and identical row samples across fits."""
    bins = BlockCells(cuts, block.x)
    sample_rows = cache(block.drawn)
    return [
        task.tally(block, bins, sample_rows, block.state[i], recent, partial_trees)
        for i, task, recent, partial_trees in orders
    ]


def _advance_state(
    state: _RowState, stages: Sequence[Stage], bins: np.ndarray
) -> _RowState:
    return state._replace(margin=_add_stages(state.margin.copy(), stages, bins))


def _add_stages(
    margin: np.ndarray, stages: Sequence[Stage], bins: np.ndarray
) -> np.ndarray:
    for tree, values in stages:
        margin += at(values, trees.descend(tree, bins))
    return margin


def _gradient_and_hessian(
    objective: str, margin: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-row negative gradient and Hessian (AdaBoost: weighted label and weight). May overwrite ``margin``."""
    if objective == SQUARED_ERROR:
        return y - margin, np.ones(len(y))
    if objective == EXPONENTIAL:
        weight = np.exp((0.5 - y) * margin)
        return weight * y, weight
    p = sigmoid(margin, out=margin)
    weight = 1 - p
    weight *= p
    return np.subtract(y, p, out=p), weight


def _leaf_values(learner: BoostingLearner, sums: np.ndarray) -> np.ndarray:
    if learner.objective == EXPONENTIAL:
        return np.log(
            (sums.real + VOTE_SMOOTHING) / (sums.imag - sums.real + VOTE_SMOOTHING)
        )
    return sums.real / np.maximum(sums.imag + learner.l2, trees.EPSILON)


def _measure(metric_name: str, margin: np.ndarray, y: np.ndarray) -> float:
    if metric_name == ERROR_RATE:
        return float(((margin > 0) != y).sum())
    return float(
        (
            (margin - y) ** 2
            if metric_name == SQUARED_ERROR
            else np.logaddexp(0, margin) - y * margin
        ).sum()
    )
