"""Cross-validated hyperparameter search."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product
from typing import NamedTuple, Protocol, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators.blocks import Block, RowBlocks
from oddsmith.operators.frames import create_local_df

TUNING_FOLDS = 3
AUC_BUCKETS = 1_024
# In successive halving, each doubling of the tree count is expected to yield this fraction of the previous gain.
DECAY_FACTOR = 0.75

Hyperparameters = Mapping[str, int | float]


class Model(Protocol):
    def probability(self, x: np.ndarray) -> np.ndarray:
        """Return the probability of the bad class for each row of ``x``."""


class Trial(NamedTuple):
    """One model to fit: its hyperparameters and the fold excluded from training."""

    settings: Hyperparameters
    held_out: int | None = None


Learner = Callable[[RowBlocks, Sequence[Trial]], list[Model]]


def parameter_grid(**axes: Iterable) -> list[Hyperparameters]:
    """Return the Cartesian product of the given values; the last axis varies fastest."""
    return [dict(zip(axes, values)) for values in product(*axes.values())]


def coordinate_search_stages(
    axes: Mapping[str, Iterable], start: Hyperparameters, *steps: Sequence[str]
) -> list[list[Hyperparameters]]:
    """Build stages for :func:`tune`, each a grid search over the axes named in one of ``steps``.

    Axes not yet searched keep their ``start`` values. Held-out scores therefore determine which
    combinations are skipped, and any value of any axis can be selected.
    """
    first_grid, *later_grids = (
        parameter_grid(**{name: axes[name] for name in step}) for step in steps
    )
    return [
        [
            {name: overrides.get(name, start.get(name)) for name in axes}
            for overrides in first_grid
        ],
        *later_grids,
    ]


@dataclass(frozen=True)
class Tuned:
    """The best hyperparameters, their model refitted on all rows, and each candidate's mean held-out score."""

    settings: Hyperparameters
    model: Model
    scores: list[tuple[Hyperparameters, float]]
    metric: str

    def renamed(self, **aliases: str) -> Self:
        """Return a copy with the given hyperparameters renamed."""

        def rename(settings: Hyperparameters) -> Hyperparameters:
            return {aliases.get(name, name): value for name, value in settings.items()}

        return replace(
            self,
            settings=rename(self.settings),
            scores=[(rename(s), score) for s, score in self.scores],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        settings_ddl = ", ".join(
            f"{name} {'int' if isinstance(v, int) else 'double'}"
            for name, v in self.settings.items()
        )
        rows = [
            (*map(candidate.get, self.settings), score, candidate == self.settings)
            for candidate, score in self.scores
        ]
        return create_local_df(
            spark, rows, f"{settings_ddl}, mean_{self.metric} double, best boolean"
        )


class _CrossValidationScores:
    """The mean held-out score of each candidate, in evaluation order."""

    def __init__(self, blocks: RowBlocks, learner: Learner, metric: str, folds: int):
        self.blocks = blocks
        self.learner = learner
        self.metric = metric
        self.folds = range(1, folds + 1)
        self.entries: list[tuple[Hyperparameters, float]] = []

    def score(self, settings: Hyperparameters) -> float | None:
        return next(
            (score for candidate, score in self.entries if candidate == settings), None
        )

    def add(
        self,
        candidates: Iterable[Hyperparameters],
        refit_candidates: Iterable[Hyperparameters] = (),
    ) -> Self:
        """Cross-validate the candidates that have no score yet, sharing passes over the data.

        The same passes also fit ``refit_candidates`` on all rows, for learners that cache their fits.
        """
        if unscored := [
            settings for settings in candidates if self.score(settings) is None
        ]:
            trials = [
                Trial(settings, fold) for settings in unscored for fold in self.folds
            ]
            models = self.learner(self.blocks, [*trials, *map(Trial, refit_candidates)])
            scores = held_out_scores(
                self.blocks, trials, models[: len(trials)], self.metric
            )
            self.entries += zip(
                unscored, scores.reshape(len(unscored), -1).mean(axis=1).tolist()
            )
        return self

    def fit_with_all_rows(self, candidates: Iterable[Hyperparameters]) -> None:
        """Fit the per-fold and full-data models in the same passes, for learners that cache their fits."""
        self.learner(
            self.blocks,
            [
                Trial(settings, fold)
                for settings in candidates
                for fold in (*self.folds, None)
            ],
        )

    def leaders(self) -> list[Hyperparameters]:
        best_score = max(score for _, score in self.entries)
        return [settings for settings, score in self.entries if score == best_score]


def tune(
    blocks: RowBlocks,
    learner: Learner,
    stages: Sequence[Sequence[Hyperparameters]],
    metric: str = "f1",
    folds: int = TUNING_FOLDS,
    tie_break: str | None = None,
    refit_alongside: bool = False,
) -> Tuned:
    """Select hyperparameters by cross-validation on the blocks' folds, then refit on all rows.

    Each stage lists candidates, which inherit unspecified values from the best candidate so far; one stage
    with a full grid is an exhaustive search. ``metric`` is 'f1' (of the bad class), 'accuracy' or 'auc'.
    Ties are broken by the ``tie_break`` metric, if given, and then go to the earlier candidate. This matters
    when bad rows are rare, because every model that predicts none has an F1 of 0.

    Use ``refit_alongside`` if the learner caches its fits and the last stage needs only a few. That stage's
    candidates are then fitted on all rows during cross-validation, so the final refit needs no extra passes.
    """
    cv_scores, tie_break_scores = (
        _CrossValidationScores(blocks, learner, name, folds)
        for name in (metric, tie_break)
    )
    best: Hyperparameters = {}
    for stage in stages:
        candidates = [{**best, **overrides} for overrides in stage]
        if refit_alongside and stage is stages[-1]:
            cv_scores.fit_with_all_rows(candidates)
        tied = cv_scores.add(candidates).leaders()
        best = (
            max(tied, key=tie_break_scores.add(tied).score)
            if tie_break and len(tied) > 1
            else tied[0]
        )
    return Tuned(best, learner(blocks, [Trial(best)])[0], cv_scores.entries, metric)


def tune_by_halving(
    blocks: RowBlocks,
    learner: Learner,
    stages: Sequence[Sequence[Hyperparameters]],
    trees: int,
    halvings: int = 4,
    num_finalists: int = 2,
    metric: str = "f1",
    folds: int = TUNING_FOLDS,
) -> Tuned:
    """Like :func:`tune`, but use successive halving (Jamieson and Talwalkar, 2016) with a warm-starting learner.

    A stage's candidates are scored with a fraction of their ``trees``. The worse half is dropped, the rest
    double their tree count, and so on up to ``halvings`` times. Ranking extrapolates the score change from
    the last doubling, so a slowly converging candidate isn't dropped for a fast one that has plateaued.

    Each stage keeps one candidate, except the last, which keeps ``num_finalists``. These are trained to full
    size, and only their full-size scores determine the best. Each score is reported with its ``trees`` count.

    The last stage's top candidates also start training on all rows during cross-validation. The final refit
    therefore needs few extra passes, and no other candidate's refit has to be completed.
    """
    cv_scores, best, refit_tree_counts = (
        _CrossValidationScores(blocks, learner, metric, folds),
        {},
        Counter(),
    )
    sizes = [math.ceil(trees / 2**exponent) for exponent in range(halvings + 1, 0, -1)]

    def extrapolate_score(settings: Hyperparameters, rung: int) -> float:
        previous, current = (
            cv_scores.score({**settings, "trees": size})
            for size in sizes[rung : rung + 2]
        )
        return current + (current - previous) * sum(
            DECAY_FACTOR**doubling for doubling in range(1, halvings - rung + 1)
        )

    def schedule_refits(
        top_candidates: Sequence[Hyperparameters], extra_trees: int
    ) -> Iterator[Hyperparameters]:
        for settings in top_candidates:
            refit_tree_counts[key := frozenset(settings.items())] += extra_trees
            yield {**settings, "trees": min(refit_tree_counts[key], trees)}

    for stages_left, stage in zip(reversed(range(len(stages))), stages):
        top_k = 1 if stages_left else num_finalists
        fitted_size = 0
        candidates = [{**best, **overrides} for overrides in stage]
        for rung, size_pair in enumerate(pairwise(sizes)):
            if len(candidates) > top_k:
                rung_candidates = (
                    {**settings, "trees": size}
                    for settings in candidates
                    for size in dict.fromkeys(size_pair)
                )
                cv_scores.add(
                    rung_candidates,
                    schedule_refits(
                        candidates[:top_k] if rung and not stages_left else [],
                        size_pair[1] - fitted_size,
                    ),
                )
                fitted_size = size_pair[1]
                candidates.sort(key=lambda settings: -extrapolate_score(settings, rung))
                del candidates[max(math.ceil(len(candidates) / 2), top_k) :]
        best = candidates[0]
    finalists = [{**settings, "trees": trees} for settings in candidates]
    best = max(
        finalists,
        key=cv_scores.add(
            finalists, schedule_refits(candidates, trees - fitted_size)
        ).score,
    )
    return Tuned(best, learner(blocks, [Trial(best)])[0], cv_scores.entries, metric)


def held_out_scores(
    blocks: RowBlocks, trials: Sequence[Trial], models: Sequence[Model], metric: str
) -> np.ndarray:
    """Score each model on its trial's held-out fold, sharing passes over the data.

    AUC uses buckets at each model's own quantiles, so it also works for tightly clustered probabilities.
    """
    if metric == "auc":
        sample = sample_rows(blocks, AUC_BUCKETS)
        edges = np.array([np.sort(model.probability(sample)) for model in models])
    else:
        edges = np.full((len(models), 1), 0.5)
    num_buckets = edges.shape[1] + 1

    def count_by_bucket(block: Block) -> np.ndarray:
        counts = np.zeros((len(models), 2, num_buckets))
        for fold in np.unique(block.fold):
            x = block.x[block.fold == fold]
            y = block.y[block.fold == fold].astype(int)
            model_indices = [
                i for i, trial in enumerate(trials) if trial.held_out == fold
            ]
            for i, p_bad in zip(
                model_indices, _probabilities([models[i] for i in model_indices], x)
            ):
                bucket = (
                    np.searchsorted(edges[i], p_bad)
                    if num_buckets > 2
                    else ~(p_bad <= edges[i, 0])
                )
                counts[i] += np.bincount(
                    y * num_buckets + bucket, minlength=2 * num_buckets
                ).reshape(2, num_buckets)
        return counts

    return np.array(
        [_METRICS[metric](good, bad) for good, bad in blocks.total(count_by_bucket)]
    )


def _probabilities(models: Sequence[Model], x: np.ndarray) -> Iterable[np.ndarray]:
    """Predict probabilities for one learner's models, sharing computation if their class supports it."""
    if models and hasattr(models[0], "probabilities"):
        return models[0].probabilities(models, x)
    return (model.probability(x) for model in models)


def sample_rows(
    blocks: RowBlocks, count: int, held_out: int | None = None
) -> np.ndarray:
    """Return the features of the ``count`` rows with the smallest hashes, excluding the ``held_out`` fold."""

    def take_smallest(
        hashes: np.ndarray, x: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.argsort(hashes)[:count]
        return hashes[indices], x[indices]

    def sample_block(block: Block) -> tuple[np.ndarray, np.ndarray]:
        return take_smallest(
            block.lot[block.fold != held_out], block.x[block.fold != held_out]
        )

    return blocks.reduce(
        sample_block, lambda a, b: take_smallest(*map(np.concatenate, zip(a, b)))
    )[1]


def _f1(good: np.ndarray, bad: np.ndarray) -> float:
    return 2 * bad[1] / max(2 * bad[1] + good[1] + bad[0], 1)


def _accuracy(good: np.ndarray, bad: np.ndarray) -> float:
    return (good[0] + bad[1]) / max(good.sum() + bad.sum(), 1)


def _auc(good: np.ndarray, bad: np.ndarray) -> float:
    return (bad * (good.cumsum() - good / 2)).sum() / max(good.sum() * bad.sum(), 1)


_METRICS = {"f1": _f1, "accuracy": _accuracy, "auc": _auc}
