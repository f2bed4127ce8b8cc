"""Logistic regression and linear support vector machines.

Both minimise ``c`` times the class-weighted sum of a loss plus half the squared weights; the intercept
isn't penalised and features aren't rescaled. Newton's method converges in about six passes, shared
by all trials, whereas MLlib's solver needs a few dozen passes per trial.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from oddsmith.functions import sql
from oddsmith.models.search import Trial, Tuned, parameter_grid, tune
from oddsmith.operators.blocks import Block, RowBlocks
from oddsmith.operators.frames import create_local_df
from oddsmith.operators.scorecard import INTERCEPT

# Inverse regularisation strengths and class weights searched when tuning a scorecard's logistic model.
LOGISTIC_C_GRID = (0.01, 0.1, 0.2, 0.5, 1.0, 1.5, 2.0)
BAD_WEIGHTS = (1, 2, 3)

# Maximum total number of Hessian entries across the trials that share a pass.
HESSIAN_CELLS = 2_000_000
# Two trials are close if the mean squared difference of their margins is at most this value.
NEAR_CONVERGENCE_THRESHOLD = 1e-3
MAX_PASSES = 60
# Stop after a step whose predicted improvement is less than this fraction of the objective.
TOLERANCE = 1e-11
# With at least this many features per trial, copying the training rows costs more than zero-weighting held-out rows.
WIDE_INPUT_THRESHOLD = 16

Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
Basis = np.ndarray | list[np.ndarray] | None


def sigmoid(margin: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    odds = np.exp(np.negative(np.clip(margin, -700, 700, out=out), out=out), out=out)
    return np.divide(1, np.add(odds, 1, out=out), out=out)


def log_loss(
    margin: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-row log loss and its first and second derivatives with respect to the margin."""
    p = sigmoid(margin)
    # Equivalent to logaddexp(0, margin), which NumPy computes one value at a time.
    softplus = np.log1p(np.exp(-np.abs(margin))) + np.maximum(margin, 0)
    return softplus - y * margin, p - y, p * (1 - p)


def squared_hinge(
    margin: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-row squared hinge loss and its first and second derivatives (Keerthi and DeCoste, 2005)."""
    signed_y = 2 * y - 1
    slack = np.maximum(1 - signed_y * margin, 0)
    return slack**2, -2 * signed_y * slack, 2.0 * (slack > 0)


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier; a positive margin predicts the bad class."""

    weights: np.ndarray
    intercept: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights + self.intercept

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))

    def terms(self, names: Sequence[str]) -> dict[str, float]:
        """Return the weights keyed by feature name, plus the intercept."""
        return dict(zip(names, self.weights.tolist(), strict=True)) | {
            INTERCEPT: self.intercept
        }

    def to_table(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        return create_local_df(
            spark, self.terms(names).items(), "term string, coef double"
        )

    def margin_sql(self, feature_cols: Sequence[str]) -> str:
        """Return the margin as a SQL expression, which is null if any feature is null."""
        terms = [
            f"{sql.literal(w)} * {sql.quote(name)}"
            for name, w in zip(feature_cols, self.weights, strict=True)
        ]
        return sql.total([*terms, sql.literal(self.intercept)])

    def probability_sql(self, feature_cols: Sequence[str]) -> str:
        return f"1 / (1 + exp(-({self.margin_sql(feature_cols)})))"


class _Iterate(NamedTuple):
    """A trial's current iterate; ``values`` holds its weights followed by its intercept."""

    held_out: int | None
    bad_weight: float
    values: np.ndarray


class _EvaluationRequest(NamedTuple):
    """A point to evaluate in the original feature space. ``curvature`` requests the Hessian; if ``since`` holds
    previous coefficients, only the change in the Hessian relative to them is computed.
    """

    point: _Iterate
    curvature: bool
    since: np.ndarray | None


class _NewtonSolver:
    """Newton solver for one trial. ``transform`` maps its coefficients to the original feature space."""

    def __init__(self, trial: Trial, transform: np.ndarray):
        self.c = trial.settings["c"]
        self.lift = transform
        num_features = transform.shape[1] - 1
        self.point = _Iterate(
            trial.held_out,
            trial.settings.get("bad_weight", 1),
            np.zeros(num_features + 1),
        )
        self.step = np.zeros(num_features + 1)
        self.curvature = np.zeros((num_features + 1, num_features + 1))
        self.objective = np.inf
        self.passes = 0
        self.done = False

    def is_close_to(self, other: Self) -> bool:
        """Check whether both solvers have the same row weights and nearly equal margins, so they can share a Hessian."""
        if self.lift is not other.lift or self.point[:2] != other.point[:2]:
            return False
        delta = self.point.values - other.point.values
        return (
            delta @ self.curvature @ delta
            <= NEAR_CONVERGENCE_THRESHOLD * self.curvature[-1, -1]
        )

    def update(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step using the aggregates at ``point``, or backtrack by half if the last step overshot."""
        self.passes += 1
        if self.passes > MAX_PASSES or not np.isfinite(loss):
            raise ArithmeticError(
                "the fit doesn't converge; are there missing or infinite inputs?"
            )
        coefs = self.point.values
        penalty_mask = np.append(np.ones(len(coefs) - 1), 0)
        objective = self.c * loss + (penalty_mask * coefs) @ coefs / 2
        if objective > self.objective * (1 + TOLERANCE):
            self.step = self.step / 2
            self.point = self.point._replace(values=coefs + self.step)
            return
        gradient = self.c * gradient + penalty_mask * coefs
        self.step = np.linalg.solve(
            self.c * hessian + np.diag(penalty_mask + 1e-12), gradient
        )
        self.point = self.point._replace(values=coefs - self.step)
        self.objective, self.curvature = objective, hessian
        self.done = gradient @ self.step <= TOLERANCE * max(objective, 1)


def fit_linear(
    blocks: RowBlocks, trials: Sequence[Trial], loss: Loss, basis: Basis = None
) -> list[LinearModel]:
    """Fit one model per trial, with hyperparameters ``c`` and, optionally, ``bad_weight``.

    On large datasets ``c`` barely affects the weights, so nearby trials share the expensive Hessian.
    Each trial still computes its own gradient and converges to its own optimum. The squared hinge
    Hessian changes only for rows that cross the hinge, so later passes aggregate only those rows.

    Given a ``basis``, or a list with one per trial, the features are ``x @ basis``. The projection is
    applied to each pass's aggregates, never to individual rows.
    """
    per_trial_basis = isinstance(basis, list)
    transforms = (
        [_basis_transform(matrix, blocks.width) for matrix in basis]
        if per_trial_basis
        else [_basis_transform(basis, blocks.width)] * len(trials)
    )
    solvers, hessian_cache = [
        _NewtonSolver(trial, transform)
        for trial, transform in zip(trials, transforms, strict=True)
    ], {}
    trials_per_pass = max(HESSIAN_CELLS // (blocks.width + 1) ** 2, 1)
    while active := [solver for solver in solvers if not solver.done][:trials_per_pass]:
        hessian_sources = {}
        for solver in active:
            hessian_sources[solver] = next(
                (
                    other
                    for other in dict.fromkeys(hessian_sources.values())
                    if solver.is_close_to(other)
                ),
                solver,
            )
        points = {
            solver: solver.point._replace(values=solver.lift @ solver.point.values)
            for solver in active
        }
        previous = {solver: hessian_cache.get(solver, (None, 0)) for solver in active}
        requests = [
            _EvaluationRequest(
                points[solver], hessian_sources[solver] is solver, previous[solver][0]
            )
            for solver in active
        ]
        sums, hessian_cache = (
            dict(zip(active, blocks.total(partial(_loss_derivatives, requests, loss)))),
            {},
        )
        for solver, (total_loss, gradient, _) in sums.items():
            source = hessian_sources[solver]
            hessian = previous[source][1] + sums[source][2]
            if loss is squared_hinge:
                hessian_cache[solver] = points[source].values, hessian
            solver.update(
                total_loss,
                gradient @ solver.lift,
                hessian if basis is None else solver.lift.T @ hessian @ solver.lift,
            )
    return [
        LinearModel(solver.point.values[:-1], float(solver.point.values[-1]))
        for solver in solvers
    ]


def _basis_transform(basis: np.ndarray | None, num_features: int) -> np.ndarray:
    transform = np.eye(num_features + 1) if basis is None else np.pad(basis, (0, 1))
    transform[-1, -1] = 1
    return transform


def _loss_derivatives(
    wanted: Sequence[_EvaluationRequest], loss: Loss, block: Block
) -> list[tuple]:
    """Compute the total loss and gradient at each point, plus the Hessian or its change where requested."""
    sums = {}
    folds = {request.point.held_out for request in wanted}
    use_zero_weights = block.x.shape[1] * len(folds) >= WIDE_INPUT_THRESHOLD * len(
        wanted
    )
    for fold in [None] if use_zero_weights else folds:
        train_mask = block.fold != fold
        x, y = (
            (block.x, block.y)
            if train_mask.all()
            else (block.x[train_mask], block.y[train_mask])
        )
        request_indices = [
            i
            for i, request in enumerate(wanted)
            if use_zero_weights or request.point.held_out == fold
        ]
        previous = {
            i: wanted[i].since
            for i in request_indices
            if wanted[i].curvature and wanted[i].since is not None
        }
        coefs = np.array(
            [*(wanted[i].point.values for i in request_indices), *previous.values()]
        )
        margins = coefs[:, :-1] @ x.T + coefs[:, -1:]
        previous = dict(zip(previous, margins[len(request_indices) :]))
        row_grads = np.empty((len(request_indices), len(y)))
        results = []
        # Process one trial at a time to keep the intermediate arrays in the CPU cache.
        for i, margin, weighted_grad in zip(request_indices, margins, row_grads):
            held_out, bad_weight, _ = wanted[i].point
            weights = (1 + (bad_weight - 1) * y) * (
                block.fold != held_out if use_zero_weights else 1
            )
            losses, grad, hess = loss(margin, y)
            np.multiply(weights, grad, out=weighted_grad)
            if i in previous:
                hess = hess - loss(previous[i], y)[2]
            results.append(
                (
                    weights @ losses,
                    (
                        _weighted_gram_matrix(x, weights * hess)
                        if wanted[i].curvature
                        else 0.0
                    ),
                )
            )
        for i, gradient, (total_loss, hessian) in zip(
            request_indices,
            np.column_stack([row_grads @ x, row_grads.sum(axis=1)]),
            results,
        ):
            sums[i] = total_loss, gradient, hessian
    return [sums[i] for i in range(len(wanted))]


def _weighted_gram_matrix(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the rows' outer products, with a 1 appended to each row for the intercept."""
    gram = np.zeros((x.shape[1] + 1,) * 2)
    for sign in (1, -1):
        if len(rows := np.flatnonzero(sign * weights > 0)):
            sqrt_weights = np.sqrt(sign * weights[rows])
            scaled = (
                x * sqrt_weights[:, None]
                if len(rows) == len(x)
                else np.multiply(subset := x[rows], sqrt_weights[:, None], out=subset)
            )
            gram[:-1, :-1] += sign * (scaled.T @ scaled)
            gram[-1] += sign * np.append(
                sqrt_weights @ scaled, sqrt_weights @ sqrt_weights
            )
    gram[:, -1] = gram[-1]
    return gram


def fit_logistic(
    blocks: RowBlocks, trials: Sequence[Trial], basis: Basis = None
) -> list[LinearModel]:
    """Fit one L2-regularised logistic regression per trial."""
    return fit_linear(blocks, trials, log_loss, basis)


def fit_linear_svm(
    blocks: RowBlocks, trials: Sequence[Trial], basis: Basis = None
) -> list[LinearModel]:
    """Fit one linear support vector machine per trial, using the squared hinge loss."""
    return fit_linear(blocks, trials, squared_hinge, basis)


def tune_logistic(blocks: RowBlocks, bad_weights: Sequence[int] = BAD_WEIGHTS) -> Tuned:
    """Tune the standard scorecard model, selecting the penalty and class weight by F1 on the bad class."""
    return tune(
        blocks,
        fit_logistic,
        [parameter_grid(c=LOGISTIC_C_GRID, bad_weight=bad_weights)],
    )
