"""Distributed minimum covariance determinant (MCD) estimation for any number of populations of any size.

The estimate is the mean and covariance of the fixed-size subset of a population whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen 1999): select the
points nearest to the current estimate and refit. A floor on each variance keeps the matrix nonsingular
when most points have the same value in a coordinate (Boudt et al. 2020).

Each step is one aggregation over all points. Points are bucketed into shells by Mahalanobis distance,
with the narrowest shells at the previous subset's boundary, and only the per-shell sums are sent to a
population's task. Points in the new boundary shell are treated as ties and split the remaining weight.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.tables import ScratchDir, store
from oddsmith.operators.joins import join_lookup
from oddsmith.session import ship_package

# A fit has converged when a step reduces its log determinant by less than this.
TOLERANCE = 1e-3

_FIT_KEYS = ["population", "start"]
_ESTIMATE_SCHEMA = (
    "population bigint, start int, center array<double>, whitening array<double>, "
    "radius double, log_determinant double, moving boolean"
)


def fit_robust_covariance(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    min_points: int = 50,
) -> DataFrame:
    """Fit a ``center`` and ``whitening`` matrix for each ``population`` with at least ``min_points`` vectors ``x``.

    ``support`` is the fraction of points used in an estimate, and ``floors`` are standard
    deviations whose squares are added to the variances. ``points`` is scanned once per step.
    """
    ship_package(points.sparkSession)
    c_step = _make_concentration_step(np.array(floors), support)
    steps = []
    with ScratchDir(points.sparkSession) as scratch:
        fits, unconverged = (
            scratch.store(_initial_estimates(points, floors, min_points)),
            True,
        )
        while unconverged:
            shells = _aggregate_shell_moments(
                join_lookup(points, fits, ["population"]), len(floors)
            )
            step, unconverged = scratch.store_counting(
                shells.groupBy(_FIT_KEYS).applyInArrow(c_step, _ESTIMATE_SCHEMA),
                "moving",
            )
            steps.append(step)
            fits = step.filter("moving")
        best_fit = F.min_by(
            F.struct("center", "whitening"), F.struct("log_determinant", "start")
        ).alias("best")
        return store(
            reduce(DataFrame.union, steps)
            .groupBy("population")
            .agg(best_fit)
            .select("population", "best.*")
        )


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``x``, given the row's ``center`` and lower triangular ``whitening``."""
    coordinates = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (x[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in coordinates))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _initial_estimates(
    points: DataFrame, floors: Sequence[float], min_points: int
) -> DataFrame:
    """Build two initial estimates per population: median and IQR, and mean and standard deviation.

    Each coordinate is binned at one eighth of its floor, so only small histograms are merged.
    """
    bin_width = F.lit([floor / 8 for floor in floors])[F.col("axis")]
    coordinates = points.selectExpr("population", "posexplode(x) AS (axis, exact)")
    rounded = F.rint(F.col("exact") / bin_width) * bin_width
    histograms = coordinates.groupBy(
        "population", "axis", rounded.alias("value")
    ).count()
    summaries = histograms.groupBy("population", "axis").agg(
        F.expr("sum(count) AS points"),
        F.expr("percentile(value, array(0.25, 0.5, 0.75), count) AS quartiles"),
        F.expr("sum(count * value) / sum(count) AS mean"),
        F.expr("sum(count * value * value) / sum(count) AS square"),
    )
    axis_estimates = summaries.filter(F.col("points") >= min_points).selectExpr(
        "population",
        "axis",
        "stack(2, 0, quartiles[1], (quartiles[2] - quartiles[0]) / 1.349, 1, mean, sqrt(abs(square - mean * mean))) "
        "AS (start, center, spread)",
    )
    scale = 1 / F.hypot("spread", 8 * bin_width)
    whitening_row = F.array(
        *(
            F.when(F.col("axis") == axis, scale).otherwise(0.0)
            for axis in range(len(floors))
        )
    )
    by_axis = F.sort_array(
        F.collect_list(F.struct("axis", "center", whitening_row.alias("row")))
    ).alias("axes")
    fits = (
        axis_estimates.groupBy(_FIT_KEYS)
        .agg(by_axis)
        .selectExpr(*_FIT_KEYS, "axes.center", "flatten(axes.row) AS whitening")
    )
    return fits.selectExpr(
        "*", f"{len(floors)}D AS radius", "double('inf') AS log_determinant"
    )


def _aggregate_shell_moments(points_with_fits: DataFrame, dimensions: int) -> DataFrame:
    """Aggregate the mean distance and the upper triangle of the moments of (1, x - center) per fit and shell."""
    terms = ["1D", *(f"(x[{i}] - center[{i}])" for i in range(dimensions))]
    moments = ", ".join(
        f"sum({terms[i]} * {terms[j]})"
        for i, j in zip(*np.triu_indices(dimensions + 1))
    )
    shell = F.expr("floor(4 * asinh(64 * ln(distance / radius))) AS shell")
    return (
        points_with_fits.withColumn("distance", squared_mahalanobis(dimensions) + 1e-9)
        .groupBy(*_FIT_KEYS, "log_determinant", "center", shell)
        .agg(
            F.avg("distance").alias("distance"), F.expr(f"array({moments}) AS moments")
        )
    )


def _make_concentration_step(floors: np.ndarray, support: float):
    """Build the concentration step (C-step) function, which computes a fit's next estimate from its shells."""
    dimensions = len(floors)
    # Correct for the central subset of a normal distribution having less variance than the full distribution.
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    upper_indices = np.triu_indices(dimensions + 1)

    def c_step(shells: pa.Table) -> pa.Table:
        shells = shells.sort_by("shell")
        fit = shells.slice(0, 1).to_pylist()[0]
        sums = (
            shells["moments"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shells), -1)
        )
        counts = sums[:, 0]
        weights = np.clip(
            (math.ceil(support * counts.sum()) - counts.cumsum() + counts) / counts,
            0,
            1,
        )
        moments = np.zeros((dimensions + 1, dimensions + 1))
        moments[upper_indices] = moments.T[upper_indices] = (
            weights @ sums / (weights @ counts)
        )
        shift = moments[0, 1:]
        cholesky = np.linalg.cholesky(
            consistency_factor * (moments[1:, 1:] - np.outer(shift, shift))
            + np.diag(floors**2)
        )
        log_determinant = 2 * np.log(cholesky.diagonal()).sum()
        return pa.table(
            {
                **{key: shells[key][:1] for key in _FIT_KEYS},
                "center": [fit["center"] + shift],
                "whitening": [np.linalg.inv(cholesky).ravel()],
                "radius": shells["distance"].take(np.flatnonzero(weights)[-1:]),
                "log_determinant": [log_determinant],
                "moving": [log_determinant < fit["log_determinant"] - TOLERANCE],
            }
        )

    return c_step
