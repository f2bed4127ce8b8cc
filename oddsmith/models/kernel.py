"""Support vector machines with a Gaussian (RBF) kernel.

The exact kernel matrix has an entry for every pair of rows. The Nystroem method (Williams and Seeger,
2001) approximates it from each row's similarity to a few landmark rows, reducing the fit to a linear problem.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from oddsmith.models.linear import LinearModel, fit_linear_svm, fit_logistic, sigmoid
from oddsmith.models.search import Hyperparameters, Trial, sample_rows
from oddsmith.operators.blocks import Block, RowBlocks

NUM_LANDMARKS = 128
MIN_EIGENVALUE = 1e-9
# Up to this condition number, whitening a pass's aggregates is as accurate as whitening every row.
MAX_CONDITION_NUMBER = 1e5
CALIBRATION_C = 100.0
# Rows per chunk, sized so that kernel values stay in the CPU cache while they are computed.
CHUNK_ROWS = 512


def rbf_kernel(x: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Compute exp(-gamma * squared distance) between each row and each landmark."""
    # The kernel matrix is much larger than the input, so build it with one matrix product and update it in place.
    augmented_x = np.column_stack([x, (x * x).sum(axis=1), np.ones(len(x))])
    augmented_landmarks = np.column_stack(
        [-2 * landmarks, np.ones(len(landmarks)), (landmarks * landmarks).sum(axis=1)]
    )
    factors = -gamma * augmented_landmarks.T.copy()
    kernel = np.empty((len(x), len(landmarks)))
    for chunk in (
        slice(start, start + CHUNK_ROWS) for start in range(0, len(x), CHUNK_ROWS)
    ):
        exponents = np.matmul(augmented_x[chunk], factors, out=kernel[chunk])
        np.exp(np.maximum(exponents, -50, out=exponents), out=exponents)
    return kernel


@dataclass(frozen=True)
class KernelModel:
    """A linear model on kernel features; ``slope`` and ``shift`` convert its margin to log odds."""

    landmarks: np.ndarray
    gamma: float
    linear: LinearModel
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.linear.margin(rbf_kernel(x, self.landmarks, self.gamma))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.margin(x) + self.shift)


def fit_kernel_svm(
    blocks: RowBlocks, trials: Sequence[Trial], landmarks: int = NUM_LANDMARKS
) -> list[KernelModel]:
    """Fit one uncalibrated model per trial, with hyperparameters ``c``, ``gamma`` and, optionally, ``bad_weight``.

    Landmarks are randomly sampled rows. If all trials hold out the same fold, it is excluded from the sample.
    """
    held_out = {trial.held_out for trial in trials}
    landmark_rows = sample_rows(
        blocks, landmarks, held_out.pop() if len(held_out) == 1 else None
    )
    models = {}
    for gamma in {trial.settings["gamma"] for trial in trials}:
        trial_indices = [
            i for i, trial in enumerate(trials) if trial.settings["gamma"] == gamma
        ]
        models.update(
            zip(
                trial_indices,
                _fit_one_kernel(
                    blocks, [trials[i] for i in trial_indices], landmark_rows, gamma
                ),
            )
        )
    return [models[i] for i in range(len(trials))]


def calibrate(
    blocks: RowBlocks, model: KernelModel, held_out: int | None = None
) -> KernelModel:
    """Calibrate probabilities with Platt scaling (Platt, 1999). The curve is non-decreasing in the margin."""
    with blocks.map(
        lambda block: block._replace(x=model.margin(block.x)[:, None]), width=1
    ) as margins:
        (calibrator,) = fit_logistic(margins, [Trial({"c": CALIBRATION_C}, held_out)])
    return _with_calibration(model, calibrator)


def fit_calibrated_svms(
    blocks: RowBlocks,
    settings: Hyperparameters,
    held_out: Sequence[int],
    landmarks: int = NUM_LANDMARKS,
) -> list[KernelModel]:
    """Fit one calibrated model per fold in ``held_out``, excluding that fold from its training rows and landmarks.

    The models have most landmarks in common, so they share passes over the data and kernel evaluations.
    """
    gamma = settings["gamma"]
    trials = [Trial(settings, fold) for fold in held_out]
    fold_landmarks = [sample_rows(blocks, landmarks, fold) for fold in held_out]
    whitenings, well_conditioned = zip(
        *(_compute_whitening(points, gamma) for points in fold_landmarks)
    )
    if not all(well_conditioned):
        uncalibrated = (
            _fit_one_kernel(blocks, [trial], points, gamma)[0]
            for trial, points in zip(trials, fold_landmarks)
        )
        return [
            calibrate(blocks, model, fold)
            for model, fold in zip(uncalibrated, held_out)
        ]
    unique_landmarks, landmark_indices = np.unique(
        np.vstack(fold_landmarks), axis=0, return_inverse=True
    )
    landmark_indices = np.split(
        landmark_indices.ravel(),
        np.cumsum([len(points) for points in fold_landmarks])[:-1],
    )
    bases = [
        np.eye(len(unique_landmarks))[:, indices] @ whitening
        for indices, whitening in zip(landmark_indices, whitenings)
    ]
    kernel_blocks = blocks.map(
        lambda block: block._replace(x=rbf_kernel(block.x, unique_landmarks, gamma)),
        len(unique_landmarks),
    )
    svms = fit_linear_svm(kernel_blocks, trials, bases)

    weights = np.column_stack([basis @ svm.weights for basis, svm in zip(bases, svms)])
    intercepts = np.array([svm.intercept for svm in svms])
    column_selectors = np.hsplit(np.eye(len(svms)), len(svms))
    with kernel_blocks.map(
        lambda block: block._replace(x=block.x @ weights + intercepts), len(svms)
    ) as margins:
        calibrators = fit_logistic(
            margins,
            [Trial({"c": CALIBRATION_C}, fold) for fold in held_out],
            column_selectors,
        )
    return [
        _with_calibration(
            KernelModel(
                points, gamma, LinearModel(whitening @ svm.weights, svm.intercept)
            ),
            calibrator,
        )
        for points, whitening, svm, calibrator in zip(
            fold_landmarks, whitenings, svms, calibrators
        )
    ]


def _with_calibration(model: KernelModel, calibrator: LinearModel) -> KernelModel:
    return replace(
        model, slope=max(float(calibrator.weights[0]), 0.0), shift=calibrator.intercept
    )


def _compute_whitening(landmarks: np.ndarray, gamma: float) -> tuple[np.ndarray, bool]:
    """Return the whitening matrix for kernel features and whether it is well-conditioned enough to apply to aggregates."""
    eigenvalues, eigenvectors = np.linalg.eigh(rbf_kernel(landmarks, landmarks, gamma))
    usable = eigenvalues > MIN_EIGENVALUE
    return (
        eigenvectors[:, usable] / np.sqrt(eigenvalues[usable]),
        eigenvalues[-1] <= MAX_CONDITION_NUMBER * eigenvalues[usable][0],
    )


def _fit_one_kernel(
    blocks: RowBlocks, trials: Sequence[Trial], landmarks: np.ndarray, gamma: float
) -> list[KernelModel]:
    (whitening, whiten_sums), folds = _compute_whitening(landmarks, gamma), {
        trial.held_out for trial in trials
    }

    def to_kernel_features(block: Block) -> Block:
        if len(folds) == 1 and None not in folds:
            block = Block(*(column[block.fold != min(folds)] for column in block[:4]))
        kernel = rbf_kernel(block.x, landmarks, gamma)
        return block._replace(x=kernel if whiten_sums else kernel @ whitening)

    kernel_blocks = blocks.map(
        to_kernel_features, len(landmarks) if whiten_sums else whitening.shape[1]
    )
    return [
        KernelModel(
            landmarks, gamma, LinearModel(whitening @ svm.weights, svm.intercept)
        )
        for svm in fit_linear_svm(
            kernel_blocks, trials, whitening if whiten_sums else None
        )
    ]
