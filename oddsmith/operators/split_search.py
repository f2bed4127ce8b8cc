"""Top-down split search that groups a feature's ordered cells (pre-bins) into a few bins.

The search uses aggregated counts only. Each :class:`CellBoundary` holds cumulative good and bad
counts, so a bin's counts are the difference between its two boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

CHI_SQUARE = "chi_square"
INFORMATION_VALUE = "iv"
ENTROPY = "entropy_gain"
METHODS = (CHI_SQUARE, INFORMATION_VALUE, ENTROPY)

GAIN_DECIMALS = 4
FIRST_GAIN_RATE = 0.5
TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class BinningRule:
    """Binning parameters: cells hold more than ``min_rows`` rows, and ``method`` is the split criterion.

    The search stops at ``max_bins`` or, once ``min_bins`` is reached, after a split whose relative
    score improvement is at most ``min_gain``.
    """

    method: str = CHI_SQUARE
    min_bins: int = 3
    max_bins: int = 8
    min_gain: float = 0.1
    min_rows: int = 20

    def __post_init__(self):
        if self.method not in METHODS:
            raise ValueError(
                f"the binning method must be one of {METHODS}, not {self.method!r}"
            )


NUMERIC_RULE = BinningRule(min_bins=5, max_bins=10)
CATEGORICAL_RULE = BinningRule(min_bins=3, max_bins=8)


class CellBoundary(NamedTuple):
    """The upper boundary of a cell, with cumulative counts of cells, good rows and bad rows."""

    cells: int
    good: int
    bad: int


class BinSpan(NamedTuple):
    """A bin covering the cells from ``start`` (exclusive) to ``end`` (inclusive)."""

    start: CellBoundary
    end: CellBoundary

    @property
    def good(self) -> int:
        return self.end.good - self.start.good

    @property
    def bad(self) -> int:
        return self.end.bad - self.start.bad


class SplitStep(NamedTuple):
    """An applied split: the bin number, the cut point, the rounded new score and its relative improvement."""

    split_bin: int
    cut: CellBoundary
    gain: float | None
    gain_rate: float | None


def partition_score(method: str, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Score how well a set of bins separates the classes. Axis 0 indexes the bins.

    A single-class bin makes the information value infinite and the entropy gain NaN. If the data has
    only one class, every score is NaN.
    """
    good = np.asarray(good, dtype=float)
    bad = np.asarray(bad, dtype=float)
    total_good = good.sum(axis=0)
    total_bad = bad.sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        good_share = good / total_good
        bad_share = bad / total_bad
        if method == CHI_SQUARE:
            return (
                total_good
                * total_bad
                * ((bad_share - good_share) ** 2 / (good + bad)).sum(axis=0)
            )
        if method == INFORMATION_VALUE:
            return ((bad_share - good_share) * np.log(bad_share / good_share)).sum(
                axis=0
            )
        return 1 - _entropy(good, bad).sum(axis=0) / _entropy(total_good, total_bad)


def _entropy(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    return -good * np.log(good / (good + bad)) - bad * np.log(bad / (good + bad))


def argmax_with_tolerance(scores: np.ndarray) -> int:
    """Return the index of the first maximum, treating scores within floating-point tolerance as ties."""
    return int(
        np.isclose(
            scores, scores.max(), rtol=TIE_TOLERANCE, atol=TIE_TOLERANCE / 100
        ).argmax()
    )


def best_cut(method: str, span: BinSpan, boundaries: np.ndarray) -> CellBoundary | None:
    """Return a bin's best cut point among the ascending ``boundaries``, scored on that bin's counts only."""
    candidates = boundaries[
        (boundaries[:, 0] > span.start.cells) & (boundaries[:, 0] < span.end.cells)
    ]
    if len(candidates) == 0:
        return None
    good = candidates[:, 1] - span.start.good
    bad = candidates[:, 2] - span.start.bad
    scores = partition_score(method, [good, span.good - good], [bad, span.bad - bad])
    return CellBoundary(
        *map(int, candidates[argmax_with_tolerance(np.where(scores > 0, scores, 0))])
    )


class SplitSearch:
    """Split search state for one feature. ``spans`` lists its bins in creation order."""

    def __init__(self, rule: BinningRule, end: CellBoundary):
        self.rule = rule
        self.spans = [BinSpan(CellBoundary(0, 0, 0), end)]
        self.steps: list[SplitStep] = []
        self.proposals: dict[BinSpan, CellBoundary] = {}
        self._max_bins = min(rule.max_bins, end.cells - 1)

    @property
    def done(self) -> bool:
        if len(self.spans) >= self._max_bins:
            return True
        if len(self.spans) < self.rule.min_bins or not self.steps:
            return False
        gain = self.steps[-1].gain
        previous_gain = self.steps[-2].gain if len(self.steps) > 1 else 0.0
        if gain is None or previous_gain is None or math.isinf(previous_gain):
            return True
        # Compare as fractions so that an improvement of exactly min_gain stops the search.
        threshold = Fraction(str(previous_gain)) * (
            1 + Fraction(str(self.rule.min_gain))
        )
        return not math.isinf(gain) and Fraction(str(gain)) <= threshold

    def unproposed(self) -> list[BinSpan]:
        """Return the splittable bins whose best cut point has not been computed yet."""
        return [
            s
            for s in self.spans
            if s.end.cells - s.start.cells > 1 and s not in self.proposals
        ]

    def split(self) -> None:
        """Apply the proposed cut with the best overall score. The right child replaces its parent in ``spans``."""
        candidates = []
        for i, span in enumerate(self.spans):
            if cut := self.proposals.get(span):
                candidates.append(
                    [
                        *self.spans[:i],
                        BinSpan(cut, span.end),
                        *self.spans[i + 1 :],
                        BinSpan(span.start, cut),
                    ]
                )
        scores = np.array(
            [
                partition_score(
                    self.rule.method, [s.good for s in c], [s.bad for s in c]
                )
                for c in candidates
            ]
        )
        best_index = argmax_with_tolerance(np.where(np.isnan(scores), -np.inf, scores))
        split_bin = next(
            number
            for number, span in enumerate(self.spans, 1)
            if span not in candidates[best_index]
        )
        self.spans = candidates[best_index]
        gain = (
            None
            if np.isnan(scores[best_index])
            else round(float(scores[best_index]), GAIN_DECIMALS) + 0.0
        )
        self.steps.append(
            SplitStep(split_bin, self.spans[-1].end, gain, self._gain_rate(gain))
        )

    def _gain_rate(self, gain: float | None) -> float | None:
        if not self.steps:
            return FIRST_GAIN_RATE
        previous_gain = self.steps[-1].gain
        return (
            None
            if gain is None or not previous_gain or math.isinf(previous_gain)
            else gain / previous_gain - 1
        )


def run_searches(
    searches: Mapping[str, SplitSearch],
    find_best_cuts: Callable[[list[tuple[str, BinSpan]]], Sequence[CellBoundary]],
) -> None:
    """Run all searches in lockstep, calling ``find_best_cuts`` once per iteration for the new bins of all features."""
    while active := {
        feature: search for feature, search in searches.items() if not search.done
    }:
        pending = [
            (feature, span)
            for feature, search in active.items()
            for span in search.unproposed()
        ]
        for (feature, span), cut in zip(pending, find_best_cuts(pending), strict=True):
            active[feature].proposals[span] = cut
        for search in active.values():
            search.split()


def find_group_boundaries(
    cumulative_counts: Sequence[np.ndarray],
    initial_counts: Sequence[int],
    min_rows: int,
) -> list[int]:
    """Group ordered items greedily and return the index of the last item in each complete group.

    A group is complete once every array in ``cumulative_counts`` has increased by more than
    ``min_rows``. ``initial_counts`` count towards the first group.
    """
    next_boundary = np.max(
        [
            np.searchsorted(counts, counts + min_rows, "right")
            for counts in cumulative_counts
        ],
        axis=0,
    ).tolist()
    index = max(
        int(np.searchsorted(counts, min_rows - initial, "right"))
        for counts, initial in zip(cumulative_counts, initial_counts)
    )
    boundaries = []
    while index < len(next_boundary):
        boundaries.append(index)
        index = next_boundary[index]
    return boundaries
