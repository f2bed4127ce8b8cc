"""Build histograms for many boosted models on one block of rows, in as few scans as their row counts justify.

Each scan builds a joint histogram over the bin combinations of several features. More rows amortise the
cost of more combinations, so the block's features are packed separately for each pack size a fit requests.
"""

import math
from collections.abc import Sequence
from functools import cache, lru_cache, partial
from typing import NamedTuple

import numpy as np

from oddsmith.models.trees import CutPoints

# Supported pack sizes, in bin combinations. The smallest fits any single feature.
PACK_CELLS = (256, 1_024, 4_096, 16_384)
# Minimum rows per bin combination to justify the cost of zeroing and reading it.
ROWS_PER_COMBINATION = 4

_ONES = np.ones(PACK_CELLS[-1])


class _PackHalf(NamedTuple):
    """A subset of a pack's features: their histogram ``columns`` and a matrix mapping bin combinations to them.

    Both treat the real and imaginary parts of a sum as separate entries.
    """

    columns: np.ndarray
    combinations: int
    spread: np.ndarray | None


class _FeaturePack(NamedTuple):
    """Features aggregated in one scan. Their joint histogram is a table whose two marginals belong to ``halves``."""

    inputs: list[int]
    combinations: int
    halves: list[_PackHalf]

    def read(self, joint: np.ndarray, sums: np.ndarray) -> None:
        """Marginalise the ``joint`` histogram and write the per-feature results into ``sums``."""
        marginals = [joint.view(float)]
        if len(self.halves) == 2:
            height, width = (half.combinations for half in self.halves)
            row_sums = (joint.reshape(-1, width) @ _ONES[:width]).reshape(-1, height)
            marginals = row_sums.view(float), _ONES[:height] @ marginals[0].reshape(
                -1, height, 2 * width
            )
        for (columns, _, projection), marginal in zip(self.halves, marginals):
            sums.view(float)[:, columns] = (
                marginal if projection is None else marginal @ projection
            )


class BlockCells:
    """A block's bin indices (``cells``), stored with one row per feature."""

    def __init__(self, cuts: CutPoints, cells: np.ndarray):
        # Bins outside the block's observed range, such as an unused missing-value bin, take no space in a pack.
        min_bins = cells.min(axis=1, initial=255)
        sizes = np.maximum(cells.max(axis=1, initial=0), min_bins) - min_bins + 1
        layout = tuple(sizes.tolist()), tuple((cuts.starts[:-1] + min_bins).tolist())
        self._cuts = cuts
        self.packed = cache(partial(_encode_packs, cells, min_bins, *layout))

    def sums(
        self,
        rows: np.ndarray | None,
        hist_idx: np.ndarray,
        num_hists: int,
        row_stats: Sequence[np.ndarray],
        features: list[int],
    ) -> np.ndarray:
        """Sum the gradient and weight statistics per bin of ``features``, over ``rows`` or all rows if it is None.

        Rows whose ``hist_idx`` equals ``num_hists`` are discarded. If they are few, this is cheaper than gathering the rest.
        """
        sums = np.zeros((num_hists, self._cuts.starts[-1]), dtype=complex)
        selected_features = set(features)
        eligible_sizes = (
            size
            for size in PACK_CELLS
            if ROWS_PER_COMBINATION * num_hists * size <= len(hist_idx)
        )
        pack_size = max(eligible_sizes, default=PACK_CELLS[0])
        num_slots = num_hists + (rows is None)
        hist_idx = hist_idx.astype(np.min_scalar_type(num_slots * pack_size))
        indices = np.empty(len(hist_idx), dtype=np.intp)
        packed_stats = np.empty(len(hist_idx), dtype=complex)
        packed_stats.real, packed_stats.imag = row_stats
        for pack, codes in self.packed(pack_size) if len(hist_idx) else ():
            if not selected_features.isdisjoint(pack.inputs):
                indices[:] = hist_idx * pack.combinations + at(codes, rows)
                joint = np.zeros((num_slots, pack.combinations), dtype=complex)
                np.add.at(joint.ravel(), indices, packed_stats)
                pack.read(joint[:num_hists], sums)
        for i in set(range(len(self._cuts.thresholds))) - selected_features:
            sums[:, self._cuts.starts[i] : self._cuts.starts[i + 1]] = 0
        return sums


def at(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    """Return the values at the indices ``rows``, or all values if ``rows`` is None."""
    return values if rows is None else values.take(rows, mode="wrap")


def _encode_packs(
    cells: np.ndarray,
    lowest: np.ndarray,
    sizes: tuple[int, ...],
    firsts: tuple[int, ...],
    most: int,
) -> list[tuple[_FeaturePack, np.ndarray]]:
    """Return packs of up to ``most`` bin combinations, each paired with every row's combination code."""
    packed = []
    for pack in _plan_packs(sizes, firsts, most):
        codes = np.zeros(cells.shape[1], dtype=np.uint16)
        for i in pack.inputs:
            codes *= np.uint16(sizes[i])
            codes += cells[i] - lowest[i]
        packed.append((pack, codes))
    return packed


@lru_cache(maxsize=64)
def _plan_packs(
    sizes: tuple[int, ...], firsts: tuple[int, ...], most: int
) -> list[_FeaturePack]:
    """Pack features greedily, each time choosing the largest pack that includes the remaining feature with most bins."""

    def build_half(features: list[int]) -> _PackHalf:
        shape = [sizes[i] for i in features]
        columns = np.concatenate(
            [2 * firsts[i] + np.arange(2 * sizes[i]) for i in features]
        )
        bins = (
            np.arange(math.prod(shape)) // math.prod(shape[axis + 1 :]) % size
            for axis, size in enumerate(shape)
        )
        projection = (
            np.hstack([np.eye(size)[bin_idx] for size, bin_idx in zip(shape, bins)])
            if len(shape) > 1
            else None
        )
        return _PackHalf(
            columns,
            math.prod(shape),
            projection if projection is None else np.kron(projection, np.eye(2)),
        )

    remaining, packs = sorted(range(len(sizes)), key=lambda i: -sizes[i]), []
    while remaining:
        candidates = {sizes[remaining[0]]: remaining[:1]}
        for i in remaining[1:]:
            extended = {
                size * sizes[i]: [*subset, i]
                for size, subset in candidates.items()
                if size * sizes[i] <= most
            }
            candidates = extended if sizes[i] == 1 else extended | candidates
        features = candidates[combinations := max(candidates)]
        split_idx = 1 + np.searchsorted(
            np.cumprod([sizes[i] for i in features]), math.sqrt(combinations) / 2
        )
        packs.append(
            _FeaturePack(
                features,
                combinations,
                [
                    build_half(subset)
                    for subset in (features[:split_idx], features[split_idx:])
                    if subset
                ],
            )
        )
        remaining = [i for i in remaining if i not in features]
    return packs
