"""Vectorized Smith-Waterman local alignment of word sequences against a batch of passages."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell packs the alignment's start position into this many low bits, and its score into the high bits.
_START_BITS = 32


def align(
    query: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, start and end of the best local alignment of ``query`` in each row of ``passages``.

    ``query`` can also be a matrix with one row per passage. The DP table is filled one query word at a
    time, across all passages. Consecutive gaps along a passage are computed as a cumulative maximum,
    which avoids looping over its words.
    """
    num_passages, width = passages.shape
    positions = np.arange(width + 1)
    match, mismatch, gap = (
        np.int64(score << _START_BITS) for score in (MATCH, MISMATCH, GAP)
    )
    gap_penalties = gap * positions
    cells = np.tile(positions, (num_passages, 1))
    best = cells.copy()
    for word in np.atleast_2d(query).T[:, :, None]:
        diagonal = cells[:, :-1] + np.where(passages == word, match, mismatch)
        cells = np.maximum(cells + gap, positions)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, cells, out=best)
    ends = best.argmax(axis=1)
    scores, starts = np.divmod(best[np.arange(num_passages), ends], 1 << _START_BITS)
    return scores, starts, ends
