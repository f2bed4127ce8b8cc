"""Word shingling and exact, vectorised Jaccard similarity between shingle sets."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from oddsmith.llm.arrays import (
    hash_columns,
    concat_ranges,
    run_starts,
    sliding_window_columns,
)
from oddsmith.llm.words import TextBlock


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``width``-word shingles.

    A text with fewer than ``width`` words, including an empty one, produces a single shingle.
    """
    words = TextBlock(pc.utf8_lower(texts)).words()
    window_hashes = hash_columns(sliding_window_columns(words.hashes, width))
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(words.hashes[start:end].tobytes())],
                    np.uint64,
                )
            )
        else:
            shingles = np.sort(window_hashes[start : end - width + 1])
            sets.append(shingles[run_starts(shingles)])
    return sets


def meets_jaccard_threshold(intersection_size, size_sum, threshold: float):
    """Return whether the Jaccard similarity of two sets is at least ``threshold``, allowing for rounding error."""
    return intersection_size >= threshold * (size_sum - intersection_size) - 1e-7


class ShingleIndex:
    """An index of shingle sets for Jaccard similarity queries.

    Frequent shingles, such as those in a cluster of near-duplicates, are counted by matrix multiplication.
    Rare shingles are counted through an inverted index.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sizes, shingles, set_ids = _flatten_sets(sets)
        order = np.argsort(shingles, kind="stable")
        self._holders = set_ids[order]
        self._firsts = run_starts(shingles[order])
        self._shingles, self._counts = shingles[order[self._firsts]], np.diff(
            self._firsts, append=len(order)
        )
        is_frequent = self._counts > max(4, len(sets) // 16)
        self._columns = np.where(is_frequent, is_frequent.cumsum() - 1, -1)
        self._marks = _indicator_matrix(
            self._holders,
            np.repeat(self._columns, self._counts),
            (len(sets), is_frequent.sum()),
        )

    def links(self, sets: Sequence[np.ndarray], threshold: float) -> np.ndarray:
        """Return a boolean matrix of ``sets`` (rows) by indexed sets (columns), true where similarity >= ``threshold``."""
        sizes, shingles, set_ids = _flatten_sets(sets)
        indices = np.minimum(
            np.searchsorted(self._shingles, shingles), len(self._shingles) - 1
        )
        found = self._shingles[indices] == shingles
        indices, set_ids = indices[found], set_ids[found]
        frequent_overlap = (
            _indicator_matrix(
                set_ids, self._columns[indices], (len(sets), self._marks.shape[1])
            )
            @ self._marks.T
        )
        is_rare = self._columns[indices] < 0
        counts = self._counts[indices[is_rare]]
        postings = self._holders[concat_ranges(self._firsts[indices[is_rare]], counts)]
        flat_indices = np.repeat(set_ids[is_rare], counts) * len(self._sizes) + postings
        overlap = frequent_overlap + np.bincount(
            flat_indices, minlength=frequent_overlap.size
        ).reshape(frequent_overlap.shape)
        return meets_jaccard_threshold(
            overlap, np.add.outer(sizes, self._sizes), threshold
        )


def _flatten_sets(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(shingles) for shingles in sets])
    return sizes, np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)


def _indicator_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    matrix[rows[columns >= 0], columns[columns >= 0]] = 1
    return matrix
