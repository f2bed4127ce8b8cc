"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_CACHE_CHUNK_SIZE = 2**13


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    mixed = np.add(values, _GOLDEN, order="C")
    for first in range(0, mixed.size, _CACHE_CHUNK_SIZE):
        part = mixed.reshape(-1)[first : first + _CACHE_CHUNK_SIZE]
        part ^= part >> 30
        part *= _FIRST
        part ^= part >> 27
        part *= _SECOND
        part ^= part >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per position of equally long, unsigned columns. Their order matters."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column)
    return hashes


def narrowed(counts: np.ndarray) -> np.ndarray:
    """Unsigned integers in the smallest type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def sliding_window_columns(values: np.ndarray, width: int) -> list[np.ndarray]:
    """The columns of all windows of ``width`` consecutive values."""
    windows = max(len(values) - width + 1, 0)
    return [values[shift : shift + windows] for shift in range(width)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return np.flatnonzero(fresh)


def batch_by_weight(
    items: Iterable[Item], weight: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Lists of consecutive items, each closed as soon as it weighs ``limit``."""
    group, total = [], 0
    for item in items:
        group.append(item)
        total += weight(item)
        if total >= limit:
            yield group
            group, total = [], 0
    if group:
        yield group


def make_struct_array(**fields) -> pa.StructArray:
    """An Arrow struct array with the given columns."""
    return pa.RecordBatch.from_pydict(fields).to_struct_array()
