"""Vectorized word tokenization and hashing on the UTF-8 bytes of text batches."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.arrays import hash_columns, mix64, run_starts, sliding_window_columns
from oddsmith.session import ship_package

BLOCK_BYTES = 2**20
WHITE_SPACE = b" \t\n\v\f\r"

_SHORT_SPAN_BYTES = 32
_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(byte_values: Iterable[int]) -> bytes:
    """Build a 256-entry membership lookup table for ``TextBlock.mask``."""
    byte_values = set(byte_values)
    return bytes(value in byte_values for value in range(256))


SPACES = byte_class(WHITE_SPACE)


class TextBlock:
    """A contiguous byte buffer of newline-terminated texts. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        empty, newline = pa.array(["", "\n"], pa.large_string())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(empty), empty, newline
        )
        _, offsets, data = terminated.buffers()
        self.bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
        self.raw = data[: self.bounds[-1]].to_pybytes()
        self.data = np.frombuffer(self.raw, np.uint8)

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes of each text that belong to a ``byte_class``, which must exclude the newline."""
        return np.add.reduceat(self.mask(byte_table), self.bounds[:-1], dtype=np.int64)

    def words(self, delimiters: np.ndarray | None = None) -> "Words":
        """Split into words on the ``delimiters`` mask, which must include newlines. Defaults to whitespace."""
        edges = np.flatnonzero(
            np.diff(
                self.mask(SPACES) if delimiters is None else delimiters, prepend=True
            )
        )
        return Words(self, edges[::2].copy(), edges[1::2].copy())

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Hashing of short spans is vectorized, eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=1
        )
        sizes = ends - starts
        hashes = mix64(sizes.astype(np.uint64))
        pending = slice(None)
        for offset in range(0, _SHORT_SPAN_BYTES, 8):
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LEADING_BYTE_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(sizes > offset + 8)
        spans = zip(starts[pending].tolist(), ends[pending].tolist())
        hashes[pending] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.raw[a:b]) for a, b in spans), np.uint64
        )
        return hashes


class Words:
    """The words of a block as byte spans. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray):
        self.block = block
        self.starts = starts
        self.ends = ends
        self.bounds = np.searchsorted(starts, block.bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.block.hash_spans(self.starts, self.ends)

    @cached_property
    def text_no(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each word n-gram. N-grams never cross text boundaries."""
        text_indices = sliding_window_columns(self.text_no, n)
        ngram_starts = np.flatnonzero(text_indices[0] == text_indices[-1])
        return (
            hash_columns(sliding_window_columns(self.hashes, n))[ngram_starts],
            ngram_starts,
        )


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``block_bytes`` to limit per-task memory."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    for start, stop in pairwise(
        [*run_starts(ends // block_bytes).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column one block at a time, returning a column with one value per row."""

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in block_slices(texts, block_bytes)]
        )

    ship_package(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice by pushing down a filter on its result.
    return F.arrow_udf(measure_batch, result_type).asNondeterministic()(
        F.col("text").cast("string")
    )
