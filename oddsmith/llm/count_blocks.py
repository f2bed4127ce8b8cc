"""Compact serialization of counts for the Spark shuffle.

Counts are stored as an unsigned integer matrix with one column per key: the leading rows hold the key, and
the rest hold values to sum. Each task pre-aggregates its counts and sends one compressed block per shard.
This takes about four bytes per n-gram, a quarter of the cost of shuffling one row per n-gram.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from oddsmith.llm.arrays import batch_by_weight, hash_columns, narrowed, run_starts
from oddsmith.llm.hash_arrays import assign_shards

# Number of keys a task buffers before aggregating them.
GATHERED_KEYS = 2**20


def sum_by_key(counts: np.ndarray, num_key_rows: int) -> np.ndarray:
    """Sum the counts by key, returning one column per distinct key."""
    group_ids, unique_hashes = pd.factorize(hash_columns(counts[:num_key_rows]))
    rows, num_groups = [], len(unique_hashes)
    for row_idx, values in enumerate(counts):
        aggregated = np.zeros(num_groups, np.uint64)
        if row_idx < num_key_rows:
            aggregated[group_ids] = values
        else:
            np.add.at(aggregated, group_ids, values.astype(np.uint64))
        rows.append(narrowed(aggregated))
    return np.stack(rows)


def encode_shard_blocks(
    chunks: Iterable[np.ndarray], num_key_rows: int, num_shards: int
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Aggregate a stream of counts in bounded batches, yielding each batch's shard ids and compressed blocks."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in _batch_counts(chunks):
        counts = sum_by_key(batch, num_key_rows)
        shard_ids = assign_shards(hash_columns(counts[:num_key_rows]), num_shards)
        order = np.argsort(counts[0])
        order = order[np.argsort(shard_ids[order], kind="stable")]
        starts = run_starts(shard_ids[order])
        indices_by_shard = (
            order[start:end] for start, end in pairwise([*starts.tolist(), len(order)])
        )
        yield shard_ids[order[starts]], [
            _compress_counts(counts.take(idx, axis=1), compressor)
            for idx in indices_by_shard
        ]


def merge_shard_blocks(
    blocks: Iterable[pa.Scalar], rows: int, num_key_rows: int
) -> np.ndarray:
    """Sum a shard's blocks by key. Memory scales with the number of distinct keys, not how often each was sent."""
    decompressor = zstandard.ZstdDecompressor()
    totals = np.zeros((rows, 0), np.uint8)
    for batch in _batch_counts(
        _decompress_counts(block.as_py(), rows, decompressor) for block in blocks
    ):
        totals = sum_by_key(np.concatenate([totals, batch], axis=1), num_key_rows)
    return totals


def _batch_counts(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    for buffer in batch_by_weight(chunks, lambda chunk: chunk.shape[1], GATHERED_KEYS):
        batch = np.concatenate(buffer, axis=1)
        buffer.clear()
        yield batch


def _compress_counts(counts: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize counts as per-row byte widths, then compressed byte planes. The sorted first row is delta-encoded."""
    counts[0, 1:] = np.diff(counts[0])
    widths = bytes(
        (row_max.bit_length() + 7) // 8 for row_max in counts.max(axis=1).tolist()
    )
    planes = counts.view(np.uint8).reshape(*counts.shape, -1)
    stream = compressor.compressobj()
    chunks = [widths]
    for row, byte in _byte_planes(widths):
        chunks += stream.compress(planes[row, :, byte].tobytes()), stream.flush(
            zstandard.COMPRESSOBJ_FLUSH_BLOCK
        )
    return b"".join([*chunks, stream.flush()])


def _decompress_counts(
    block: bytes, rows: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    indices = _byte_planes(block[:rows])
    decoded = np.frombuffer(
        decompressor.decompressobj().decompress(block[rows:]), np.uint8
    ).reshape(len(indices), -1)
    counts = np.zeros(
        (rows, decoded.shape[1]), np.min_scalar_type(256 ** max(block[:rows]) - 1)
    )
    planes = counts.view(np.uint8).reshape(*counts.shape, -1)
    for (row, byte), plane in zip(indices, decoded):
        planes[row, :, byte] = plane
    return np.vstack([narrowed(counts[0].cumsum(dtype=np.uint64)), counts[1:]])


def _byte_planes(widths: bytes) -> list[tuple[int, int]]:
    return [(row, byte) for row, width in enumerate(widths) for byte in range(width)]
