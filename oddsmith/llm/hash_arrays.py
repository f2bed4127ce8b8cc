"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table is split into shards, one Arrow file each. Each shard is sorted by hash, and a directory maps the
upper 32 bits to a bucket of about eight entries. An entry therefore stores only the lower 32 bits and a
one-byte dictionary code for one of the shard's most frequent rows. The few remaining rows are stored per
entry in an overflow list. This totals under six bytes per entry. Lookups of missing keys have a false
positive rate of about two per billion, unless the shard stores full hashes.
"""

import posixpath
import uuid
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from oddsmith.llm.arrays import sizes_to_offsets, hash_columns, mix64, narrowed
from oddsmith.session import hadoop_path

_KEYS_PER_BUCKET = 8
_OVERFLOW_MARKER = 255


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a new folder for tables and return its fully qualified URI."""
    file_system, location = hadoop_path(spark, path)
    if file_system.exists(location):
        raise FileExistsError(path)
    file_system.mkdirs(location)
    return file_system.makeQualified(location).toUri().toString()


def distribute_tables(spark: SparkSession, folder: str) -> None:
    """Copy a folder's tables to each executor for memory mapping. Mounted folders are read in place instead."""
    if not _is_mounted(folder):
        spark.sparkContext.addFile(folder, recursive=True)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id, which is independent of its position within the shard."""
    return ((mix64(keys) >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def write_shard(
    folder: str,
    table_name: str,
    shard_id: int,
    keys: np.ndarray,
    columns: np.ndarray,
    whole_keys=False,
) -> None:
    """Write distinct ``keys`` and their count ``columns`` to a shard file. Retries replace the file atomically."""
    num_buckets = len(keys) // _KEYS_PER_BUCKET + 1
    bucket_ids = _assign_buckets(keys, num_buckets)
    order = np.argsort(keys if whole_keys else bucket_ids << 32 | keys & 0xFFFFFFFF)
    row_idx, distinct_hashes = pd.factorize(hash_columns(columns))
    representative_idx = np.empty(len(distinct_hashes), np.int64)
    codes = np.full(len(distinct_hashes), _OVERFLOW_MARKER, np.uint8)
    representative_idx[row_idx] = np.arange(len(keys))
    most_frequent = np.argsort(-np.bincount(row_idx))[:_OVERFLOW_MARKER]
    codes[most_frequent] = np.arange(len(most_frequent))
    codes = codes[row_idx][order]
    overflow_positions = np.flatnonzero(codes == _OVERFLOW_MARKER)
    arrays = {
        "directory": sizes_to_offsets(
            np.bincount(bucket_ids.view(np.int64), minlength=num_buckets)
        ).astype(np.uint32),
        "keys": keys.astype(np.uint64 if whole_keys else np.uint32)[order],
        "codes": codes,
        "uncommon": overflow_positions.astype(np.uint32),
        "rows": narrowed(
            columns[
                :,
                np.concatenate(
                    [representative_idx[most_frequent], order[overflow_positions]]
                ),
            ].T.ravel()
        ),
    }
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    file_system, path = fs.FileSystem.from_uri(
        f"{folder}/{table_name}-{shard_id}.arrow"
    )
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, path)


class ShardedHashTable:
    """Worker-side reader for a table with ``width`` columns. Shards are memory-mapped on first access."""

    def __init__(self, folder: str, table_name: str, num_shards: int, width: int):
        local_dir = (
            fs.FileSystem.from_uri(folder)[1]
            if _is_mounted(folder)
            else SparkFiles.get(posixpath.basename(folder))
        )
        self._shards, self._width = num_shards, width
        self._mapped = cache(
            lambda shard_id: _memory_map_file(
                f"{local_dir}/{table_name}-{shard_id}.arrow"
            )
        )

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the count columns for ``keys``, with zeros for missing keys."""
        shard_ids = assign_shards(keys, self._shards)
        order = np.argsort(shard_ids, kind="stable")
        result = np.zeros((len(keys), self._width), np.int64)
        for shard_id, (start, end) in enumerate(
            pairwise(sizes_to_offsets(np.bincount(shard_ids)).tolist())
        ):
            if start < end:
                bucket_offsets, stored_keys, codes, overflow_positions, rows = (
                    self._mapped(shard_id)
                )
                hits, positions = _search(
                    bucket_offsets, stored_keys, keys[order[start:end]]
                )
                row_idx = codes[positions].astype(np.int64)
                overflow_hits = np.flatnonzero(row_idx == _OVERFLOW_MARKER)
                row_idx[overflow_hits] += np.searchsorted(
                    overflow_positions, positions[overflow_hits].astype(np.uint32)
                )
                result[order[start + hits]] = rows.reshape(-1, self._width).take(
                    row_idx, axis=0
                )
        return result.T


def _search(
    bucket_offsets: np.ndarray, stored_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and shard positions of the keys found, using a vectorized binary search of their buckets."""
    bucket_ids = _assign_buckets(keys, len(bucket_offsets) - 1).view(np.int64)
    low = bucket_offsets[bucket_ids].astype(np.int64)
    high = bucket_offsets[bucket_ids + 1].astype(np.int64)
    query_idx = np.flatnonzero(low < high)
    query_keys = keys[query_idx].astype(stored_keys.dtype)
    positions = low[query_idx]
    last_positions = high[query_idx] - 1
    for bit in reversed(
        range(int((last_positions - positions).max(initial=0)).bit_length())
    ):
        probe = np.minimum(positions + (1 << bit), last_positions)
        positions += (probe - positions) * (stored_keys[probe] <= query_keys)
    is_match = stored_keys[positions] == query_keys
    return query_idx[is_match], positions[is_match]


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return (keys >> 32) * np.uint64(num_buckets) >> 32


def _memory_map_file(path: str) -> list[np.ndarray]:
    with pa.memory_map(path) as source:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ]


def _is_mounted(folder: str) -> bool:
    return folder.startswith("file:")
