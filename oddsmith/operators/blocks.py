"""Distributed rows stored as dense NumPy blocks, for statistics computed as matrix products.

In each training iteration, every task reduces its blocks to a small statistic (a gradient, a histogram),
Spark sums the statistics with a tree aggregation, and the model is updated from the sum. This is the
only module that uses RDDs: DataFrames have no tree aggregation, and planning a new query for each of
several hundred passes would double the time per pass.
"""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from operator import itemgetter
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

from oddsmith.functions import sql
from oddsmith.session import get_checkpoint_dir, ship_package

MERGE_FAN_IN = 32
# Large enough that per-block histogram overhead is small relative to counting the rows.
LARGE_BLOCK_ROWS = 60_000
# Maximum input partitions per task when rebalancing for many short passes. Each core gets an even number of tasks.
PARTITIONS_PER_TASK = 8


class Block(NamedTuple):
    """A batch of rows: features ``x`` (NaN if missing), label ``y``, ``fold`` and 64-bit key hash ``lot``.

    Training can use ``state`` to store per-row values between passes.
    """

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    lot: np.ndarray
    state: np.ndarray | None = None

    def uniform(self, salt: int) -> np.ndarray:
        """Return a uniform value in [0, 1) per row, determined only by its key and a random 64-bit ``salt``."""
        return self.whole_numbers(salt, 53) * 2.0**-53

    def drawn(self, salt: int, fraction: float) -> np.ndarray:
        """Return a sampling mask of the rows whose :meth:`uniform` value is below ``fraction``."""
        return self.lot * np.uint64(salt | 1) < math.ceil(fraction * 2**53) << 11

    def whole_numbers(self, salt: int, bits: int) -> np.ndarray:
        """Return the leading ``bits`` of each row's :meth:`uniform` value as an integer."""
        return (self.lot * np.uint64(salt | 1) >> np.uint64(64 - bits)).view(np.int64)


class RowBlocks:
    """DataFrame rows as an RDD of blocks. Use as a context manager to cache them."""

    def __init__(self, rdd: RDD, width: int):
        # Serialize with a batch size of 1 so Spark can zip this RDD with another without rebatching.
        self._rdd = rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))
        self.width = width

    @classmethod
    def of(
        cls,
        df: DataFrame,
        input_cols: Sequence[str],
        label: str | None = None,
        fold: str | None = None,
        key: str | None = None,
    ) -> Self:
        """Pack the given columns into dense blocks. Without a ``fold`` column, all rows are in fold 0."""
        projected = df.selectExpr(
            f"double({sql.quote(label) if label else 0}) AS y",
            f"int({sql.quote(fold) if fold else 0}) AS fold",
            f"xxhash64({sql.quote(key) if key else 0}) AS lot",
            *(
                f"double({sql.quote(column)}) AS x{i}"
                for i, column in enumerate(input_cols)
            ),
        )
        return cls.packed(projected, _to_dense_block, len(input_cols))

    @classmethod
    def packed(
        cls, df: DataFrame, pack_fn: Callable[[pa.RecordBatch], Any], width: int
    ) -> Self:
        """Convert each Arrow batch with ``pack_fn``, for models that need a layout other than :class:`Block`."""
        get_checkpoint_dir(df.sparkSession)
        ship_package(df.sparkSession)

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"block": [pickle.dumps(pack_fn(batch))]})
                for batch in batches
            )

        return cls(
            df.mapInArrow(serialize_batches, "block binary").rdd.map(
                lambda row: pickle.loads(row[0])
            ),
            width,
        )

    def __enter__(self) -> Self:
        return self if self._rdd.is_cached else self.persist()

    def __exit__(self, *exc_info) -> None:
        self.unpersist()

    def persist(self, checkpoint: bool = False, compact: bool = False) -> Self:
        """Cache the blocks. With ``checkpoint``, the next pass also writes them to the checkpoint directory.

        Set ``compact`` to keep already compact blocks uncompressed in memory, avoiding decompression on each pass.
        """
        self._rdd.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
            if compact
            else StorageLevel.MEMORY_AND_DISK
        )
        if checkpoint:
            self._rdd.checkpoint()
        return self

    def unpersist(self) -> None:
        self._rdd.unpersist()

    def map(self, map_fn: Callable[[Block], Block], width: int | None = None) -> Self:
        """Lazily apply ``map_fn`` to each block. Pass ``width`` if the number of features changes."""
        return type(self)(self._rdd.map(map_fn), width or self.width)

    def enlarged(self, rows: int = LARGE_BLOCK_ROWS) -> Self:
        """Merge blocks into larger ones, for statistics with high per-block overhead. Drops any ``state``."""
        return type(self)(
            self._rdd.mapPartitions(partial(large_blocks, rows=rows)), self.width
        )

    def in_even_tasks(self) -> Self:
        """Rebalance the blocks for many short passes, where each task adds startup and merge overhead.

        Each pass also waits for its slowest task. If there are more partitions than cores, the blocks are
        shuffled once, in deterministic round-robin order, into equal partitions that keep all cores busy.
        """
        num_cores = self._rdd.context.defaultParallelism
        num_partitions = self._rdd.getNumPartitions()
        if num_partitions <= num_cores:
            return self
        num_tasks = (
            2
            * num_cores
            * math.ceil(num_partitions / (2 * num_cores * PARTITIONS_PER_TASK))
        )

        def add_keys(
            part_id: int, blocks: Iterator[Block]
        ) -> Iterator[tuple[tuple[int, int], Block]]:
            return (
                ((i, part_id), block)
                for i, block in enumerate(blocks, part_id * num_tasks // num_partitions)
            )

        shuffled = self._rdd.mapPartitionsWithIndex(
            add_keys
        ).repartitionAndSortWithinPartitions(num_tasks, itemgetter(0))
        return type(self)(shuffled.values(), self.width)

    def with_state(self, states: Self) -> Self:
        """Set each block's ``state`` from ``states``, arrays derived from the same rows with :meth:`map`.

        This lets training cache its static inputs once and re-cache only the state. Checkpoint these
        blocks first: recomputing them after a shuffle could change the row order.
        """
        zipped = self._rdd.zip(states._rdd)
        return type(self)(
            zipped.map(lambda pair: pair[0]._replace(state=pair[1])), self.width
        )

    def reduce(
        self, summary_fn: Callable[[Block], Any], merge_fn: Callable[[Any, Any], Any]
    ) -> Any:
        """Summarise each block and merge the results in one pass. Return None if there are no rows."""
        return _merge_summaries(self._rdd.map(summary_fn), merge_fn)

    def total(self, summary_fn: Callable[[Block], Any]) -> Any:
        """Sum per-block summaries in one pass. Summaries are arrays or equally shaped nested lists of arrays."""
        return self.total_by_task(lambda blocks: map(summary_fn, blocks))

    def total_by_task(self, summary_fn: Callable[[Iterator[Block]], Iterable]) -> Any:
        """Like :meth:`total`, but ``summary_fn`` receives an iterator over all blocks in a partition."""
        total = _merge_summaries(self._rdd.mapPartitions(summary_fn), _add)
        if total is None:
            raise ValueError("there are no rows to fit on")
        return total


def large_blocks(
    blocks: Iterable[Block], rows: int = LARGE_BLOCK_ROWS
) -> Iterator[Block]:
    """Concatenate consecutive blocks until each has at least ``rows`` rows. The last may have fewer."""
    buffer = []
    for block in blocks:
        buffer.append(block[:4])
        if sum(len(y) for _, y, _, _ in buffer) >= rows:
            yield Block(*map(np.concatenate, zip(*buffer)))
            buffer = []
    if buffer:
        yield Block(*map(np.concatenate, zip(*buffer)))


def _merge_summaries(summaries: RDD, merge_fn: Callable[[Any, Any], Any]) -> Any:
    def combine(left, right):
        if left is None or right is None:
            return right if left is None else left
        return merge_fn(left, right)

    depth = math.ceil(math.log(max(summaries.getNumPartitions(), 2), MERGE_FAN_IN))
    return summaries.mapPartitions(_with_frozen_modules).treeAggregate(
        None, combine, combine, depth
    )


def _with_frozen_modules(summaries: Iterator) -> Iterator:
    _freeze_modules(len(sys.modules))
    return summaries


@cache
def _freeze_modules(loaded: int) -> None:
    """Exclude imported modules from the garbage collection that a worker runs after every task.

    Scanning NumPy, pandas and Arrow takes longer than a short pass. The module count ``loaded`` is the cache key.
    """
    gc.collect()
    gc.freeze()


def _to_dense_block(batch: pa.RecordBatch) -> Block:
    y, fold, key_hash, *features = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    return Block(
        np.array(features).reshape(len(features), len(y)).T,
        y,
        fold,
        key_hash.view(np.uint64),
    )


def _add(left, right):
    if isinstance(left, (list, tuple)):
        return [_add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right
