"""Probability trees and random forests that can rank rows under severe class imbalance.

MLlib's tree classifiers always prune sibling leaves with the same majority class. When bad rows are rare,
that covers almost every pair, so the trees collapse into constants. This implementation keeps all splits.

Features are binned once and cached. Each pass then adds one level to every tree, across all folds and
class weights: tasks count good and bad rows per open leaf and bin, Spark groups the counts by leaf batch
(the ``patch`` column), a set of leaves whose histograms fit the memory budget, and only each leaf's best
split is collected. Shallower or smaller forests are truncations of a larger one, so no tree is trained twice.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import chain, starmap
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.models import trees
from oddsmith.models.search import Trial
from oddsmith.models.trees import FeatureBundle, CutPoints, ImpurityCriterion
from oddsmith.operators.blocks import Block, RowBlocks, large_blocks
from oddsmith.session import ship_package

FOREST_LEAF_ROWS = 25
FOREST_FEATURE_FRACTION = 0.8
# Budget for the histogram counts a task holds in memory at once: two per leaf and bin.
PATCH_COUNTS = 2**19
# Above this many partitions, each leaf batch's counts are aggregated in two stages.
MERGE_FAN_IN = 256

# Quantiles of the Poisson(1) distribution, used to look up how often a row appears in a bootstrap sample.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(9)]),
    np.arange(0.5, 4096) / 4096,
)
_POISSON_TABLE_BITS = (len(_POISSON_TABLE) - 1).bit_length()
_CELLS_SCHEMA = "y int, fold int, lot bigint, cells binary"
# Sparse histogram of a leaf batch: ``entries`` non-zero counts, with their indices delta-encoded in ``gaps``.
_COUNTS_SCHEMA = "patch bigint, entries bigint, gaps binary, counts binary"

SparseCounts = tuple[np.ndarray, np.ndarray]
BundledBlocks = Sequence[tuple[Block, list[FeatureBundle]]]


@dataclass(frozen=True)
class Forest:
    """An ensemble of one or more trees whose nodes store their bad and total row counts."""

    cuts: CutPoints
    trees: list[np.ndarray]
    bad_weight: float

    def bad_shares(self, tree: np.ndarray) -> np.ndarray:
        """Return the class-weighted bad rate of the training rows in each node."""
        bad = self.bad_weight * tree["sums"].real
        good = tree["sums"].imag - tree["sums"].real
        return bad / np.maximum(bad + good, trees.EPSILON)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Return the bad rate of each row's leaf, averaged over the trees."""
        bins = self.cuts.cells(x)
        return sum(
            self.bad_shares(tree).take(trees.descend(tree, bins)) for tree in self.trees
        ) / len(self.trees)

    @staticmethod
    def probabilities(
        models: Sequence["Forest"], x: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield :meth:`probability` for several forests from one learner, some of which may be prefixes of others."""
        ensembles = (
            (
                model.cuts,
                0.0,
                [(tree, partial(model.bad_shares, tree)) for tree in model.trees],
            )
            for model in models
        )
        return (
            total / len(model.trees)
            for model, total in zip(models, trees.sum_leaf_values(ensembles, x))
        )

    def importances(self) -> np.ndarray:
        """Return each feature's mean share of a tree's impurity decrease. Shares sum to 1 and are equal if no tree splits."""
        gains = np.array(
            [
                np.bincount(tree["input"], tree["gain"], len(self.cuts.thresholds))
                for tree in self.trees
            ]
        )
        gains = gains[gains.any(axis=1)] if gains.any() else gains + 1
        return (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)


def bootstrap_salt(seed: int, tree_idx: int) -> int:
    """Return the salt that determines a tree's bootstrap sample."""
    return int(np.random.default_rng([seed, tree_idx]).integers(2**63))


def times_drawn(block: Block, salt: int) -> np.ndarray:
    """Return how many times each row appears in a tree's bootstrap sample."""
    return _POISSON_TABLE.take(block.whole_numbers(salt, _POISSON_TABLE_BITS))


class _TreeGroup(NamedTuple):
    """Settings shared by the trees used for all trials with the same fold and class weight."""

    held_out: int | None
    bad_weight: float
    is_random: bool

    @property
    def rule(self) -> ImpurityCriterion:
        min_leaf_rows = FOREST_LEAF_ROWS if self.is_random else 1
        return ImpurityCriterion(
            min_child_weight=min_leaf_rows,
            min_gain=0,
            bad_weight=self.bad_weight,
            entropy=self.is_random,
        )


class _OpenLeaves(NamedTuple):
    """A tree's splittable leaves, with its bootstrap ``salt`` and a per-leaf mask of candidate features (``inputs``)."""

    tree_no: int
    tree: np.ndarray
    nodes: np.ndarray
    salt: int
    inputs: np.ndarray

    def count(
        self,
        group: _TreeGroup,
        cuts: CutPoints,
        block: Block,
        bundles: Sequence[FeatureBundle],
        histogram: np.ndarray,
    ) -> None:
        """Add a block's rows to ``histogram`` by leaf, class and bin. The block must be in feature-major layout."""
        weights = (
            times_drawn(block, self.salt)
            if group.is_random
            else np.ones(len(block.y), dtype=np.int64)
        )
        train_mask = (
            weights > 0
            if group.held_out is None
            else (weights > 0) & (block.fold != group.held_out)
        )
        rows, leaf_idx = trees.find_rows_in_leaves(
            self.tree, self.nodes, block.x, np.flatnonzero(train_mask)
        )
        hist_idx = 2 * leaf_idx + block.y.take(rows)
        features = np.flatnonzero(self.inputs.any(axis=0)).tolist()
        trees.sum_by_bin(
            block.x,
            rows,
            hist_idx,
            len(histogram),
            weights.take(rows),
            cuts,
            features,
            bundles,
            histogram,
        )

    def total(
        self, group: _TreeGroup, cuts: CutPoints, blocks: BundledBlocks
    ) -> np.ndarray:
        histogram = np.zeros((2 * len(self.nodes), cuts.starts[-1]), dtype=np.int64)
        for block in blocks:
            self.count(group, cuts, *block, histogram)
        return histogram

    def likeness(self, group: _TreeGroup) -> tuple:
        """Return a cache key shared by leaves whose counts are identical apart from the held-out fold."""
        arrays = (
            *(self.tree[field] for field in ("input", "cut", "missing_right", "left")),
            self.nodes,
            self.inputs,
        )
        return group.is_random, self.salt, *(array.tobytes() for array in arrays)


class _LeafBatch(NamedTuple):
    """Open leaves of one tree group whose histograms are aggregated and searched for splits together."""

    grove: _TreeGroup
    cuts: CutPoints
    shoots: list[_OpenLeaves]

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each tree's leaves, followed by the total leaf count."""
        return np.cumsum([0, *(len(leaves.nodes) for leaves in self.shoots)])

    def count(
        self, blocks: BundledBlocks, hist_cache: "_Twins | None" = None
    ) -> SparseCounts:
        """Compute sparse counts over a task's blocks, restricted to each leaf's candidate features."""
        parts = []
        for leaves, offset in zip(self.shoots, self.bounds):
            if (
                hist_cache is None
                or (histogram := hist_cache.total(leaves, self.grove)) is None
            ):
                histogram = leaves.total(self.grove, self.cuts, blocks)
            candidate_mask = leaves.inputs.repeat(
                np.diff(self.cuts.starts), axis=1
            ).repeat(2, axis=0)
            indices = np.flatnonzero((histogram > 0) & candidate_mask)
            parts.append(
                (indices + 2 * self.cuts.starts[-1] * offset, histogram.take(indices))
            )
        return tuple(map(np.concatenate, zip(*parts)))

    def total(self, parts: Iterable[SparseCounts]) -> np.ndarray:
        histogram = np.zeros(2 * self.cuts.starts[-1] * self.bounds[-1], dtype=np.int64)
        for indices, counts in parts:
            histogram[indices] += counts
        return histogram

    def splits(self, histogram: np.ndarray) -> np.ndarray:
        good, bad = histogram.reshape(-1, 2, self.cuts.starts[-1]).transpose(1, 0, 2)
        indices, row_counts = _to_sparse_counts((good + bad).ravel())
        return trees.best_splits(
            indices, bad.take(indices) + 1j * row_counts, self.cuts, self.grove.rule
        )


class _Twins:
    """Histogram cache for leaves shared by several tree groups. Trees with the same index use the same bootstrap
    sample in every group, so their top splits usually match. Their rows are counted once, by fold.
    """

    def __init__(
        self,
        leaf_batches: Sequence[_LeafBatch],
        cuts: CutPoints,
        blocks: Sequence[Block],
    ):
        self._uses = Counter(
            leaves.likeness(leaf_batch.grove)
            for leaf_batch in leaf_batches
            for leaves in leaf_batch.shoots
        )
        self._cuts = cuts
        self._blocks = blocks
        self._totals = {}

    @cached_property
    def _folds(self) -> dict[int, BundledBlocks]:
        def filter_by_fold(fold: int) -> Iterator[Block]:
            return (
                Block(*(column[block.fold == fold] for column in block[:4]))
                for block in self._blocks
            )

        folds = {
            fold for block in self._blocks for fold in np.unique(block.fold).tolist()
        }
        return {
            fold: _bundle_blocks(filter_by_fold(fold), self._cuts) for fold in folds
        }

    def total(self, leaves: _OpenLeaves, group: _TreeGroup) -> np.ndarray | None:
        """Return the histogram of shared leaves, or None if they aren't shared. Entries are evicted after their last use."""
        cache_key = leaves.likeness(group)
        if cache_key not in self._totals:
            if self._uses[cache_key] < 2:
                return None
            all_folds_group = group._replace(held_out=None)
            self._totals[cache_key] = {
                fold: leaves.total(all_folds_group, self._cuts, blocks)
                for fold, blocks in self._folds.items()
            }
        self._uses[cache_key] -= 1
        by_fold = (
            self._totals[cache_key]
            if self._uses[cache_key]
            else self._totals.pop(cache_key)
        )
        return sum(by_fold.values()) - by_fold.get(group.held_out, 0)


def _count_leaf_batches(
    leaf_batches: Sequence[_LeafBatch], cuts: CutPoints, blocks: Sequence[Block]
) -> Iterator[tuple[int, SparseCounts]]:
    """Yield each leaf batch's index and counts, ordered so that batches with the same trees are consecutive."""
    bundled = _bundle_blocks(blocks, cuts)
    hist_cache = _Twins(leaf_batches, cuts, blocks)
    for batch_idx in (
        sorted(
            range(len(leaf_batches)), key=lambda i: leaf_batches[i].shoots[0].tree_no
        )
        if blocks
        else ()
    ):
        yield batch_idx, leaf_batches[batch_idx].count(bundled, hist_cache)


def _bundle_blocks(blocks: Iterable[Block], cuts: CutPoints) -> BundledBlocks:
    transposed = (block._replace(x=block.x.T.copy()) for block in large_blocks(blocks))
    return [(block, cuts.bundles(block.x)) for block in transposed if len(block.y)]


class ForestLearner:
    """Fits trees on labelled ``rows`` with a ``fold`` and a unique ``key``. Use as a context manager to cache the rows.

    The hyperparameters are ``depth``, ``bad_weight`` and, optionally, ``trees``. Without ``trees`` the model is a single
    Gini tree. Otherwise it is a forest of bootstrapped entropy trees that consider 80% of the features at each split.
    Trained trees are reused, so later trials only deepen them or add new ones.
    """

    def __init__(
        self,
        rows: DataFrame,
        feature_cols: Sequence[str],
        key: str,
        cuts: CutPoints,
        seed: int = 0,
    ):
        self.spark = rows.sparkSession
        self.cuts = cuts
        self.seed = seed
        self._trees: dict[tuple[_TreeGroup, int], np.ndarray] = {}
        self._levels: dict[tuple[_TreeGroup, int], int] = {}

        def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.column_stack(
                    [
                        column.to_numpy(zero_copy_only=False)
                        for column in batch.columns[3:]
                    ]
                )
                buffers = [None, pa.py_buffer(cuts.cells(x).T.tobytes())]
                bins = pa.Array.from_buffers(
                    pa.binary(x.shape[1]), len(x), buffers
                ).cast(pa.binary())
                yield batch.select(["y", "fold", "lot"]).append_column("cells", bins)

        ship_package(self.spark)
        feature_exprs = (
            f"double({sql.quote(column)}) AS x{i}"
            for i, column in enumerate(feature_cols)
        )
        metadata_exprs = (
            "int(is_bad) AS y",
            "int(fold) AS fold",
            f"xxhash64({sql.quote(key)}) AS lot",
        )
        self._cells = rows.selectExpr(*metadata_exprs, *feature_exprs).mapInArrow(
            bin_features, _CELLS_SCHEMA
        )

    def __enter__(self) -> Self:
        self._cells.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._cells.unpersist()

    def __call__(self, _: RowBlocks | None, trials: Sequence[Trial]) -> list[Forest]:
        """Fit one model per trial. During tuning, the blocks must contain the same rows as the learner."""
        groups = [
            _TreeGroup(held_out, settings["bad_weight"], "trees" in settings)
            for settings, held_out in trials
        ]
        keys_by_trial = [
            [(group, i) for i in range(settings.get("trees", 1))]
            for group, (settings, _) in zip(groups, trials)
        ]
        depths: dict[tuple[_TreeGroup, int], int] = {}
        for tree_keys, (settings, _) in zip(keys_by_trial, trials):
            depths |= {
                tree_key: max(depths.get(tree_key, 0), settings["depth"])
                for tree_key in tree_keys
            }
        while pending := [
            tree_key
            for tree_key, depth in depths.items()
            if self._levels.get(tree_key, 0) < depth
        ]:
            self._add_level(pending)
        get_truncated_tree = cache(
            lambda tree_key, depth: trees.truncate_tree(self._trees[tree_key], depth)
        )
        return [
            Forest(
                self.cuts,
                [
                    get_truncated_tree(tree_key, settings["depth"])
                    for tree_key in tree_keys
                ],
                settings["bad_weight"],
            )
            for tree_keys, (settings, _) in zip(keys_by_trial, trials)
        ]

    def draws(
        self, tree_idx: int, level: int, num_leaves: int
    ) -> tuple[int, np.ndarray]:
        """Return a tree's bootstrap salt and a random mask of candidate features for each open leaf at ``level``."""
        num_features = len(self.cuts.thresholds)
        ranks = (
            np.random.default_rng([self.seed, tree_idx, level + 1])
            .random((num_leaves, num_features))
            .argsort(axis=1)
        )
        return bootstrap_salt(self.seed, tree_idx), ranks < math.ceil(
            FOREST_FEATURE_FRACTION * num_features
        )

    def _add_level(self, tree_keys: Sequence[tuple[_TreeGroup, int]]) -> None:
        leaf_batches = self._patches(tree_keys)
        for leaf_batch, splits in zip(
            leaf_batches, self._search(leaf_batches) if leaf_batches else ()
        ):
            split_bounds = np.searchsorted(splits["node"], leaf_batch.bounds)
            for leaves, offset, tree_splits in zip(
                leaf_batch.shoots,
                leaf_batch.bounds,
                np.split(splits, split_bounds[1:-1]),
            ):
                tree_key = leaf_batch.grove, leaves.tree_no
                tree_splits["node"] -= offset
                self._trees[tree_key] = trees.apply_splits(
                    self._trees[tree_key], leaves.nodes, tree_splits
                )
        self._levels |= {
            tree_key: self._levels.get(tree_key, 0) + 1 for tree_key in tree_keys
        }

    def _patches(self, tree_keys: Sequence[tuple[_TreeGroup, int]]) -> list[_LeafBatch]:
        """Divide the open leaves of the given trees into batches that fit the memory budget."""
        max_leaves = max(PATCH_COUNTS // (2 * self.cuts.starts[-1]), 1)
        leaf_batches = []
        num_leaves = 0
        for tree_key in tree_keys:
            (group, tree_idx), level = tree_key, self._levels.get(tree_key, 0)
            tree = self._trees.setdefault(tree_key, trees.init_tree())
            nodes = trees.find_impure_nodes(
                tree, level, 2 * group.rule.min_child_weight
            )
            salt, feature_mask = self.draws(tree_idx, level, len(nodes))
            feature_mask |= not group.is_random
            for chunk in (
                slice(start, start + max_leaves)
                for start in range(0, len(nodes), max_leaves)
            ):
                if (
                    not leaf_batches
                    or leaf_batches[-1].grove != group
                    or num_leaves + len(nodes[chunk]) > max_leaves
                ):
                    leaf_batches.append(_LeafBatch(group, self.cuts, []))
                    num_leaves = 0
                leaf_batches[-1].shoots.append(
                    _OpenLeaves(tree_idx, tree, nodes[chunk], salt, feature_mask[chunk])
                )
                num_leaves += len(nodes[chunk])
        return leaf_batches

    def _search(self, leaf_batches: list[_LeafBatch]) -> list[np.ndarray]:
        """Find the best splits for every leaf batch in one pass. Broadcast and collected data scale with tree size."""
        broadcast_batches = self.spark.sparkContext.broadcast(leaf_batches)
        cuts = self.cuts

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return starmap(
                _serialize_counts,
                _count_leaf_batches(
                    broadcast_batches.value, cuts, list(map(_batch_to_block, batches))
                ),
            )

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch_idx, parts = _deserialize_counts(batches)
            yield _serialize_counts(
                batch_idx,
                _to_sparse_counts(broadcast_batches.value[batch_idx].total(parts)),
            )

        def find_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batch_idx, parts = _deserialize_counts(batches)
            leaf_batch = broadcast_batches.value[batch_idx]
            yield pa.record_batch(
                {
                    "patch": [batch_idx],
                    "splits": [leaf_batch.splits(leaf_batch.total(parts)).tobytes()],
                }
            )

        counts_df = self._cells.mapInArrow(count_partition, _COUNTS_SCHEMA)
        num_partitions = self._cells.rdd.getNumPartitions()
        if num_partitions > MERGE_FAN_IN:
            salted_df = counts_df.withColumn(
                "share", F.spark_partition_id() % math.isqrt(num_partitions)
            )
            counts_df = salted_df.groupBy("patch", "share").applyInArrow(
                merge_counts, _COUNTS_SCHEMA
            )
        num_tasks = min(
            len(leaf_batches), int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        repartitioned_df = counts_df.withColumn(
            "patch", F.col("patch").cast("int")
        ).repartitionById(num_tasks, "patch")
        splits_df = repartitioned_df.groupBy("patch").applyInArrow(
            find_splits, "patch bigint, splits binary"
        )
        try:
            splits = [
                np.frombuffer(buffer, trees.SPLIT_DTYPE).copy()
                for _, buffer in sorted(splits_df.collect())
            ]
        finally:
            broadcast_batches.destroy()
        if not splits:
            raise ValueError("there are no rows to fit on")
        return splits


def _batch_to_block(batch: pa.RecordBatch) -> Block:
    y, fold, key_hash = (batch[name].to_numpy() for name in ("y", "fold", "lot"))
    num_features = len(batch["cells"][0].as_py())
    bins = np.frombuffer(
        batch["cells"].cast(pa.binary(num_features)).buffers()[1],
        np.uint8,
        len(y) * num_features,
    )
    return Block(bins.reshape(-1, num_features), y, fold, key_hash.view(np.uint64))


def _to_sparse_counts(counts: np.ndarray) -> SparseCounts:
    indices = np.flatnonzero(counts > 0)
    return indices, counts.take(indices)


def _serialize_counts(patch_no: int, part: SparseCounts) -> pa.RecordBatch:
    """Encode sparse counts as a :data:`_COUNTS_SCHEMA` row, using the smallest integer type that fits each array."""
    arrays = {"gaps": np.diff(part[0], prepend=0), "counts": part[1]}
    encoded = {
        name: [array.astype(np.min_scalar_type(array.max(initial=0))).tobytes()]
        for name, array in arrays.items()
    }
    return pa.record_batch({"patch": [patch_no], "entries": [len(part[0])], **encoded})


def _deserialize_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int, Iterator[SparseCounts]]:
    """Decode one leaf batch's :data:`_COUNTS_SCHEMA` rows into its index and an iterator of sparse counts."""

    def decode_array(row: dict, name: str) -> np.ndarray:
        return np.frombuffer(row[name], f"u{len(row[name]) // row['entries']}").astype(
            np.int64
        )

    rows = (row for batch in batches for row in batch.to_pylist())
    first_row = next(rows)
    non_empty_rows = (row for row in chain([first_row], rows) if row["entries"])
    return first_row["patch"], (
        (decode_array(row, "gaps").cumsum(), decode_array(row, "counts"))
        for row in non_empty_rows
    )
