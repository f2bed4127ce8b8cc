"""Histogram-based binary decision trees for boosting, random forests and importances that need exact ties.

Each feature is discretized into up to 254 bins (``cells``). To grow a level, each task sums two statistics
per node, feature and bin: a row's *target* (its weighted label or negative gradient) and its *weight*. They are
packed into the real and imaginary parts of one complex number, so NumPy adds both in a single pass. Features
with few bins are bundled into one pass: their joint histogram is built, then marginalized for each feature.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from oddsmith.functions import sql
from oddsmith.operators.blocks import Block, RowBlocks
from oddsmith.operators.quantiles import Run, SortedValues, sorted_values

MAX_BINS = 254
MAX_CUTS = MAX_BINS - 1
NO_CUT = 255
EPSILON = 1e-12
# The maximum number of bin combinations in a feature bundle.
MAX_BUNDLE_BINS = 2_048
# At the top of a tree, comparing whole columns node by node is faster than looking up each row's node,
# as long as a level has this many rows per node. The node indices reached after these levels fit in a byte.
MAX_VECTORIZED_LEVELS = 6
ROWS_PER_VECTORIZED_NODE = 1_000

# A tree is an array of these records. A row goes to ``left + 1`` if its bin for ``input`` is above ``cut``,
# or is missing and ``missing_right`` is 1, and otherwise to ``left``. A leaf's ``left`` points to itself.
_SPLIT_FIELDS = [
    ("sums", complex),
    ("gain", float),
    ("input", np.intp),
    ("cut", np.uint8),
    ("missing_right", np.uint8),
]
NODE_DTYPE = np.dtype(
    [*_SPLIT_FIELDS, ("level", np.int32), ("left", np.intp)], align=True
)
# The best split for one ``node`` of a histogram. Its cut is NO_CUT if the node stays a leaf.
SPLIT_DTYPE = np.dtype(
    [*_SPLIT_FIELDS, ("node", np.intp), ("left_sums", complex)], align=True
)

_BYTES = np.arange(256, dtype=np.uint8)


class FeatureBundle(NamedTuple):
    """A group of features (``inputs``), their bin counts (``sizes``) and each row's joint bin index (``codes``)."""

    inputs: list[int]
    sizes: list[int]
    codes: np.ndarray


@dataclass(eq=False)
class CutPoints:
    """The ascending bin thresholds of each feature. Bin 0 holds missing values."""

    thresholds: Sequence[Sequence[float]]

    def __post_init__(self):
        if any(len(edges) > MAX_CUTS for edges in self.thresholds):
            raise ValueError(f"an input may have at most {MAX_CUTS} thresholds")
        # A histogram concatenates the bins of all features.
        num_bins = [len(edges) + 2 for edges in self.thresholds]
        self.starts = np.cumsum([0, *num_bins])
        self.input_of = np.repeat(np.arange(len(num_bins)), num_bins)

    @classmethod
    def of(
        cls, df: DataFrame, inputs: Sequence[str], max_cells: int = MAX_BINS
    ) -> Self:
        """Compute cut points, with one bin per value for low-cardinality features. Otherwise each frequent
        value gets its own bin, and the remaining rows, however few, are split into equal-frequency bins.
        """

        def find_runs_to_refine(_: int, column: SortedValues) -> list[Run]:
            target_size = _target_bin_size(
                np.array([run.rows for run in column.runs]), max_cells
            )
            return [
                run
                for run in column.runs
                if len(column.runs) < max_cells or run.rows > 2 * target_size
            ]

        sorted_columns = sorted_values(
            df,
            [sql.as_number(df, name) for name in inputs],
            find_runs_to_refine,
            fineness=16,
        )
        return cls(
            [
                [
                    column.runs[end].largest
                    for end in _find_bin_boundaries(column, max_cells)
                ]
                for column in sorted_columns
            ]
        )

    def cells(self, x: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with shape (features, rows)."""
        bins = np.empty(x.shape[::-1], dtype=np.uint8)
        for feature_bins, thresholds, values in zip(bins, self.thresholds, x.T):
            values = np.ascontiguousarray(values)
            np.multiply(
                _passed(thresholds, values) + np.uint8(1),
                ~np.isnan(values),
                out=feature_bins,
            )
        return bins

    def bundles(self, cells: np.ndarray) -> list[FeatureBundle]:
        """Pack all features into a few bundles, each with far fewer bin combinations than there are rows."""
        max_combinations = min(MAX_BUNDLE_BINS, cells.shape[1] // 16)
        sizes = np.diff(self.starts).tolist()
        bundles = []
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            bundle_idx = next(
                (
                    j
                    for j, bundle in enumerate(bundles)
                    if math.prod(bundle.sizes) * sizes[i] <= max_combinations
                ),
                None,
            )
            if bundle_idx is None:
                bundles.append(FeatureBundle([i], [sizes[i]], cells[i]))
            else:
                bundle = bundles[bundle_idx]
                codes = bundle.codes * np.uint16(sizes[i]) + cells[i]
                bundles[bundle_idx] = FeatureBundle(
                    [*bundle.inputs, i], [*bundle.sizes, sizes[i]], codes
                )
        return bundles


def _passed(thresholds: Sequence[float], values: np.ndarray) -> np.ndarray:
    """Count the thresholds below each value, using a vectorized search that avoids branch mispredictions.

    Up to fifteen evenly spaced thresholds are compared with the whole column, followed by a binary search.
    """
    stride = 1 << max(len(thresholds).bit_length() - 4, 0)
    padded = np.append(thresholds, np.full(stride, np.inf))
    counts = np.zeros(len(values), dtype=np.uint8)
    for threshold in padded[stride - 1 : len(thresholds) : stride]:
        counts += (values > threshold).view(np.uint8)
    counts *= np.uint8(stride)
    while stride := stride // 2:
        counts += (values > padded[stride - 1 :].take(counts)).view(
            np.uint8
        ) * np.uint8(stride)
    return counts


def _target_bin_size(rows: np.ndarray, cells: int) -> float:
    """Return the target row count per bin, given that a run larger than the target occupies only one bin."""
    descending = np.sort(rows)[::-1]
    remaining = (descending.sum() - descending.cumsum() + descending)[:cells]
    return float((remaining / (cells - np.arange(len(remaining)))).min())


def _find_bin_boundaries(column: SortedValues, cells: int) -> Sequence[int]:
    """Return the index of the last run in each bin, excluding the final bin."""
    row_counts = np.array([run.rows for run in column.runs])
    if len(row_counts) <= cells:
        return range(len(row_counts) - 1)
    largest = np.argsort(-row_counts, kind="stable")[: cells // 4]
    heavy_hitters = largest[
        row_counts[largest] > 2 * _target_bin_size(row_counts, cells)
    ]
    ends = {*(heavy_hitters - 1), *heavy_hitters} - {-1, len(row_counts) - 1}
    row_counts[heavy_hitters], free_bins = 0, cells - len(ends)
    cumulative = np.minimum(
        row_counts, _target_bin_size(row_counts, free_bins)
    ).cumsum()
    return sorted(
        {
            *ends,
            *np.searchsorted(
                cumulative, cumulative[-1] * np.arange(1, free_bins) / free_bins
            ),
        }
        - {len(row_counts) - 1}
    )


@dataclass(frozen=True)
class SplitCriterion:
    """Criterion for scoring splits. The gain is the reduction in squared error, which corresponds to Gini
    impurity for 0/1 labels and to the second-order gain with penalty ``l2`` for gradients.
    """

    l2: float = 0.0
    min_child_weight: float = 0.0
    min_gain: float = -np.inf

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Return a node's score as a leaf. A split's gain is the sum of the child scores minus the parent's."""
        return sums.real * sums.real / (np.maximum(sums.imag, EPSILON) + self.l2)


@dataclass(frozen=True)
class ImpurityCriterion(SplitCriterion):
    """Reduction in Gini impurity or ``entropy``, computed from bad and total row counts with a weight on bad rows."""

    bad_weight: float = 1
    entropy: bool = False

    def merit(self, sums: np.ndarray) -> np.ndarray:
        bad = self.bad_weight * sums.real
        good = sums.imag - sums.real
        if self.entropy:
            return _x_log_x(bad) + _x_log_x(good) - _x_log_x(bad + good)
        return bad * bad / np.maximum(bad + good, EPSILON)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, EPSILON))


def init_tree() -> np.ndarray:
    """Create a tree with only a root node."""
    root = np.zeros(1, dtype=NODE_DTYPE)
    root["cut"] = NO_CUT
    return root


def leaves(tree: np.ndarray) -> np.ndarray:
    return np.flatnonzero(tree["cut"] == NO_CUT)


def truncate_tree(tree: np.ndarray, depth: int) -> np.ndarray:
    """Return the tree without the nodes deeper than ``depth``."""
    if tree["level"][-1] <= depth:
        return tree
    pruned = tree[tree["level"] <= depth]
    leaf_idx = np.flatnonzero(pruned["level"] == depth)
    (
        pruned["left"][leaf_idx],
        pruned["cut"][leaf_idx],
        pruned["missing_right"][leaf_idx],
        pruned["gain"][leaf_idx],
    ) = (leaf_idx, NO_CUT, 0, 0)
    return pruned


def descend(
    tree: np.ndarray, cells: np.ndarray, rows: np.ndarray | None = None
) -> np.ndarray:
    """Return the leaf index of every row, or only of ``rows`` if given."""
    # In uint8, 0 - 1 wraps to 255, so subtracting ``missing_right`` puts missing values above every cut.
    left, shift = tree["left"], tree["missing_right"]
    cut = tree["cut"] - shift
    depth = tree["level"][-1]
    num_rows = cells.shape[1] if rows is None else len(rows)
    vectorized_levels = _count_vectorized_levels(num_rows)
    nodes = (
        _subtree_labels(tree, 0, vectorized_levels, cells, _BYTES)
        if depth
        else np.zeros(cells.shape[1], dtype=np.uint8)
    )
    nodes = (nodes if rows is None else nodes.take(rows)).astype(np.intp)
    if depth > vectorized_levels:
        rows = np.arange(num_rows) if rows is None else rows
        flat_bins = cells.ravel()
        starts = tree["input"] * cells.shape[1]
        for _ in range(vectorized_levels, depth):
            nodes = left.take(nodes) + (
                flat_bins.take(starts.take(nodes) + rows) - shift.take(nodes)
                > cut.take(nodes)
            )
    return nodes


def leaf_labels(tree: np.ndarray, labels: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the label of each row's leaf. Shallow trees with uint8 labels skip the per-row node lookup."""
    if labels.dtype == np.uint8 and 0 < tree["level"][-1] <= _count_vectorized_levels(
        cells.shape[1]
    ):
        return _subtree_labels(tree, 0, MAX_VECTORIZED_LEVELS, cells, labels)
    return labels.take(descend(tree, cells))


def build_leaf_lookups(
    stages: Sequence[tuple[np.ndarray, np.ndarray]], cells: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build lookup tables of leaf values, and each row's index into them, from (tree, node values) pairs.

    Trees share a table as long as the index of their leaf combinations fits in a byte.
    """
    lookups = []
    for tree, values in stages:
        leaf_idx = leaves(tree)
        labels = np.zeros(len(tree), dtype=np.intp)
        can_merge = lookups and len(lookups[-1][0]) * len(leaf_idx) <= len(_BYTES)
        table, indices = lookups.pop() if can_merge else (np.zeros(1), None)
        labels[leaf_idx] = np.arange(len(leaf_idx)) * len(table)
        offsets = leaf_labels(
            tree, labels.astype(np.min_scalar_type(labels.max())), cells
        )
        lookups.append(
            (
                np.add.outer(values[leaf_idx], table).ravel(),
                indices + offsets if can_merge else offsets,
            )
        )
    return lookups


def _count_vectorized_levels(rows: int) -> int:
    return min(
        max((rows // ROWS_PER_VECTORIZED_NODE).bit_length(), 1), MAX_VECTORIZED_LEVELS
    )


def _subtree_labels(
    tree: np.ndarray, node: int, levels: int, cells: np.ndarray, labels: np.ndarray
) -> np.ndarray | np.uint8:
    """Return the label of the node each row reaches ``levels`` below ``node``. Any uint8 wraparound cancels out."""
    _, _, feature_idx, cut, shift, _, left = tree.item(node)
    if levels == 0 or cut == NO_CUT:
        return labels[node]
    goes_right = (
        cells[feature_idx] - np.uint8(1) >= cut if shift else cells[feature_idx] > cut
    )
    left_labels, right_labels = (
        _subtree_labels(tree, child, levels - 1, cells, labels)
        for child in (left, left + 1)
    )
    row_labels = goes_right.view(np.uint8)
    row_labels *= np.subtract(right_labels, left_labels)
    row_labels += left_labels
    return row_labels


def sum_leaf_values(
    models: Iterable[
        tuple[CutPoints, float, Sequence[tuple[np.ndarray, Callable[[], np.ndarray]]]]
    ],
    x: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each (cuts, base score, trees with node values) model, yield the base score plus each row's leaf values.

    Models with the same cuts share the binned data, and a model that extends an earlier one evaluates only its new trees.
    """
    get_bins = cache(lambda cuts: cuts.cells(x))
    prefix_cache = {}
    for cuts, base_score, stages in models:
        tree_ids = [id(tree) for tree, _ in stages]
        cache_key = cuts, base_score, *tree_ids[:1]
        cached_ids, total = prefix_cache.get(cache_key, ([], base_score))
        if cached_ids != tree_ids[: len(cached_ids)]:
            cached_ids, total = [], base_score
        total = np.full(len(x), total, dtype=float)
        for tree, get_values in stages[len(cached_ids) :]:
            total += get_values().take(descend(tree, get_bins(cuts)))
        prefix_cache[cache_key] = tree_ids, total
        yield total


def find_rows_in_leaves(
    tree: np.ndarray, nodes: np.ndarray, cells: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``rows`` that reach one of the leaves in ``nodes``, and the index in ``nodes`` of each row's leaf."""
    node_slots = np.full(len(tree), -1)
    node_slots[nodes] = np.arange(len(nodes))
    row_slots = node_slots.take(descend(tree, cells, rows))
    matched = np.flatnonzero(row_slots >= 0)
    return rows.take(matched), row_slots.take(matched)


def histogram(
    tree: np.ndarray,
    nodes: np.ndarray,
    cells: np.ndarray,
    rows: np.ndarray,
    get_stats: Callable[[np.ndarray], np.ndarray],
    cuts: CutPoints,
    inputs: Sequence[int],
    bundles: Sequence[FeatureBundle],
) -> np.ndarray:
    """Sum the statistics of ``rows`` per leaf in ``nodes`` and bin of ``inputs``."""
    rows, row_slots = find_rows_in_leaves(tree, nodes, cells, rows)
    return sum_by_bin(
        cells, rows, row_slots, len(nodes), get_stats(rows), cuts, inputs, bundles
    )


def sum_by_bin(
    cells: np.ndarray,
    rows: np.ndarray,
    row_slots: np.ndarray,
    lines: int,
    stats: np.ndarray,
    cuts: CutPoints,
    inputs: Sequence[int],
    bundles: Sequence[FeatureBundle],
    accumulator: np.ndarray | None = None,
) -> np.ndarray:
    """Sum the ``stats`` of ``rows``, grouped by ``row_slots`` and bin of ``inputs``, using the feature ``bundles``.

    Pass ``accumulator`` to add to earlier sums in place, which avoids allocating and merging a histogram per block.
    """
    total_bins = cuts.starts[-1]
    selected = set(inputs)
    sums = (
        np.zeros((lines, total_bins), dtype=stats.dtype)
        if accumulator is None
        else accumulator
    )
    offset = row_slots * total_bins
    for bundle in bundles:
        features = selected.intersection(bundle.inputs)
        combinations = math.prod(bundle.sizes)
        if len(features) < 2 or lines * combinations > len(rows):
            for i in features:
                np.add.at(
                    sums.ravel()[cuts.starts[i] :], offset + cells[i].take(rows), stats
                )
            continue
        joint = np.zeros(lines * combinations, dtype=stats.dtype)
        flat_idx = row_slots * combinations
        flat_idx += bundle.codes.take(rows)
        np.add.at(joint, flat_idx, stats)
        for i, size in zip(bundle.inputs, bundle.sizes):
            joint = joint.reshape(lines, size, -1)
            if i in features:
                sums[:, cuts.starts[i] : cuts.starts[i + 1]] += np.einsum(
                    "lcr->lc", joint
                )
            joint = np.einsum("lcr->lr", joint)
    return sums


def best_splits(
    flat_idx: np.ndarray, sums: np.ndarray, cuts: CutPoints, criterion: SplitCriterion
) -> np.ndarray:
    """Return a :data:`SPLIT_DTYPE` record per non-empty node, given a histogram's ``sums`` at its non-empty ``flat_idx``.

    Missing values go to the side with the higher gain. Ties go to the first feature, the lowest cut and the left side.
    """
    node, bin_idx = np.divmod(flat_idx, cuts.starts[-1])
    feature_idx = cuts.input_of[bin_idx]
    bin_idx -= cuts.starts[feature_idx]
    starts, sizes = _find_runs(node * len(cuts.thresholds) + feature_idx)
    cumulative = sums.cumsum()
    left = cumulative - np.repeat(cumulative[starts] - sums[starts], sizes)
    totals = left[starts + sizes - 1]
    total = np.repeat(totals, sizes)
    parent_score = np.repeat(criterion.merit(totals), sizes)

    def compute_gains(left_sums: np.ndarray, idx: np.ndarray | slice) -> np.ndarray:
        right_sums = total[idx] - left_sums
        min_weight = np.minimum(left_sums.imag, right_sums.imag)
        is_valid = (min_weight > 1e3 * EPSILON * total[idx].imag) & (
            min_weight >= criterion.min_child_weight
        )
        return np.where(
            is_valid,
            criterion.merit(left_sums)
            + criterion.merit(right_sums)
            - parent_score[idx],
            -np.inf,
        )

    gains = compute_gains(left, slice(None))
    missing_right = np.zeros(len(flat_idx), dtype=np.uint8)
    tolerance = EPSILON * (np.abs(parent_score) + np.maximum(gains, 0))
    if (has_missing := bin_idx[starts] == 0).any():
        idx = np.flatnonzero(np.repeat(has_missing, sizes))
        non_missing = left[idx] - np.repeat(
            sums[starts[has_missing]], sizes[has_missing]
        )
        alt_gains = compute_gains(non_missing, idx)
        better = alt_gains > gains[idx] + tolerance[idx]
        left[idx[better]], gains[idx[better]], missing_right[idx[better]] = (
            non_missing[better],
            alt_gains[better],
            1,
        )

    starts, sizes = _find_runs(node)
    tied = np.flatnonzero(
        gains + tolerance >= np.repeat(np.maximum.reduceat(gains, starts), sizes)
    )
    best = tied[np.searchsorted(tied, starts)]
    gain = np.where(np.abs(gains[best]) > tolerance[best], gains[best], 0)
    splits = np.zeros(len(best), dtype=SPLIT_DTYPE)
    splits["node"], splits["sums"], splits["left_sums"], splits["cut"] = (
        node[best],
        total[best],
        left[best],
        NO_CUT,
    )
    should_split = gain > criterion.min_gain
    for field, values in (
        ("input", feature_idx),
        ("cut", bin_idx),
        ("missing_right", missing_right),
    ):
        splits[field][should_split] = values[best[should_split]]
    splits["gain"][should_split] = gain[should_split]
    return splits


def _find_runs(sorted_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values in a sorted array of small integers."""
    sizes = np.bincount(sorted_ids)
    sizes = sizes[sizes > 0]
    return sizes.cumsum() - sizes, sizes


def apply_splits(tree: np.ndarray, nodes: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return a new tree with ``splits`` applied to the given ``nodes`` of its last level."""
    accepted = splits[splits["cut"] != NO_CUT]
    new_tree = np.zeros(len(tree) + 2 * len(accepted), dtype=NODE_DTYPE)
    new_tree[: len(tree)] = tree
    for field, _ in _SPLIT_FIELDS:
        new_tree[field][nodes[splits["node"]]] = splits[field]
    parents = nodes[accepted["node"]]
    children = new_tree[len(tree) :]
    new_tree["left"][parents] = np.arange(len(tree), len(new_tree), 2)
    children["sums"][0::2], children["sums"][1::2] = (
        accepted["left_sums"],
        accepted["sums"] - accepted["left_sums"],
    )
    children["level"] = np.repeat(tree["level"][parents] + 1, 2)
    children["left"], children["cut"] = np.arange(len(tree), len(new_tree)), NO_CUT
    return new_tree


def split_leaves(
    tree: np.ndarray,
    nodes: np.ndarray,
    sums: np.ndarray,
    cuts: CutPoints,
    criterion: SplitCriterion,
) -> np.ndarray:
    """Return a new tree with each of ``nodes`` split at its best cut, given their :func:`histogram`."""
    flat_idx = np.flatnonzero(sums.imag > 0)
    return apply_splits(
        tree, nodes, best_splits(flat_idx, sums.take(flat_idx), cuts, criterion)
    )


def find_impure_nodes(tree: np.ndarray, level: int, min_rows: float = 0) -> np.ndarray:
    """Return a classification tree's nodes at ``level`` with both classes and at least ``min_rows``, or the root at level 0."""
    bad_counts = tree["sums"].real
    row_counts = tree["sums"].imag
    return np.flatnonzero(
        (tree["level"] == level)
        & (
            (level == 0)
            | (bad_counts > 0) & (bad_counts < row_counts) & (row_counts >= min_rows)
        )
    )


def fit_gini_tree(blocks: RowBlocks, cuts: CutPoints, depth: int) -> np.ndarray:
    """Fit a classification tree in one pass per level. Every impure node is split, even if the gain is zero."""

    def build_block_histogram(
        tree: np.ndarray, nodes: np.ndarray, block: Block
    ) -> np.ndarray:
        rows = np.arange(len(block.y))
        inputs = range(len(cuts.thresholds))
        bins = cuts.cells(block.x)
        return histogram(
            tree,
            nodes,
            bins,
            rows,
            (block.y + 1j).take,
            cuts,
            inputs,
            cuts.bundles(bins),
        )

    tree = init_tree()
    for level in range(depth):
        if len(nodes := find_impure_nodes(tree, level)):
            tree = split_leaves(
                tree,
                nodes,
                blocks.total(partial(build_block_histogram, tree, nodes)),
                cuts,
                SplitCriterion(),
            )
    return tree
