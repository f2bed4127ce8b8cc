"""Test that packed histograms match row-by-row aggregation while using fewer scans."""

import numpy as np
import pytest

from oddsmith.models import boosting, trees
from oddsmith.models.histograms import PACK_CELLS, BlockCells
from oddsmith.models.trees import CutPoints
from oddsmith.operators.blocks import Block

LEVELS = (254, 2, 3, 1, 5, 4, 9, 2, 6, 6, 40)
ROWS = 60_000
CUT_POINTS = CutPoints([list(range(num_levels - 1)) for num_levels in LEVELS])


@pytest.fixture(scope="module")
def cells():
    rng = np.random.default_rng(0)
    x = rng.integers(LEVELS, size=(ROWS, len(LEVELS))).astype(float)
    x[::7, [0, 4]] = np.nan
    return CUT_POINTS.cells(x)


@pytest.mark.parametrize(
    "lines, step", [(1, None), (2, None), (3, 2), (300, 1), (2, 1_000), (1, ROWS)]
)
def test_packed_sums_match_per_feature_sums(cells, lines, step):
    rng = np.random.default_rng(1)
    features = [0, 1, 3, 4, 6, 7, 9, 10]
    row_idx = np.arange(ROWS)[step::step]
    histogram_idx = rng.integers(lines + (step is None), size=len(row_idx))
    stats = rng.integers(9, size=(2, len(row_idx)))
    expected = np.zeros((lines + 1, CUT_POINTS.starts[-1]), dtype=complex)
    for i in features:
        np.add.at(
            expected,
            (histogram_idx, CUT_POINTS.starts[i] + cells[i, row_idx].astype(int)),
            stats[0] + 1j * stats[1],
        )
    sums = BlockCells(CUT_POINTS, cells).sums(
        row_idx if step else None, histogram_idx, lines, stats, features
    )
    np.testing.assert_array_equal(sums, expected[:lines])


def test_large_blocks_need_fewer_scans(cells):
    assert (
        len(BlockCells(CUT_POINTS, cells).packed(PACK_CELLS[-1]))
        == 3
        < len(CUT_POINTS.bundles(cells))
    )


@pytest.mark.parametrize("depth", [0, 2, 9])
def test_merged_leaf_lookups_match_sum_of_individual_trees(cells, depth):
    rng = np.random.default_rng(2)
    stages = []
    features = range(len(LEVELS))
    for _ in range(5):
        tree = trees.init_tree()
        stats = rng.normal(size=ROWS) + 1j
        for level in range(depth):
            nodes = np.flatnonzero(tree["level"] == level)
            sums = trees.histogram(
                tree,
                nodes,
                cells,
                np.arange(ROWS),
                stats.take,
                CUT_POINTS,
                features,
                CUT_POINTS.bundles(cells),
            )
            tree = trees.split_leaves(
                tree, nodes, sums, CUT_POINTS, trees.SplitCriterion(min_child_weight=50)
            )
        stages.append((tree, rng.normal(size=len(tree))))
    lookups = trees.build_leaf_lookups(stages, cells)
    expected = boosting._add_stages(np.zeros(ROWS), stages, cells)
    np.testing.assert_allclose(
        sum(table[indices] for table, indices in lookups), expected, atol=1e-12
    )
    assert depth > 2 or len(lookups) <= 2


@pytest.mark.parametrize("share", [0, 0.15, 0.8, 1])
def test_row_sampling_matches_thresholded_uniform_values(share):
    row_hashes = np.random.default_rng(3).integers(2**64, size=ROWS, dtype=np.uint64)
    block = Block(row_hashes, row_hashes, row_hashes, row_hashes)
    np.testing.assert_array_equal(
        block.drawn(12_345, share), block.uniform(12_345) < share
    )
