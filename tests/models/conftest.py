from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import DataFrame

from oddsmith.models.trees import CutPoints
from oddsmith.operators.blocks import RowBlocks

FEATURE_COLUMNS = ["a", "b", "c", "flat"]


class TrainingSample(NamedTuple):
    """Training data in NumPy and Spark form, with risk depending on ``a`` and the interaction ``b * c``."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    rows: DataFrame
    blocks: RowBlocks
    cuts: CutPoints


def _make_sample(table, x, y):
    fold = np.arange(len(y)) % 3 + 1
    df = table(
        "id int, is_bad int, fold int, a double, b double, c double, flat double",
        zip(range(len(y)), y, fold, *x.T),
    )
    with RowBlocks.of(df, FEATURE_COLUMNS, "is_bad", "fold", "id") as blocks:
        yield TrainingSample(x, y, fold, df, blocks, CutPoints.of(df, FEATURE_COLUMNS))


@pytest.fixture(scope="package")
def sample(table):
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [(4 * rng.normal(size=(1500, 3))).round().clip(-9, 9) / 4, np.ones(1500)]
    )
    y = (x[:, 0] + 2 * x[:, 1] * x[:, 2] + rng.logistic(size=1500) > 1).astype(int)
    yield from _make_sample(table, x, y)


@pytest.fixture(scope="package")
def gappy(table):
    """Yield a sample whose risk increases with ``a`` and ``b``, with some high ``a`` and low ``b`` values missing."""
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.integers(-4, 5, size=(900, 3)), np.full(900, np.nan)])
    y = (x[:, 0] + x[:, 1] + 2 * rng.logistic(size=900) > 1).astype(int)
    x[:, :2][(x[:, :2] * [1, -1] > 1) & (rng.random((900, 2)) < 0.5)] = np.nan
    yield from _make_sample(table, x, y)
