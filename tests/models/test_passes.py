"""Test that the optimisations that speed up training passes do not change the results."""

import gc

import numpy as np

from oddsmith.models import boosting, linear
from oddsmith.models.search import Trial
from oddsmith.models.trees import CutPoints
from oddsmith.operators.blocks import Block, RowBlocks
from oddsmith.session import get_checkpoint_dir, ship_package
from tests.models.conftest import FEATURE_COLUMNS


def test_boosting_caps_task_count_on_many_partitions_without_changing_model(
    spark, sample, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    task_counts = []
    original_total = RowBlocks.total
    learner = boosting.BoostingLearner(sample.cuts, trees=2, depth=2)
    (expected,) = learner(sample.blocks, [Trial({})])

    def record_task_count(blocks, summarise):
        task_counts.append(blocks._rdd.getNumPartitions())
        return original_total(blocks, summarise)

    monkeypatch.setattr(RowBlocks, "total", record_task_count)
    repartitioned = RowBlocks.of(
        sample.rows.repartition(3 * cores), FEATURE_COLUMNS, "is_bad", "fold", "id"
    )
    (model,) = learner(repartitioned, [Trial({})])
    assert set(task_counts) == {2 * cores}
    np.testing.assert_allclose(
        model.margin(sample.x), expected.margin(sample.x), atol=1e-9
    )


def test_vectorised_log_loss_is_accurate_for_extreme_margins(monkeypatch):
    margin = np.array([-900, -40, -1, 0, 1e-9, 3, 40, 900])
    y = np.array([1, 0, 1, 0, 1, 1, 0, 0])
    expected = np.logaddexp(0, margin) - y * margin
    monkeypatch.setattr(np, "logaddexp", None)
    np.testing.assert_allclose(linear.log_loss(margin, y)[0], expected, rtol=1e-14)


def test_gc_freeze_applies_to_workers_but_not_driver(sample):
    driver_freeze_count = gc.get_freeze_count()
    assert sample.blocks.reduce(lambda _: gc.get_freeze_count(), min) > 20_000
    assert gc.get_freeze_count() <= driver_freeze_count


def test_boosting_rebalances_skewed_partitions_across_all_cores(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_sizes = []
    original_total = RowBlocks.total

    def generate_blocks(partition_id):
        rng = np.random.default_rng(partition_id)
        for x in rng.normal(size=(2 * cores * (1 + partition_id % 3), 20, 1)):
            yield Block(
                x,
                (x[:, 0] > 0).astype(float),
                np.zeros(20, dtype=int),
                np.ones(20, dtype=np.uint64),
            )

    def record_partition_sizes(blocks, summarise):
        partition_sizes.append(
            blocks._rdd.mapPartitions(
                lambda partition: [sum(len(block.y) for block in partition)]
            ).collect()
        )
        return original_total(blocks, summarise)

    get_checkpoint_dir(spark)
    ship_package(spark)
    monkeypatch.setattr(RowBlocks, "total", record_partition_sizes)
    skewed_blocks = RowBlocks(
        spark.sparkContext.parallelize(range(cores + 1), cores + 1).flatMap(
            generate_blocks
        ),
        width=1,
    )
    (model,) = boosting.BoostingLearner(
        CutPoints([[-1, 0, 1]]), trees=1, depth=1, rate=1
    )(skewed_blocks, [Trial({})])
    assert partition_sizes == 2 * [
        2
        * cores
        * [20 * sum(1 + partition_id % 3 for partition_id in range(cores + 1))]
    ]
    assert (model.margin(np.array([[-0.5], [0.5]])) > 0).tolist() == [False, True]


def test_non_binary_labels_are_preserved(table):
    df = table(
        "x double, y double",
        [(0.0, 0.0), (1.0, 1.0), (2.0, 300.5), (3.0, -2.0)],
        partitions=4,
    )
    learner = boosting.BoostingLearner(
        CutPoints([[0, 1, 2]]), boosting.SQUARED_ERROR, trees=1, depth=3, rate=1
    )
    (model,) = learner(RowBlocks.of(df, ["x"], "y"), [Trial({})])
    np.testing.assert_allclose(
        model.margin(np.arange(4.0)[:, None]), [0, 1, 300.5, -2], atol=1e-4
    )
