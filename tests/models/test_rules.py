"""Test that trees compiled to Spark expressions match their NumPy predictions."""

import re

import numpy as np
import pytest

from oddsmith.models import boosting, ensembles, trees
from oddsmith.models.forest import ForestLearner
from oddsmith.models.rules import MIN_THRESHOLD, Rule, RuleTable
from oddsmith.models.search import Trial
from tests.helpers import physical_plan, collect_sorted_rows
from tests.models.conftest import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def boosted(gappy):
    return boosting.second_order_boosting(gappy.cuts, trees=5, depth=3)(
        gappy.blocks, [Trial({})]
    )[0]


def compute_total_scores(rules, rows):
    scored_df = rules.with_total(rows, "total")
    assert scored_df.columns == [*rows.columns, "total"] and not re.search(
        "Python|Exchange", physical_plan(scored_df)
    )
    return [total for _, total in collect_sorted_rows(scored_df, "id", "total")]


def test_reloaded_rules_match_large_ensemble_margins_with_null_and_nan(
    spark, gappy, boosted
):
    large_model = boosting.BoostedTrees(
        boosted.cuts, boosted.start, boosted.stages * 60
    )
    rules = RuleTable.from_table(
        RuleTable.of_boosted(large_model, FEATURE_COLUMNS).to_table(spark)
    )
    df = gappy.rows.selectExpr("* EXCEPT (a)", "if(id % 2 = 0, nanvl(a, NULL), a) AS a")
    np.testing.assert_allclose(
        compute_total_scores(rules, df), large_model.margin(gappy.x), atol=1e-11
    )


def test_forest_rules_match_model_probabilities(gappy):
    learner = ForestLearner(gappy.rows, FEATURE_COLUMNS, "id", gappy.cuts)
    (model,) = learner(None, [Trial({"trees": 3, "depth": 2, "bad_weight": 2})])
    np.testing.assert_allclose(
        compute_total_scores(RuleTable.of_forest(model, FEATURE_COLUMNS), gappy.rows),
        model.probability(gappy.x),
    )


def test_leaf_model_scores_match_dense_one_hot_encoding(sample):
    model = ensembles.fit_leaf_model(sample.blocks, sample.cuts)
    df = sample.rows.selectExpr(
        "* EXCEPT (a)",
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE a END AS a",
    )
    scored_df = model.score(df, FEATURE_COLUMNS)
    x = sample.x[2:]
    _, leaves, p_bad = zip(*collect_sorted_rows(scored_df, "id", "leaves", "p_bad"))
    assert leaves[:2] == p_bad[:2] == (None, None) and not re.search(
        "Python|Exchange", physical_plan(scored_df)
    )
    np.testing.assert_array_equal(leaves[2:], model.trees.leaf_numbers(x))
    np.testing.assert_allclose(
        p_bad[2:],
        model.top.model.probability(np.hstack([x, model.trees.leaf_indicators(x)])),
    )


def test_class_counts_match_rows_reaching_each_node(gappy, boosted):
    node_counts = (
        RuleTable.of_boosted(boosted, FEATURE_COLUMNS)
        .with_counts(gappy.rows)
        .toPandas()
    )
    for (tree_no, level), nodes in node_counts.groupby(
        ["tree_no", np.log2(node_counts.node_no).astype(int)]
    ):
        tree = boosted.stages[tree_no - 1][0]
        row_nodes = trees.descend(
            trees.truncate_tree(tree, level), gappy.cuts.cells(gappy.x)
        )
        labels = [
            gappy.y[row_nodes == node]
            for node in np.flatnonzero(tree["level"] == level)
        ]
        assert sorted(zip(nodes.good, nodes.bad)) == sorted(
            ((y == 0).sum(), y.sum()) for y in labels
        )


def test_hand_written_rules_support_dotted_column_name(table):
    missing_split = {
        (1, 1): Rule("a.b", MIN_THRESHOLD, True),
        (1, 2): Rule(leaf_value=1.0),
        (1, 3): Rule(leaf_value=2.0),
    }
    threshold_split = {
        (2, 1): Rule("a.b", 5.0, False),
        (2, 2): Rule(leaf_value=10.0),
        (2, 3): Rule(leaf_value=20.0),
    }
    rules = RuleTable(
        missing_split | threshold_split | {(3, 1): Rule(leaf_value=100.0)}
    )
    assert compute_total_scores(
        rules, table("id int, `a.b` int", [(0, None), (1, -9), (2, 5), (3, 6)])
    ) == [121, 112, 112, 122]
