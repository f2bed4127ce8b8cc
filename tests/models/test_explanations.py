"""Test feature effects against hand-computed values and per-node mean predictions."""

import re

import numpy as np
import pytest

from oddsmith.models import boosting, trees
from oddsmith.models.explanations import Explainer, summarize_effects
from oddsmith.models.rules import RuleTable
from oddsmith.models.search import Trial
from tests.helpers import physical_plan, collect_sorted_rows
from tests.models.conftest import FEATURE_COLUMNS

RULE_SCHEMA = "tree_no int, node_no int, feature string, threshold double, missing_left boolean, leaf_value double"


def make_explainer(table, rules):
    return Explainer.from_table(
        table(f"{RULE_SCHEMA}, good int", rules).selectExpr("*", "0 AS bad")
    )


def test_effects_match_changes_in_node_mean_along_decision_path(gappy):
    (model,) = boosting.second_order_boosting(gappy.cuts, trees=4, depth=3)(
        gappy.blocks, [Trial({})]
    )
    bins = gappy.cuts.cells(gappy.x)
    expected = np.zeros(gappy.x.shape)
    row_indices = np.arange(len(gappy.y))
    for tree, values in model.stages:
        nodes = [
            trees.descend(trees.truncate_tree(tree, depth), bins) for depth in range(4)
        ]
        means = [
            np.bincount(node_ids, values[nodes[-1]])[node_ids]
            / np.bincount(node_ids)[node_ids]
            for node_ids in nodes
        ]
        for node_ids, delta in zip(nodes, np.diff(means, axis=0)):
            expected[row_indices, tree["input"][node_ids]] += delta

    explainer = Explainer.from_table(
        RuleTable.of_boosted(model, FEATURE_COLUMNS).with_counts(gappy.rows)
    )
    explained = explainer.explain(gappy.rows, "margin")
    assert not re.search("Python|Exchange", physical_plan(explained))
    results = sorted(explained.select("id", "margin", "effects").collect())
    effects = [
        [dict(row.effects).get(name, 0) for name in FEATURE_COLUMNS] for row in results
    ]
    np.testing.assert_allclose(effects, expected, atol=1e-12)
    np.testing.assert_allclose(
        [row.margin for row in results], model.margin(gappy.x), atol=1e-12
    )
    assert explainer.baseline == pytest.approx(model.margin(gappy.x).mean())


def test_reason_codes_handle_ties_missing_values_and_dotted_column_names(table):
    splits = [(1, 1, "z", 0.0, True, None, 4), (1, 3, "a.b", 0.0, False, None, 2)]
    leaves = [
        (1, node_no, None, None, None, value, count)
        for node_no, value, count in ((2, 0, 2), (6, 2, 1), (7, 6, 1))
    ]
    df = table(
        "id int, z double, `a.b` int",
        [(0, float("nan"), 1), (1, 1, 0), (2, 1, None), (3, None, None)],
    )
    explained = make_explainer(table, splits + leaves).explain(df, "risk")
    assert sorted(
        explained.selectExpr("id", "risk", "effects.effect", "reasons").collect()
    ) == [
        (0, 0, [0, -2], []),
        (1, 2, [-2, 2], ["z"]),
        (2, 6, [2, 2], ["a.b", "z"]),
        (3, 0, [0, -2], []),
    ]
    assert collect_sorted_rows(summarize_effects(explained)) == [
        ("a.b", 0, 1, -2, 2, 1),
        ("z", 0, 2, -2, 2, 1),
    ]


def test_rules_without_splits_produce_no_effects(table):
    explained = make_explainer(table, [(1, 1, None, None, None, 0.5, 9)]).explain(
        table("id int", [(1,)]), "risk"
    )
    assert (
        explained.collect() == [(1, [], 0.5, [])]
        and summarize_effects(explained).isEmpty()
    )
