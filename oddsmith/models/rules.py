"""Trees as a table of rules on named columns, which Spark evaluates as one expression without a Python worker."""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.functions.evidence import CLASS_COUNTS
from oddsmith.models.boosting import BoostedTrees, Stage
from oddsmith.models.forest import Forest
from oddsmith.models.trees import NO_CUT, CutPoints
from oddsmith.operators.frames import create_local_df, with_sql

# The threshold of a split that only separates missing from non-missing values.
MIN_THRESHOLD = -sys.float_info.max

_RULES_SCHEMA = "tree_no int, node_no int, feature string, threshold double, missing_left boolean, leaf_value double"


class Rule(NamedTuple):
    """A tree node: either a split that sends rows with ``feature <= threshold`` left, or a leaf with a value."""

    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class RuleTable:
    """Rules keyed by 1-based tree and node number. Node k has left child 2k and right child 2k + 1."""

    rules: Mapping[tuple[int, int], Rule]

    @classmethod
    def of_boosted(cls, model: BoostedTrees, inputs: Sequence[str]) -> Self:
        """Build rules whose leaf values sum to the model's margin. The first tree's leaves include the base margin."""
        stages = [
            (tree, values + model.start * (i == 0))
            for i, (tree, values) in enumerate(model.stages)
        ]
        return cls(dict(_enumerate_rules(stages, model.cuts, inputs)))

    @classmethod
    def of_forest(cls, model: Forest, inputs: Sequence[str]) -> Self:
        """Build rules whose leaf values sum to the model's probability."""
        stages = [
            (tree, model.bad_shares(tree) / len(model.trees)) for tree in model.trees
        ]
        return cls(dict(_enumerate_rules(stages, model.cuts, inputs)))

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> Self:
        rows = rules_df.select("tree_no", "node_no", *Rule._fields).collect()
        return cls(
            {(tree_no, node_no): Rule(*rule) for tree_no, node_no, *rule in rows}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            [(*key, *self.rules[key]) for key in sorted(self.rules)],
            _RULES_SCHEMA,
        )

    def with_counts(self, labelled_df: DataFrame) -> DataFrame:
        """Return the rule table with each node's ``good`` and ``bad`` row counts, computed in one scan."""
        leaves_df = self.evaluate(
            labelled_df, "_leaves", sql.array(self.by_leaf(lambda _, node_no: node_no))
        )
        leaf_groups = leaves_df.selectExpr(
            "is_bad", "posexplode(_leaves) AS (place, leaf)"
        ).groupBy("place", "leaf")
        path_to_root = (
            "transform(sequence(0, length(bin(leaf)) - 1), up -> shiftright(leaf, up))"
        )
        paths_df = leaf_groups.agg(*map(F.expr, CLASS_COUNTS)).selectExpr(
            "*", f"explode({path_to_root}) AS node_no"
        )
        totals = [F.sum(label).alias(label) for label in ("good", "bad")]
        counts_df = paths_df.groupBy(F.expr("place + 1 AS tree_no"), "node_no").agg(
            *totals
        )
        joined_df = self.to_table(labelled_df.sparkSession).join(
            counts_df, ["tree_no", "node_no"], "left"
        )
        return joined_df.fillna(0, ["good", "bad"])

    def with_total(self, df: DataFrame, name: str) -> DataFrame:
        """Add the sum of each row's leaf values to a batch or streaming DataFrame. Null and NaN count as missing."""
        return self.evaluate(
            df,
            name,
            sql.total(self.by_leaf(lambda *leaf_key: self.rules[leaf_key].leaf_value)),
        )

    @property
    def features(self) -> list[str]:
        """The sorted names of the features used in splits."""
        return sorted({rule.feature for rule in self.rules.values()} - {None})

    @cached_property
    def _columns(self) -> dict[str, str]:
        """The name of each feature's temporary numeric column."""
        return {feature: f"_number_{i}" for i, feature in enumerate(self.features)}

    def by_leaf(self, get_leaf_value: Callable[[int, int], float]) -> list[str]:
        """Build one SQL expression per tree that returns ``get_leaf_value(tree_no, node_no)`` for the row's leaf."""

        def compile_subtree(tree_no: int, node_no: int) -> str:
            rule = self.rules[tree_no, node_no]
            if rule.feature is None:
                return sql.literal(get_leaf_value(tree_no, node_no))
            left = compile_subtree(tree_no, 2 * node_no)
            right = compile_subtree(tree_no, 2 * node_no + 1)
            if left == right:
                return left
            # A comparison with a missing value is never true, so its subtree goes in the else branch.
            comparison, branches = (
                (">", (right, left)) if rule.missing_left else ("<=", (left, right))
            )
            return f"if({self._columns[rule.feature]} {comparison} {sql.literal(rule.threshold)}, {', '.join(branches)})"

        return [compile_subtree(*root) for root in sorted(self.rules) if root[1] == 1]

    def evaluate(self, df: DataFrame, name: str, expression: str) -> DataFrame:
        """Add a column from a SQL expression built with :meth:`by_leaf`."""
        numeric_df = with_sql(
            df,
            {
                column: sql.as_number(df, feature)
                for feature, column in self._columns.items()
            },
        )
        # A lambda keeps the projection out of whole-stage code generation, which would put all trees into
        # one method too long for the JVM. Ordinary code generation compiles them as many short methods.
        evaluated_df = with_sql(
            numeric_df,
            {name: f"if(exists(array(true), yes -> yes), {expression}, NULL)"},
        )
        return evaluated_df.drop(*self._columns.values())


def _enumerate_rules(
    stages: Sequence[Stage], cuts: CutPoints, inputs: Sequence[str]
) -> Iterator[tuple[tuple, Rule]]:
    for tree_no, (tree, values) in enumerate(stages, 1):
        queue = [(0, 1)]
        for node_idx, node_no in queue:
            node = tree[node_idx]
            if node["cut"] == NO_CUT:
                yield (tree_no, node_no), Rule(leaf_value=float(values[node_idx]))
                continue
            threshold = (
                cuts.thresholds[node["input"]][node["cut"] - 1]
                if node["cut"]
                else MIN_THRESHOLD
            )
            yield (tree_no, node_no), Rule(
                inputs[node["input"]], float(threshold), not node["missing_right"]
            )
            queue += [(node["left"], 2 * node_no), (node["left"] + 1, 2 * node_no + 1)]
