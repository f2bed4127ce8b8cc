"""Decompose tree model predictions into per-feature contributions (Palczewska et al., 2013).

A node's expected value is the mean leaf value of the training rows that reached it. Each split on a row's
decision path changes the expected value, and that change is attributed to the split feature as its effect.
Effects are constant per leaf, so they compile into Spark expressions just as the leaf values do.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.models.rules import RuleTable
from oddsmith.operators.frames import with_sql


@dataclass(frozen=True)
class Explainer:
    """A rule table with each node's expected value (``worth``), keyed by tree and node number."""

    table: RuleTable
    worth: Mapping[tuple[int, int], float]

    @classmethod
    def from_table(cls, counts_df: DataFrame) -> Self:
        """Load the result of :meth:`RuleTable.with_counts`. Children of a node with no rows are weighted equally."""
        table = RuleTable.from_table(counts_df)
        node_values = {}
        row_counts = {
            row[:2]: row[2]
            for row in counts_df.selectExpr(
                "tree_no", "node_no", "good + bad"
            ).collect()
        }
        for (tree_no, node_no), rule in sorted(table.rules.items(), reverse=True):
            node, left, right = (
                (tree_no, number) for number in (node_no, 2 * node_no, 2 * node_no + 1)
            )
            if rule.feature is None:
                node_values[node] = rule.leaf_value
            else:
                left_fraction = (
                    row_counts[left] / row_counts[node] if row_counts[node] else 0.5
                )
                node_values[node] = (
                    left_fraction * node_values[left]
                    + (1 - left_fraction) * node_values[right]
                )
        return cls(table, node_values)

    @property
    def baseline(self) -> float:
        """The mean raw prediction over the training rows."""
        return sum(value for (_, node_no), value in self.worth.items() if node_no == 1)

    def explain(self, df: DataFrame, total_col: str) -> DataFrame:
        """Add ``effects``, ``total_col`` (baseline plus effects) and ``reasons`` to a batch or streaming DataFrame.

        ``effects`` lists the ``effect`` of each ``feature`` used by the rules, ordered by name. ``reasons`` lists the
        features that increase risk, ordered by descending effect and then name. Null and NaN are treated as missing.
        """
        structs = (
            f"struct({sql.literal(name)}, {self._effect_sql(name)})"
            for name in self.table.features
        )
        effects = f"CAST({sql.array(structs)} AS array<struct<feature string, effect double>>)"
        positive_effects = "transform(filter(effects, e -> e.effect > 0), e -> struct(-e.effect, e.feature AS feature))"
        summary_exprs = {
            total_col: f"aggregate(effects, {sql.literal(self.baseline)}, (so_far, e) -> so_far + e.effect)",
            "reasons": f"sort_array({positive_effects}).feature",
        }
        return with_sql(self.table.evaluate(df, "effects", effects), summary_exprs)

    def _effect_sql(self, feature: str) -> str:
        zero = sql.literal(0.0)
        tree_exprs = self.table.by_leaf(partial(self._effect, feature))
        return sql.total([expr for expr in tree_exprs if expr != zero] or [zero])

    def _effect(self, feature: str, tree_no: int, leaf: int) -> float:
        path = (leaf >> shift for shift in range(leaf.bit_length() - 1))
        split_children = [
            node
            for node in path
            if self.table.rules[tree_no, node // 2].feature == feature
        ]
        return sum(
            (
                self.worth[tree_no, node] - self.worth[tree_no, node // 2]
                for node in split_children
            ),
            0.0,
        )


def summarize_effects(explained_df: DataFrame) -> DataFrame:
    """Return each feature's mean, mean absolute, min and max effect, and how often it is the ``main_reason``."""
    effects_df = explained_df.selectExpr(
        "get(reasons, 0) AS first_reason", "inline(effects)"
    )
    return effects_df.groupBy("feature").agg(
        F.expr("avg(effect) AS mean_effect"),
        F.expr("avg(abs(effect)) AS mean_size"),
        F.expr("min(effect) AS lowest"),
        F.expr("max(effect) AS highest"),
        F.expr("count_if(feature = first_reason) AS main_reason"),
    )
