"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.tables import ScratchDir


def connected_components(edges_df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. In each iteration, every node picks its smallest neighbour as its parent
    and shortcuts to its grandparent, and all other edges move to their endpoints' parents (Liu and Tarjan
    2019), so long chains shrink geometrically. The result is valid only for the lifetime of ``scratch``.
    """
    pairs_df = _orient_edges(edges_df.toDF("a", "b"))
    while True:
        parents_df = scratch.store(
            pairs_df.groupBy("node").agg(F.min("neighbour").alias("root"))
        )
        joined_df = pairs_df.join(parents_df, "node").join(
            parents_df.toDF("neighbour", "beyond"), "neighbour", "left"
        )
        relinked_df = joined_df.selectExpr(
            "if(neighbour = root, node, root) AS a",
            "coalesce(beyond, neighbour) AS b",
            "neighbour != root OR beyond IS NOT NULL AS changed",
        )
        deduped_df = (
            _orient_edges(relinked_df)
            .groupBy("node", "neighbour")
            .agg(F.max("changed").alias("changed"))
        )
        stored_df, num_changed = scratch.store_counting(deduped_df, "changed")
        if not num_changed:
            return parents_df
        pairs_df = stored_df.drop("changed")


def _orient_edges(df: DataFrame) -> DataFrame:
    return (
        df.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour", "*")
        .drop("a", "b")
    )
