"""Build a trie of shared conversation prefixes and count the tokens saved by deduplicating them.

The trie is built without traversal. Each conversation prefix is identified by a hash, and then:

1. Identical conversations are deduplicated into one *sequence*, with their count as its weight and their
   ids as its end list.
2. An anti-join drops the sequences that are a proper prefix of another. The remaining ones are the leaves.
3. The prefixes of the sequences are grouped by hash, and each node metric is computed as a weighted sum.

The sums are partially aggregated before the shuffle, so a prefix shared by most conversations causes no skew,
and the number of steps is independent of the depth. No text is shuffled until it is joined back to the nodes.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.tables import ScratchDir, store
from oddsmith.llm.turns import sha256_by_key, add_turn_positions, normalize_turns
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.ordering import running_sums

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Ids that differ only in this many low bits go into the same part of an end list.
PART_BITS = 12

# A prefix is identified by the sums of its turn hashes. Five 24-bit lanes can't overflow, and are equivalent to 120 bits.
_LANES = [f"lane_{i}" for i in range(5)]
_LANE_BITS = 24


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of (role, text) turns.

    A node's members are the conversations that start with its prefix.

    ``nodes`` holds the ``node`` id, the ``parent`` id, the ``depth`` below the empty root, the smallest
    member ``conv_id`` (whose turn at that depth is the node's last turn) and the ``parent_conv_id``. It also
    counts the members (``n_convs``), children (``n_children``) and subtree leaves (``n_leaves``).
    ``saved_tokens`` is the sum over the subtree of each node's last-turn word count times ``n_convs - 1``.

    ``ends`` lists the ``conv_ids`` that end at each ``node`` in ascending order, split into numbered ``part``
    rows of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(cls, turns: DataFrame, conversations: DataFrame | None = None) -> Self:
        """Build the trie from a table of turns. Ids in ``conversations`` that have no turns end at the root.

        A null role or text is treated as empty, and text length is unlimited. Null turn numbers sort first,
        ties are broken as in ``add_turn_positions``, and a duplicate row counts as an additional turn. Turns
        with a null ``conv_id`` form one conversation, which is counted but not listed. With no conversations
        there are no nodes, not even a root. Other columns are ignored, regardless of their names.
        """
        with ScratchDir(turns.sparkSession) as scratch:
            prefixes = scratch.store(_build_prefixes(turns, conversations))
            ends = store(_group_by_sequence(prefixes))
            sequences = scratch.store(_distinct_sequences(ends, prefixes))
            weighted_prefixes = scratch.store(
                join_lookup(prefixes, sequences, ["conv_id"])
            )
            nodes = scratch.store(
                weighted_prefixes.groupBy("node", "parent", "depth", "words").agg(
                    F.min("conv_id").alias("conv_id"),
                    F.sum("weight").alias("n_convs"),
                    F.count("is_leaf").alias("n_leaves"),
                )
            )
            return cls(
                store(
                    _finalize_nodes(
                        nodes, _compute_token_savings(weighted_prefixes, nodes)
                    )
                ),
                ends.drop("weight"),
            )

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn.

        ``turns`` must be the table the trie was built from. Together with ``ends``, the result represents all
        conversations with each shared prefix stored once: a conversation is the path from the root to its end
        node. Only the root has a null role and text. Each task shuffles a distinct text once, and a text shared
        by many nodes is spread over several tasks to limit skew.
        """
        turn_keys = add_turn_positions(turns).selectExpr(
            "conv_id", "position AS depth", "said"
        )
        keyed_nodes = store(join_lookup(turn_keys, self.nodes, ["conv_id", "depth"]))
        texts = (
            normalize_turns(turns)
            .select("said", "role", "text")
            .dropDuplicates(["said"])
        )
        non_root_nodes = join_lookup(keyed_nodes, texts, ["said"]).select(
            *self.nodes.columns, "role", "text"
        )
        return non_root_nodes.unionByName(
            self.nodes.filter("depth = 0"), allowMissingColumns=True
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-separated ids that end at each node."""
        joined_ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",")
        digests = sha256_by_key(
            self.ends.filter("size(conv_ids) > 0"), "node", "part", joined_ids, ","
        )
        return self.nodes.join(digests, "node", "left").selectExpr(
            *self.nodes.columns, "coalesce(sha256, sha2('', 256)) AS ends_sha256"
        )


def _node_id(*lane_sums: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(",", *lane_sums)))


def _build_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return all conversation prefixes, with word counts for the last turn (``words``) and from it onward (``rest``)."""
    numbered = add_turn_positions(
        turns, F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint").alias("words")
    )
    hashes = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(lane), "position", "said"), 64 - _LANE_BITS
        )
        for lane in _LANES
    )
    hashed = numbered.select("conv_id", "position", "words", *hashes).toDF(
        "conv_id", "depth", "words", *_LANES
    )
    cumulative = running_sums(hashed, ["words", *_LANES], ["depth"], by=["conv_id"])
    prefixes = cumulative.select(
        "conv_id",
        "depth",
        "words",
        F.expr("all_words - cum_words + words AS rest"),
        _node_id(*(F.col(f"cum_{lane}") for lane in _LANES)).alias("node"),
        _node_id(*(F.col(f"cum_{lane}") - F.col(lane) for lane in _LANES)).alias(
            "parent"
        ),
    )
    ids = turns.select("conv_id")
    ids = ids if conversations is None else ids.union(conversations.select("conv_id"))
    roots = ids.distinct().selectExpr(
        "bigint(conv_id) AS conv_id", "0L AS depth", "0L AS words"
    )
    return prefixes.unionByName(
        roots.withColumn("node", _node_id(*[F.lit(0)] * len(_LANES))),
        allowMissingColumns=True,
    )


def _group_by_sequence(prefixes: DataFrame) -> DataFrame:
    """Group conversation ids by their full turn sequence, split into parts of bounded size."""
    end_nodes = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parts = end_nodes.groupBy("node", F.shiftright("conv_id", PART_BITS).alias("part"))
    return parts.agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids"),
        F.count("*").alias("weight"),
    )


def _distinct_sequences(ends: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per distinct conversation: its smallest ``conv_id``, ``weight`` and ``is_leaf`` (true or null)."""
    min_conv_id = F.min(F.get("conv_ids", 0)).alias("conv_id")
    sequences = ends.groupBy("node").agg(min_conv_id, F.sum("weight").alias("weight"))
    proper_prefixes = prefixes.selectExpr("parent AS node").distinct()
    leaves = sequences.join(proper_prefixes, "node", "left_anti").selectExpr(
        "node", "true AS is_leaf"
    )
    return sequences.join(leaves, "node", "left").drop("node")


def _compute_token_savings(weighted_prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each sequence's contribution to the ``saved_tokens`` of every node on its path.

    A subtree's savings are its members' words from the subtree root onward, minus the words it stores.
    Attributing each node's storage to its smallest member means that a sequence stores a suffix of its path.
    So of the ``rest`` words from a node onward, it stores the lesser of ``rest`` and its total stored words.
    """
    stored_words = nodes.groupBy("conv_id").agg(F.sum("words").alias("stored"))
    contributions = join_lookup(
        weighted_prefixes.filter("depth > 0"), stored_words, ["conv_id"], "left"
    )
    # The root has no words, so its savings are the sum of its children's.
    return contributions.selectExpr(
        "explode(if(depth = 1, array(node, parent), array(node))) AS node",
        "weight * rest - least(rest, coalesce(stored, 0)) AS saved",
    )


def _finalize_nodes(nodes: DataFrame, savings: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, ``n_children`` and ``saved_tokens`` to the nodes and select the output columns."""
    children = nodes.filter("depth > 0").selectExpr(
        "parent AS node", "true AS is_child"
    )
    by_node = savings.unionByName(children, allowMissingColumns=True).groupBy("node")
    subtree_stats = by_node.agg(
        F.count("is_child").alias("children"), F.sum("saved").alias("saved")
    )
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    return (
        join_lookup(nodes, parents, ["parent"], "left")
        .join(subtree_stats, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "coalesce(children, 0) AS n_children",
            "n_leaves",
            "coalesce(saved, 0) AS saved_tokens",
        )
    )
