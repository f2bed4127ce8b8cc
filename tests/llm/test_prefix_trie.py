"""Test the prefix trie against an in-memory reference implementation. All conversations are synthetic."""

import random

import pytest

from oddsmith.llm import prefix_trie
from oddsmith.llm.prefix_trie import PrefixTrie
from oddsmith.operators import joins
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.dialogues import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TURNS,
    TURN_SCHEMA,
    group_by_conversation,
    digest,
    reference_trie,
)
from tests.llm.prose import split_words


def assert_matches_reference_trie(trie, rows, conv_ids=()):
    conversations = {
        conv_id: [(role, text) for _, role, text in turns]
        for conv_id, turns in group_by_conversation(rows, conv_ids).items()
    }
    assert_same_rows(
        trie.with_end_digests().drop("node", "parent").collect(),
        reference_trie(conversations),
    )


def test_small_trie_matches_hand_computed_nodes(table):
    hello = ("user", "hello there")
    yes = ("assistant", "yes")
    no = ("assistant", "no no no")
    conversations = {
        10: [hello, yes],
        9: [hello, yes],
        3: [hello],
        4: [hello, no],
        5: [yes, hello],
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    assert collect_sorted_rows(
        PrefixTrie.of(table(TURN_SCHEMA, rows))
        .with_end_digests()
        .drop("node", "parent")
    ) == [
        (3, 0, None, 5, 2, 3, 7, digest([], ",")),
        (3, 1, 3, 4, 2, 2, 7, digest([3], ",")),
        (4, 2, 3, 1, 0, 1, 0, digest([4], ",")),
        (5, 1, 3, 1, 1, 1, 0, digest([], ",")),
        (5, 2, 5, 1, 0, 1, 0, digest([5], ",")),
        (9, 2, 3, 2, 0, 1, 1, digest([9, 10], ",")),
    ]


def test_skewed_long_and_empty_conversations_across_partitions(
    table, many_partitions, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "PART_BITS", 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    rng = random.Random(0)
    messages = [
        ("user", "a b"),
        ("user", "a  b c"),
        ("assistant", "a b"),
        ("usera", " b"),
    ]
    conversations = {
        conv_id: (
            messages[:3]
            if conv_id % 3 == 0
            else rng.choices(messages, k=rng.randrange(6))
        )
        for conv_id in range(-40, 260)
    }
    conversations |= {1_000: rng.choices(messages, k=300), 1_001: []}
    conversations[999] = conversations[1_000][:200]
    rows = [
        (conv_id, 2 * turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    trie = PrefixTrie.of(
        table(TURN_SCHEMA, rng.sample(rows, len(rows))),
        table("conv_id int", zip(conversations)),
    )
    assert_matches_reference_trie(trie, rows, conversations)
    id_lists = [row.conv_ids for row in trie.ends.collect()]
    assert max(map(len, id_lists)) <= 8 and sorted(
        conv_id for ids in id_lists for conv_id in ids
    ) == sorted(conversations)


def test_handles_edge_case_rows_and_empty_input(table):
    turns = table(TURN_SCHEMA, EDGE_CASE_TURNS).selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    assert_matches_reference_trie(PrefixTrie.of(turns), EDGE_CASE_TURNS)
    empty_trie = PrefixTrie.of(turns.limit(0))
    assert (
        empty_trie.with_end_digests().isEmpty()
        and empty_trie.with_turns(turns.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_nodes_reconstruct_conversations_and_token_counts_reconcile(
    table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    messages = [("user", "a b"), ("user", "c"), ("assistant", "a b")]
    rows = EDGE_CASE_TURNS + [
        (conv_id, turn, *rng.choice(messages))
        for conv_id in range(10, 90)
        for turn in range(conv_id % 5)
    ]
    turns = table(TURN_SCHEMA, rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    trie = PrefixTrie.of(turns)
    nodes = {row.node: row for row in trie.with_turns(turns).collect()}

    def get_path(node):
        return (
            [*get_path(nodes[node.parent]), (node.role, node.text)]
            if node.depth
            else []
        )

    reconstructed = {
        conv_id: get_path(nodes[end.node])
        for end in trie.ends.collect()
        for conv_id in end.conv_ids
    }
    expected = {
        conv_id: [turn[1:] for turn in conv_turns]
        for conv_id, conv_turns in group_by_conversation(rows).items()
        if conv_id is not None
    }
    (root,) = (node for node in nodes.values() if node.text is None)
    stored_tokens = sum(len(split_words(node.text)) for node in nodes.values())
    assert reconstructed == expected and stored_tokens + root.saved_tokens == sum(
        len(split_words(row[-1])) for row in rows
    )
