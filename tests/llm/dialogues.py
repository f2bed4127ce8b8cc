"""Synthetic conversations and simple, unoptimised reference implementations of the conversation operators."""

import heapq
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise

from tests.llm.prose import split_words

TURN_SCHEMA = "conv_id bigint, turn int, role string, text string"
# Nulls in every column, blank and very long texts, duplicate turn numbers, a duplicate row and invalid roles.
EDGE_CASE_TURNS = [
    (1, None, "system", "Be brief."),
    (1, 0, None, "Who is there?"),
    (1, 1, "assistant", None),
    (1, 5, "assistant", "Long. " * 100_000),
    (2, 0, "user", "Second!"),
    (2, 0, "user", "First!\n"),
    (2, 0, "assistant", " \t\n"),
    (2, 3, "assistant", "Twice."),
    (2, 3, "assistant", "Twice."),
    (None, 0, "user", "Nobody's."),
    (None, 1, "assistant", "Nor this"),
    (-3, None, "", ""),
    (-3, None, "😀", "é."),
    (4, 7, "usherette", "Tickets?"),
    (4, 8, "Assistant", "Here."),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "said position opening depth node parent words weight rest fault initial utterance cost id last".split()


def digest(values, separator):
    return sha256(separator.join(map(str, values)).encode()).hexdigest()


def group_by_conversation(rows, conv_ids=()):
    """Map each conversation ID to its sorted (turn, role, text) tuples, with null turn numbers first."""
    conversations = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {
        conv_id: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for conv_id, turns in conversations.items()
    }


def reference_trie(conversations):
    """Build a trie from each conversation's (role, text) list and traverse it to return one row per node."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        path = [tuple(turns[:depth]) for depth in range(len(turns) + 1)]
        for node in path:
            conv_ids_by_node[node].append(conv_id)
        for parent, node in pairwise(path):
            children[parent].add(node)
    rows = []

    def visit(node, parent_id):
        ids = sorted(
            conv_id for conv_id in conv_ids_by_node[node] if conv_id is not None
        )
        child_stats = [visit(child, min(ids, default=None)) for child in children[node]]
        leaf_count = sum(count for count, _ in child_stats) or 1
        words_saved = (len(conv_ids_by_node[node]) - 1) * len(
            split_words(node[-1][1] if node else "")
        ) + sum(count for _, count in child_stats)
        terminal_digest = digest(
            (conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)),
            ",",
        )
        rows.append(
            (
                min(ids, default=None),
                len(node),
                parent_id,
                len(conv_ids_by_node[node]),
                len(child_stats),
                leaf_count,
                words_saved,
                terminal_digest,
            )
        )
        return leaf_count, words_saved

    if conversations:
        visit((), None)
    return rows


def get_fault_codes(messages):
    def classify_turn(index, text):
        if not split_words(text):
            return "b"
        return (
            "d"
            if messages[index] in messages[:index]
            else "-" if split_words(text)[-1][-1] in ".!?" else "t"
        )

    return "".join(
        classify_turn(index, text) for index, (_, text) in enumerate(messages)
    )


def reference_repair(
    messages, faults, rerole_cost=1, delete_cost=2, insert_cost=5, truncated_cost=5
):
    """Return the (cost, audit, turns) of the optimal repair by uniform-cost search, breaking ties by audit string."""
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, position, turns = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, list(turns)
        if not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        edits = [(insert_cost, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((delete_cost, "D", 1, []))
        if faults[position : position + 1] in ("-", "t"):
            penalty = truncated_cost * (faults[position] == "t")
            edits.append((penalty, "K", 1, [messages[position]]))
            edits += [
                (rerole_cost + penalty, "R", 1, [(role, messages[position][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, action, consumed, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + action,
                    position + consumed,
                    (*turns, *new_turns),
                ),
            )


def reference_report_row(conv_id, turns):
    """Return the expected repair report row for a conversation, including the digest of its repaired turns."""
    turn_numbers = {turn for turn, *_ in turns} - {None}
    messages = [(role, text) for _, role, text in turns]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev_role[:1] + next_role[:1] not in ("su", "ua", "au")
        for (prev_role, _), (next_role, _) in pairwise(messages)
    )
    faults = get_fault_codes(messages)
    cost, audit, repaired = reference_repair(messages, faults)
    return (
        conv_id,
        gaps,
        *map(faults.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
        digest(map(":".join, repaired), "\n"),
    )
