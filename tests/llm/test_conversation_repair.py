"""Check conversation repair against a brute-force edit script search. All conversations and defects are synthetic."""

import random
from itertools import product

import pytest

from oddsmith.llm import conversation_repair
from oddsmith.llm.conversation_repair import ConversationRepair
from oddsmith.llm.role_grammar import EditCosts, find_min_cost_repair
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.dialogues import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TURNS,
    TURN_SCHEMA,
    group_by_conversation,
    reference_repair,
    reference_report_row,
)


def get_repair_audit(role_codes, faults, costs=EditCosts()):
    cost, edits = find_min_cost_repair(role_codes, faults, costs)
    return cost, "".join(edit.action for edit in edits)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=2, insert=1, truncated=1)]
)
def test_short_conversation_repairs_minimise_cost_and_break_ties_by_audit(costs):
    turn_codes = ["s-", "u-", "a-", "x-", "st", "ut", "at", "ub"]
    for turns in (
        sequence
        for length in range(5)
        for sequence in product(turn_codes, repeat=length)
    ):
        role_codes, faults = "".join(turns)[::2], "".join(turns)[1::2]
        assert (
            get_repair_audit(role_codes, faults, costs)
            == reference_repair([(role, "") for role in role_codes], faults, *costs)[:2]
        )


def test_long_conversation_repair_deletes_only_the_extra_turn():
    role_codes = "s" + "ua" * 5_000 + "a" + "ua" * 5_000
    assert get_repair_audit(role_codes, "-" * len(role_codes)) == (
        2,
        "K" * 10_000 + "D" + "K" * 10_001,
    )


def test_repair_matches_reference_across_partitions_and_chunks(
    table, many_partitions, monkeypatch
):
    monkeypatch.setattr(conversation_repair, "STRETCH_TURNS", 2)
    rng = random.Random(0)
    roles = ["system", "user", "user", "assistant", "assistant", "tool"]
    texts = ["Yes.", "No! ", "Why?", "Well.\n", "So.", "cut of", "", "a. b"]
    rows = [
        (conv_id, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts))
        for conv_id in range(150)
        for _ in range(conv_id % 7)
    ]
    repair = ConversationRepair.of(
        table(TURN_SCHEMA, rows), table("conv_id int", zip(range(150)))
    )
    expected = [
        reference_report_row(*entry)
        for entry in group_by_conversation(rows, range(150)).items()
    ]
    assert_same_rows(repair.with_digests().collect(), expected)


def test_repaired_turns_include_lineage(table):
    rows = [
        (1, 3, "system", "Be kind."),
        (1, 4, "assistant", "Hello."),
        (1, 5, "tool", "Hm?"),
        (1, 6, "user", " "),
    ]
    repair = ConversationRepair.of(
        table(TURN_SCHEMA, rows), costs=EditCosts(rerole=2, delete=9, insert=1)
    )
    assert collect_sorted_rows(repair.report, "cost", "audit") == [(13, "KIKIRD")]
    assert collect_sorted_rows(repair.turns.drop("conv_id")) == [
        (0, "system", "Be kind.", "K", 3),
        (1, "user", "", "I", None),
        (2, "assistant", "Hello.", "K", 4),
        (3, "user", "", "I", None),
        (4, "assistant", "Hm?", "R", 5),
    ]


def test_handles_edge_cases_and_empty_input(table):
    turns_df = table(TURN_SCHEMA, EDGE_CASE_TURNS).selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    expected = [
        reference_report_row(*entry)
        for entry in group_by_conversation(EDGE_CASE_TURNS).items()
    ]
    assert_same_rows(ConversationRepair.of(turns_df).with_digests().collect(), expected)
    assert ConversationRepair.of(turns_df.limit(0)).with_digests().isEmpty()
