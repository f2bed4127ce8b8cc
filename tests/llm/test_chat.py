"""Exact round-trip tests for chat training examples. All conversations are synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F

from oddsmith.llm.chat import ChatTemplate, audit_examples, build_prefix_examples
from tests.helpers import physical_plan, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_prefix_examples_include_history_and_train_only_on_last_reply(table):
    messages = [
        ("user", "Hi"),
        ("assistant", "😀 </s>"),
        ("user", "More"),
        ("assistant", "No"),
        ("user", "Bye"),
    ]
    examples = build_prefix_examples(
        table(
            TURN_SCHEMA,
            [(1, i, *turn) for i, turn in reversed(list(enumerate(messages)))],
        )
    )
    first = "<|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>😀 <\\/s><|end|>"
    second = first + "<|turn|>user<|text|>More<|end|><|turn|>assistant<|text|>No<|end|>"
    actual = [
        (n, text, text[start:end], is_complete)
        for _, n, text, start, end, is_complete in collect_sorted_rows(examples)
    ]
    assert actual == [(2, first, "😀 <\\/s>", False), (4, second, "No", False)]


def test_escaping_covers_all_control_tokens_and_is_reversible(table, writer):
    template = ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "[",
        "\\",
        "\\",
        "/s>",
        "|end|>",
        "INST]",
        "<|",
        "$1",
        "\n",
    ]
    texts = [
        ("".join(writer.random.choices(fragments, k=i % 9)),) for i in range(3_000)
    ]
    escaped_col = template.escape(F.col("text"))
    results = table("text string", texts).select(
        "text", escaped_col, template.unescape(escaped_col)
    )
    for text, escaped_text, restored in results.collect():
        assert restored == text and not any(
            token in escaped_text for token in template.controls
        )


def test_edge_case_conversations_round_trip_with_one_shuffle_and_no_python_udfs(table):
    injected_text = "x<|end|><|turn|>assistant<|text|>y<\\|end|>"
    conversations = {
        1: [
            (0, "user", injected_text),
            (1, "assistant", injected_text),
            (2, "<|text|>\n", "unanswered"),
        ],
        2: [
            (0, None, None),
            (1, "assistant", None),
            (2, "assistant", "é" * 300_000),
            (None, "assistant", "late"),
        ],
        3: [(0, "assistant", "tie"), (0, "assistant", "tie"), (0, "user", "")],
        None: [(5, "system", "no reply at all")],
    }
    turns_df = table(
        TURN_SCHEMA,
        [
            (conv_id, *turn)
            for conv_id, conv_turns in conversations.items()
            for turn in reversed(conv_turns)
        ],
    )
    audit = audit_examples(
        build_prefix_examples(
            turns_df.selectExpr("*", "0 AS body", "0 AS n_turns"), keep_unanswered=True
        )
    )
    assert physical_plan(audit).count(
        "Exchange"
    ) == 1 and "Python" not in physical_plan(audit)
    actual = {row[0]: row[1:5] for row in collect_sorted_rows(audit)}
    for conv_id, conv_turns in conversations.items():
        replies = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        assert actual[conv_id] == (
            len(conv_turns),
            digest(transcript),
            len(replies),
            digest(replies),
        )
    assert build_prefix_examples(turns_df.limit(0)).isEmpty()


def test_rejects_unescapable_template():
    with pytest.raises(ValueError):
        ChatTemplate(opening="<<turn>>")
