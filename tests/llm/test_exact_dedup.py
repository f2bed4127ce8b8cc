"""Test Golomb coding round trips and check duplicate groups against a reference that groups by full text."""

import math
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddsmith.llm import exact_dedup, golomb
from oddsmith.llm.exact_dedup import ExactDedup, Exchange
from oddsmith.llm.tables import ScratchDir
from tests.helpers import assert_same_rows, collect_sorted_rows


def reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(
            key=lambda member_id: -math.inf if member_id is None else member_id,
            reverse=True,
        )
        yield from (
            (member_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest())
            for rank, member_id in enumerate(ids)
        )


@pytest.fixture
def texts(writer):
    """Return unique texts, duplicate pairs, case/whitespace/Unicode variants and a hot key (a third of all rows)."""
    unique_texts = [writer.text(12) for _ in range(500)]
    all_texts = [
        *unique_texts,
        *unique_texts[:100],
        *["hot"] * 300,
        "Hot",
        "hot ",
        "café",
        "café",
        None,
        "",
    ]
    return writer.random.sample(all_texts, len(all_texts))


@given(
    st.integers(1, 2**50).flatmap(
        lambda span: st.tuples(st.just(span), st.lists(st.integers(0, span - 1)))
    )
)
def test_golomb_coding_round_trips(case):
    span = case[0]
    values = np.array(sorted([*case[1], case[0] // 2]))
    assert (
        golomb.decode(golomb.encode(values, span), len(values), span).tolist()
        == values.tolist()
    )


def test_golomb_code_length_is_near_entropy_bound():
    values = np.sort(np.random.default_rng(0).integers(20_000 << 10, size=20_000))
    assert (
        8 * len(golomb.encode(values, 20_000 << 10)) / len(values)
        < 10 + math.log2(math.e) + 0.05
    )


def test_exchange_identifies_globally_unique_fingerprints():
    exchange = Exchange(owners=3, span=100)
    partitions = [[5, 7, 250, *[99] * 1_000], [7, 100, 299], [0]]
    messages = pa.Table.from_batches(
        [
            exchange.messages(sender, np.array(fingerprints))
            for sender, fingerprints in enumerate(partitions)
        ]
    )
    assert sum(messages["count"].to_pylist()) == 9
    responses = pa.concat_tables(
        exchange.answers(messages.filter(messages["owner"].to_numpy() == owner))
        for owner in range(3)
    )
    responses_by_sender = [
        responses.filter(responses["sender"].to_numpy() == sender)
        for sender in range(3)
    ]
    assert [
        np.concatenate(list(exchange.cleared(batch))).tolist()
        for batch in responses_by_sender
    ] == [[5, 250], [100, 299], [0]]


@pytest.mark.parametrize(
    "dedup", [ExactDedup(), ExactDedup(precision_bits=0, rows_per_owner=40)]
)
def test_duplicate_groups_match_reference_despite_fingerprint_collisions(
    corpus, texts, dedup
):
    assert_same_rows(
        dedup.groups(corpus(texts)).collect(),
        reference_duplicate_groups(enumerate(texts)),
    )


def test_byte_comparison_resolves_digest_collisions(corpus, texts, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.length(text) % 2)
    groups = ExactDedup().groups(corpus(texts)).drop("text_sha256")
    assert_same_rows(
        groups.collect(),
        [row[:-1] for row in reference_duplicate_groups(enumerate(texts))],
    )


def test_candidate_filter_has_few_false_positives_and_no_false_negatives(
    spark, corpus, texts
):
    docs = corpus(texts)
    duplicate_ids = {
        row[0] for row in reference_duplicate_groups(enumerate(texts)) if row[2] > 1
    }
    with ScratchDir(spark) as scratch:
        is_candidate = ExactDedup().is_suspect(docs, scratch)
        candidate_rows = (
            df.filter(is_candidate).collect() for df in (docs, docs.repartition(5))
        )
        candidate_ids, repartitioned_candidate_ids = (
            {row.doc_id for row in rows} for rows in candidate_rows
        )
    assert duplicate_ids <= candidate_ids and len(candidate_ids - duplicate_ids) <= 3
    assert duplicate_ids < repartitioned_candidate_ids


def test_handles_edge_cases_and_empty_input(odd_docs, odd_rows):
    assert_same_rows(
        ExactDedup().groups(odd_docs).collect(), reference_duplicate_groups(odd_rows)
    )
    deduplicated = ExactDedup().deduplicate(odd_docs)
    assert deduplicated.columns == odd_docs.columns and collect_sorted_rows(
        deduplicated
    ) == collect_sorted_rows(odd_docs.distinct().filter("text IS NOT NULL"))
    assert (
        ExactDedup().groups(odd_docs.limit(0)).isEmpty()
        and ExactDedup().deduplicate(odd_docs.limit(0)).isEmpty()
    )
