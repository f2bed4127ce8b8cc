"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from itertools import combinations

import numpy as np
import pytest

from oddsmith.llm.components import connected_components
from oddsmith.llm.jaccard_join import MIN_WEIGHT, JaccardJoin
from oddsmith.llm.lsh_forest import LshForest
from oddsmith.llm.tables import ScratchDir
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.prose import split_words


def brute_force_jaccard_join(texts):
    tokenized = [split_words((text or "").lower()) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    classes, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((classes[a], classes[b]))
            classes = [low if class_id == high else class_id for class_id in classes]
    return list(zip(range(len(texts)), classes, link_counts))


def test_classes_and_link_counts_match_brute_force_across_many_small_blocks(
    corpus, writer, many_partitions
):
    template = writer.text(300)
    passage = writer.text(120)
    long_text_words = writer.words(400)
    texts = [writer.edited(template, i % 9) for i in range(120)]
    texts += [
        f"{passage} {writer.text(writer.random.randint(5, 60))}" for _ in range(60)
    ]
    texts += [
        " ".join(long_text_words[start : start + 200]) for start in range(0, 200, 20)
    ]
    # Pages with shared boilerplate can match the boilerplate alone or an edited copy, but not each other.
    boilerplate = writer.text(200)
    pages = [f"{boilerplate} {writer.text(22 + i % 30)}" for i in range(70)]
    texts += [*pages, boilerplate, writer.edited(pages[29], 1)]
    threshold_words = writer.words(55)
    texts += [" ".join(threshold_words[:size]) for size in (44, 54, 55)]
    texts += [
        None,
        "",
        "\n",
        "Two words",
        "two  WORDS",
        "two words more",
        *(writer.text(80) for _ in range(40)),
    ]
    writer.random.shuffle(texts)
    assert collect_sorted_rows(
        JaccardJoin(block_weight=16 * MIN_WEIGHT).classes(corpus(texts))
    ) == brute_force_jaccard_join(texts)


def test_replication_is_bounded_for_pages_with_shared_boilerplate(
    corpus, writer, monkeypatch
):
    boilerplate, probe_counts = writer.text(200), []

    def count_and_verify(join, probes, members, verify=JaccardJoin._verified):
        probe_counts.append(probes.count())
        return verify(join, probes, members)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    pages = corpus([f"{boilerplate} {writer.text(45)}" for _ in range(1_600)])
    assert (
        JaccardJoin(block_weight=16 * MIN_WEIGHT)
        .classes(pages)
        .filter("n_links > 0")
        .isEmpty()
    )
    # Comparing every pair of blocks would replicate each page about a hundred times.
    assert probe_counts[0] < 5 * 1_600


@pytest.mark.parametrize("dropped, added", [(0, 45), (20, 20)])
def test_prefixes_are_shortened_only_enough_to_meet_target_recall(dropped, added):
    forest = LshForest(recall=0.9, trees=8, height=12)
    hashes = np.random.default_rng(3).integers(
        0, 2**64, (3_000, 180 + added), np.uint64
    )
    (left, depths), (right, _) = forest.sign(hashes[:, :180]), forest.sign(
        hashes[:, dropped:]
    )
    left, right = (
        np.frombuffer(b"".join(labels), ">u2").reshape(-1, 8, 12)
        for labels in (left, right)
    )
    longest_prefix = (
        np.logical_and.accumulate(left == right, axis=2).sum(axis=2).max(axis=1)
    )
    assert len(set(depths)) > 2
    assert (
        np.mean(longest_prefix >= depths) >= 0.9 > np.mean(longest_prefix >= depths + 2)
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError):
        LshForest(trees=2)


def test_connected_components_of_shuffled_chain_and_star(spark, table, writer):
    chain = writer.random.sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50)),
        (7, 7),
        (500, 500),
    ]
    with ScratchDir(spark) as scratch:
        roots = dict(
            connected_components(table("x bigint, y bigint", edges), scratch).collect()
        )
    assert roots == {
        **dict.fromkeys(range(101, 140), 100),
        **dict.fromkeys([*range(1, 50), 99], 0),
    }


def test_deduplicate_keeps_one_row_per_class_for_edge_case_rows(odd_docs):
    null_id_duplicates = odd_docs.filter("doc_id = 7").selectExpr(
        "bigint(NULL)", "* EXCEPT (doc_id)"
    )
    deduplicated = JaccardJoin().deduplicate(
        null_id_duplicates.toDF(*odd_docs.columns).union(odd_docs)
    )
    rows = collect_sorted_rows(deduplicated)
    assert deduplicated.dtypes == odd_docs.dtypes and set(rows) <= set(
        collect_sorted_rows(odd_docs)
    )
    assert [row[0] for row in rows] == [None, 1, 5, 6, 7, 8, 8]


def test_classes_handles_edge_case_rows_and_empty_input(odd_docs):
    singletons = [(doc_id, doc_id, 0) for doc_id in (None, 5, 6, 8, 8)]
    blanks = [(doc_id, 1, 2) for doc_id in (1, 2, 3)]
    assert_same_rows(
        JaccardJoin().classes(odd_docs).collect(),
        [*singletons, *blanks, (7, 7, 1), (7, 7, 1)],
    )
    assert JaccardJoin().classes(odd_docs.limit(0)).isEmpty()
