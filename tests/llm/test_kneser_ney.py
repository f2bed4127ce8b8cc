"""Test the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from oddsmith.llm import count_blocks
from oddsmith.llm.hash_arrays import ShardedHashTable, assign_shards, write_shard
from oddsmith.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey
from tests.helpers import assert_same_rows, physical_plan, collect_sorted_rows
from tests.llm.prose import ZipfTextGenerator, split_words

START, END = " start", " end"


def tokenize(text):
    return [
        *split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")),
        END,
    ]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [
                0,
                *(
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            counts.values()
        )

    def scores(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        baseline = sum(
            math.log10((count + 1) / (self.words.total() + len(self.words) + 1))
            for count in counts
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            baseline,
            sum(math.log10(self.probability(g)) for g in self.grams(text)),
        )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model_across_shards(spark, corpus, tmp_path, order):
    generator = ZipfTextGenerator(5, vocabulary=3_000)
    phrases = [" ".join(generator.words(4)) for _ in range(1_200)]
    texts = [" ".join(generator.random.choices(phrases, k=12)) for _ in range(140)]
    training = [None, "", "The É the é", *texts[:120]]
    held_out = [*texts[120:], "never seen </s> <s>", None]
    KneserNey.train(corpus(training), order, str(tmp_path / "model"), shard_tokens=900)
    model = KneserNey.load(spark, str(tmp_path / "model"))
    reference = ReferenceKneserNey(training, order)
    assert model.word_shards > 1 and model.discounts(order).tolist() != [
        0,
        *FALLBACK_DISCOUNTS,
    ]

    scored = model.score(corpus(training[:10] + held_out))
    assert "Exchange" not in physical_plan(scored)
    expected = [
        (doc_id, *reference.scores(text))
        for doc_id, text in enumerate(training[:10] + held_out)
    ]
    assert_same_rows(scored.drop("perplexity").collect(), expected)

    context = reference.grams(texts[0])[2][:-1]
    assert sum(
        reference.probability((*context, word)) for word in [*reference.words, " new"]
    ) == pytest.approx(1)
    assert order == 1 or all(
        score > baseline for *_, baseline, score in expected[10:30]
    )


def test_edge_case_rows_are_included_in_training_and_scoring(odd_docs, odd_rows):
    model = KneserNey.train(odd_docs)
    token_counts = [(row[0], len(tokenize(row[1]))) for row in odd_rows]
    assert model.train_tokens == sum(count for _, count in token_counts)
    assert_same_rows(
        collect_sorted_rows(
            model.score(odd_docs).filter("perplexity BETWEEN 1 AND 1e9"),
            "doc_id",
            "n_known",
        ),
        token_counts,
    )


def test_model_trained_on_empty_input_has_no_known_tokens(corpus):
    model = KneserNey.train(corpus([]))
    assert collect_sorted_rows(model.score(corpus(["a b"]))) == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(corpus([])).isEmpty()


def test_sharded_hash_table_finds_only_stored_keys(tmp_path):
    rng = np.random.default_rng(2)
    keys, missing_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    columns = np.stack(
        [
            rng.integers(1, 3, len(keys), np.uint64),
            rng.integers(0, 2**40, len(keys), np.uint64),
        ]
    )
    columns[:, assign_shards(keys, 3) == 2] = 0
    for shard in range(3):
        mask = (assign_shards(keys, 3) == shard) & (shard < 2)
        write_shard(
            tmp_path.as_uri(),
            "test",
            shard,
            keys[mask],
            columns[:, mask],
            whole_keys=shard == 1,
        )
    hash_table = ShardedHashTable(tmp_path.as_uri(), "test", 3, 2)
    assert (hash_table.look_up(keys) == columns).all() and not hash_table.look_up(
        missing_keys
    ).any()


def test_counts_are_preserved_when_encoded_in_batches(monkeypatch):
    monkeypatch.setattr(count_blocks, "GATHERED_KEYS", 100)
    batches = np.random.default_rng(4).choice(
        np.array([0, 1, 300, 2**40], np.uint64), (30, 3, 50)
    )
    expected = Counter()
    blocks_by_shard = defaultdict(list)
    for *key, count in np.concatenate(batches, axis=1).T.tolist():
        expected[tuple(key)] += count
    for shards, encoded in count_blocks.encode_shard_blocks(batches, 2, 2):
        for shard, block in zip(shards, pa.array(encoded)):
            blocks_by_shard[shard].append(block)
    merged = [
        column
        for blocks in blocks_by_shard.values()
        for column in count_blocks.merge_shard_blocks(blocks, 3, 2).T.tolist()
    ]
    assert sorted(merged) == sorted([*key, count] for key, count in expected.items())
