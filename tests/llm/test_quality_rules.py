"""Test text statistics against a pure-Python reference, and robust covariance estimates on contaminated data."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from oddsmith.llm import quality_rules
from oddsmith.llm.quality_rules import QualityRules
from oddsmith.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_covariance,
)
from oddsmith.llm.text_statistics import text_statistics
from tests.helpers import collect_sorted_rows
from tests.llm.prose import DOCUMENT_SCHEMA, split_words


def reference_text_stats(text):
    words = split_words(text)
    joined = "".join(words)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols, uppercase, non_letters = (
        len(re.findall(pattern, joined))
        for pattern in ("[#*$%&|<>]", "[A-Z]", r"[!-@\[-`{-~]")
    )
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(joined),
        symbols,
        duplicate_lines,
        len(repeated),
        len(lines),
        len(set(words)),
        uppercase,
        non_letters,
    )


def test_text_statistics_match_reference(corpus, writer, odd_rows):
    fragments = [
        "a",
        "B",
        "#|",
        "é",
        "😀",
        " ",
        "\0",
        "x" * 40,
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(writer.random.choices(fragments, k=size)) for size in range(200)]
    texts += [
        "a b c a b c",
        "a a a a",
        "a b",
        "c a b c",
        "x\n\n\nx\nx ",
        *(row[1] for row in odd_rows),
    ]
    stats_df = (
        corpus(texts)
        .select("doc_id", text_statistics().alias("own"))
        .select("doc_id", "own.*")
    )
    assert collect_sorted_rows(stats_df) == [
        (doc_id, *reference_text_stats(text)) for doc_id, text in enumerate(texts)
    ]


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.3219, abs=1e-4)


def test_robust_estimate_ignores_outlier_cluster_masked_by_sample_covariance(table):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, 5], covariance, 800),
            rng.normal([7.5, 2.5], 0.2, (200, 2)),
        ]
    )
    rows = (
        [(1, x) for x in points.tolist()]
        + [(2, [1.0, 1.0])] * 60
        + [(3, [0.0, 0.0])] * 49
    )
    estimates = fit_robust_covariance(
        table("population bigint, x array<double>", rows), [0.01] * 2
    )
    fits = {fit.population: fit for fit in estimates.collect()}
    whitening = np.reshape(fits[1].whitening, (2, 2))
    distances = (((points - fits[1].center) @ whitening.T) ** 2).sum(axis=1)
    centred = points - points.mean(axis=0)
    assert (
        np.median(
            (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(axis=1)[800:]
        )
        < 6
    )
    assert distances[800:].min() > 30 > distances[:800].max()

    nearest = points[np.argsort(distances)[:750]]
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    assert fits[1].center == pytest.approx(nearest.mean(axis=0), abs=0.01)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
        consistency_factor * np.cov(nearest.T), rel=0.03
    )
    assert set(fits) == {1, 2} and fits[2].whitening == pytest.approx([100, 0, 0, 100])


def test_estimates_use_minimum_covariance_determinant_subset(table):
    rng = np.random.default_rng(2)
    populations = [
        np.vstack([rng.normal(0, 1, (9, 2)), rng.normal(0, 4, (3, 2)) + [9, -9]])
        for _ in range(8)
    ]
    df = table(
        "population bigint, x array<double>",
        [(i, x) for i, points in enumerate(populations) for x in points.tolist()],
    )
    for population, fit in zip(
        populations,
        sorted(fit_robust_covariance(df, [0.01] * 2, min_points=12).collect()),
        strict=True,
    ):
        best = min(
            map(np.array, combinations(population, 9)),
            key=lambda subset: np.linalg.det(np.cov(subset.T)),
        )
        assert fit.center == pytest.approx(best.mean(axis=0))


def test_documents_are_evaluated_per_group_with_fallback_to_parent_group(table, writer):
    def make_markup():
        return writer.junk(0, writer.random.randint(80, 300))

    groups = [
        (
            "web",
            True,
            [writer.text(writer.random.randint(50, 900)) for _ in range(400)]
            + [writer.text(30_000)],
        ),
        (
            "web",
            False,
            [writer.junk(kind, 150) for kind in range(40)]
            + [writer.junk(0, 200)] * 600,
        ),
        ("markup", True, [make_markup() for _ in range(60)]),
        (None, True, [writer.text(200)]),
        (None, False, [make_markup(), writer.text(49), "one two three " * 30]),
    ]
    cases = [
        (text, source, should_keep)
        for source, should_keep, texts in groups
        for text in texts
    ]
    docs = table(
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, "en", source)
            for doc_id, (text, source, _) in enumerate(cases)
        ],
    )
    results = collect_sorted_rows(
        QualityRules().judge(docs), "doc_id", "kept", "base_failed", "distance"
    )
    assert [row[1] for row in results] == [should_keep for *_, should_keep in cases]
    assert [row[0] for row in results if row[2]][-2:] == [
        len(cases) - 2,
        len(cases) - 1,
    ]
    assert all(math.isfinite(row[3]) for row in results)


def reference_robust_distances(x, std_floors):
    """Return squared Mahalanobis distances under the best MCD fit found by concentration steps from 50 random starts."""
    (num_rows, num_features), rng, candidates = x.shape, np.random.default_rng(0), []
    consistency_factor = 0.75 / chi_square_cdf(
        chi_square_quantile(0.75, num_features), num_features + 2
    )
    for _ in range(50):
        subset = rng.choice(x, num_features + 1, replace=False)
        for _ in range(20):
            covariance = consistency_factor * np.cov(subset.T, bias=True) + np.diag(
                np.square(std_floors)
            )
            centred = x - subset.mean(axis=0)
            distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
            subset = x[distances.argsort()[: math.ceil(0.75 * num_rows)]]
        candidates.append((np.linalg.slogdet(covariance)[1], distances))
    return min(candidates, key=lambda candidate: candidate[0])[1]


def test_outlier_detection_matches_multi_start_reference(corpus, writer):
    def make_noisy_text(i):
        return writer.text(200 - 4 * i) + " " + writer.junk(i, 4 * i + 2)

    docs = corpus(
        [writer.text(writer.random.randint(60, 400)) for _ in range(200)]
        + [*map(make_noisy_text, range(40))]
    )
    features, std_floors = zip(*quality_rules._outlier_features())
    stats_df = docs.select("doc_id", text_statistics().alias("own")).select(
        "doc_id", "own.*"
    )
    expected = reference_robust_distances(
        np.array(collect_sorted_rows(stats_df.select("doc_id", *features)))[:, 1:],
        std_floors,
    )
    _, keep_flags, distances = zip(
        *collect_sorted_rows(QualityRules().judge(docs), "doc_id", "kept", "distance")
    )
    assert distances == pytest.approx(expected, rel=0.05, abs=0.1)
    assert (
        list(keep_flags)
        == list(expected <= chi_square_quantile(0.9999, len(std_floors)))
        and 200 < sum(keep_flags) < 230
    )


def test_edge_case_rows_are_filtered_by_fixed_rules_only_and_not_modified(odd_docs):
    filtered = QualityRules().filter(odd_docs)
    assert filtered.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(filtered) == [
        row for row in collect_sorted_rows(odd_docs) if len(split_words(row[1])) >= 50
    ]


def test_handles_empty_input(odd_docs):
    assert QualityRules().judge(odd_docs.limit(0)).isEmpty()
