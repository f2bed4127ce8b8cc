"""Test co-training on held-out accuracy and against a dense-matrix reference implementation."""

import numpy as np
import pytest

from oddsmith.llm.quality_classifier import (
    BUCKETS,
    FIRST_WORD_BUCKET,
    VIEWS,
    CoTraining,
)
from oddsmith.llm.sparse_logistic import SparseRows, fit_logistic, sigmoid
from oddsmith.llm.tables import store
from tests.helpers import collect_sorted_rows
from tests.llm.prose import DOCUMENT_SCHEMA

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_fit_logistic_converges_to_optimum():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 6))
    y = (rng.random(500) < sigmoid(x @ np.arange(6) / 3)).astype(float)
    weights = fit_logistic(
        SparseRows(6 * np.arange(501), np.tile(np.arange(6), 500), x.ravel()),
        y,
        np.zeros(6),
        1.0,
    )
    assert np.abs(x.T @ (sigmoid(x @ weights) - y) + weights).max() < 0.5


def test_content_view_learns_unlabelled_spam_from_metadata_pseudo_labels(table, writer):
    """All labelled spam contains symbols. Uppercase spam is unlabelled, but much of it has the same source."""

    def make_text():
        return writer.text(writer.random.randint(60, 200))

    labelled = [(make_text(), "news") for _ in range(100)] + [
        (make_text().replace("a", "#"), "farm") for _ in range(60)
    ]
    unlabelled = [(make_text(), "news") for _ in range(150)] + [
        (make_text().upper(), "farm") for _ in range(150)
    ]
    held_out = [(make_text(), "blog") for _ in range(50)] + [
        (make_text().upper(), "blog") for _ in range(50)
    ]
    pages = labelled + unlabelled + held_out
    docs = table(
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", source) for doc_id, (text, source) in enumerate(pages)],
    )
    labels = table(LABEL_SCHEMA, [(doc_id, int(doc_id < 100)) for doc_id in range(160)])
    features = store(CoTraining().features(docs))

    def fit_and_score(rounds):
        model = CoTraining(rounds=rounds, per_round=60).fit(features, labels)
        return np.array(
            collect_sorted_rows(model.score(features), "doc_id", "kept", "p_content")
        )[-100:, 1:]

    baseline = fit_and_score(0)
    co_trained = fit_and_score(2)
    y_true = [1] * 50 + [0] * 50
    assert (
        np.mean(co_trained[:, 0] == y_true) > 0.95 > np.mean(baseline[:, 0] == y_true)
    )
    assert co_trained[50:, 1].max() < 0.5 < baseline[50:, 1].min()


def reference_margins(x, rows, targets, penalty=1.0):
    """Fit logistic regression on ``x[rows]`` by Newton's method in kernel form and return margins for all of ``x``."""
    kernel = x[rows] @ x[rows].T
    dual_coef = np.zeros(len(rows))
    for _ in range(30):
        p = sigmoid(kernel @ dual_coef)
        dual_coef -= np.linalg.solve(
            (p - p * p)[:, None] * kernel + penalty * np.eye(len(rows)),
            p - targets + penalty * dual_coef,
        )
    return x @ (dual_coef @ x[rows])


def test_scores_match_dense_co_training_reference(table, writer):
    y_true = np.arange(160) % 2
    noisy_labels = [
        label != (writer.random.random() < 0.15) for label in (*y_true, *y_true)
    ]
    texts = [
        writer.text(60) if noisy_labels[i] else writer.junk(0, 60) for i in range(160)
    ]
    docs = table(
        DOCUMENT_SCHEMA,
        [
            (i, texts[i], "en", "news" if noisy_labels[160 + i] else "farm")
            for i in range(160)
        ],
    )
    learner = CoTraining(rounds=2, confidence=0.6)
    labels = table(LABEL_SCHEMA, zip(range(120), y_true))
    features = store(learner.features(docs))
    views = np.zeros((2, 160, BUCKETS))
    for doc_id, *view_buckets in features.select("doc_id", *VIEWS).collect():
        for x, buckets in zip(views, map(np.array, view_buckets)):
            np.add.at(
                x[doc_id],
                buckets,
                np.where(buckets < FIRST_WORD_BUCKET, 1, len(buckets) ** -0.5),
            )
    shuffled_ids = np.array(
        collect_sorted_rows(labels.selectExpr("hash(doc_id)", "doc_id"))
    )[:, 1]
    calibration = shuffled_ids[3::4]
    training = np.delete(shuffled_ids, slice(3, None, 4))
    num_positive = y_true[calibration].sum()
    num_negative = (1 - y_true[calibration]).sum()

    def compute_log_odds(x, teacher_log_odds):
        pseudo_labelled = 120 + np.flatnonzero(
            sigmoid(np.abs(teacher_log_odds[120:])) >= 0.6
        )
        margins = reference_margins(
            x,
            [*training, *pseudo_labelled],
            np.append(y_true[training], teacher_log_odds[pseudo_labelled] > 0),
        )
        smoothed_targets = np.where(
            y_true[calibration],
            (num_positive + 1) / (num_positive + 2),
            1 / (num_negative + 2),
        )
        return reference_margins(
            np.column_stack([margins, np.ones(160)]),
            calibration,
            smoothed_targets,
            1e-6,
        )

    log_odds = np.zeros((2, 160))
    for _ in range(1 + learner.rounds):
        log_odds = np.array(
            [
                compute_log_odds(x, teacher_log_odds)
                for x, teacher_log_odds in zip(views, log_odds[::-1])
            ]
        )
    scores = [
        score
        for _, score in collect_sorted_rows(
            learner.fit(features, labels).score(features), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        sigmoid(log_odds.sum(axis=0) - np.log((num_positive + 1) / (num_negative + 1))),
        abs=0.02,
    )


def test_each_view_pseudo_labels_only_its_most_confident_documents_for_the_other(table):
    log_odds = table(
        "doc_id bigint, content double, metadata double",
        [(1, 9.0, 0.0), (2, 5.0, 2.0), (3, -1.0, -3.0)],
    )
    assert collect_sorted_rows(CoTraining().pseudo_labels(log_odds, 1)) == [
        (1, 1, "metadata"),
        (3, 0, "content"),
    ]


def test_handles_edge_case_rows_and_single_class_labels(table, odd_docs, odd_rows):
    labels = table(
        LABEL_SCHEMA,
        [
            (5, 1),
            (7, 1),
            (7, 1),
            (8, 1),
            (1, 0),
            (1, 1),
            (2, None),
            (None, 0),
            (3, 7),
            (99, 0),
        ],
    )
    scores = collect_sorted_rows(
        CoTraining(rounds=1).classify(odd_docs, labels), "score"
    )
    assert len(scores) == len(odd_rows) and all(0.5 < score <= 1 for (score,) in scores)


@pytest.mark.parametrize("texts", [["a b"], []])
def test_keeps_all_documents_when_there_are_no_labels(table, corpus, texts):
    scored = CoTraining(rounds=1).classify(corpus(texts), table(LABEL_SCHEMA, []))
    assert collect_sorted_rows(scored, "score", "kept") == [(0.5, True)] * len(texts)
