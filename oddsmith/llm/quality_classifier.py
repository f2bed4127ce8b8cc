"""Train a document quality classifier from a few labels by co-training (Blum and Mitchell 1998).

Two logistic classifiers use different feature views. The content view covers words, character classes
and repeated phrases. The metadata view covers page fields, such as source and language, and the page's
size and layout. In each round, each classifier scores all unlabelled documents and passes its most confident
predictions to the other as pseudo-labels. Both are calibrated on held-out labels, and their odds are
multiplied for the final score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.arrays import sizes_to_offsets, run_starts
from oddsmith.llm.sparse_logistic import SparseRows, fit_logistic
from oddsmith.llm.tables import ScratchDir, store
from oddsmith.llm.text_statistics import (
    arcsine_sqrt_ratio,
    ratio,
    text_statistics,
    vocabulary_richness,
)
from oddsmith.llm.words import TextBlock, map_text_blocks

VIEWS = ("content", "metadata")
# Feature hashing layout: the bias bucket first, then the fields and numeric measures, then the words.
BUCKETS, FIRST_WORD_BUCKET = 2**15, 2**13

_CALIBRATION_EVERY = 4


class ViewModel(NamedTuple):
    """The weights of one view, and the linear transform from its margins to calibrated log odds."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, view: str) -> Column:
        def compute_margins(features: pa.Array) -> pa.Array:
            return pa.array(_to_sparse_rows(features).times(self.weights).astype(float))

        return F.arrow_udf(compute_margins, "double")(view) * self.slope + self.shift


class QualityModel(NamedTuple):
    """One model per view, and the prior log odds that a document is good."""

    views: Mapping[str, ViewModel]
    prior: float

    def score(self, features: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (probability of being good), ``kept`` flag and per-view probabilities."""
        log_odds = features.select(
            "doc_id", *(self.views[view].log_odds(view).alias(view) for view in VIEWS)
        )
        combined = sum(F.col(view) - self.prior for view in VIEWS) + self.prior
        view_probs = (_probability(F.col(view)).alias(f"p_{view}") for view in VIEWS)
        return log_odds.select(
            "doc_id",
            _probability(combined).alias("score"),
            (combined >= 0).alias("kept"),
            *view_probs,
        )


@dataclass(frozen=True)
class CoTraining:
    """Trains a quality model from rows of ``doc_id`` and ``label`` (1 for a good document, 0 for a bad one).

    Training uses at most ``max_labels`` labelled documents, sampled by a hash of the id; every fourth is held
    out for calibration. In round r, each view pseudo-labels at most r times ``per_round`` documents per class,
    each with a probability of at least ``confidence``. These limits bound the data collected to the driver.

    Other label values, conflicting labels and labels for unknown documents are ignored. With no labels, all
    scores are 0.5 and all documents are kept. Null is treated as a regular field value, and every row is scored
    regardless of its id. Empty input yields no scores, and other columns may have any names.
    """

    fields: Sequence[str] = ("lang", "source")
    label: str = "quality"
    max_labels: int = 8_000
    rounds: int = 3
    per_round: int = 400
    confidence: float = 0.9
    penalty: float = 1.0

    def classify(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Fit a model and score all documents with ``QualityModel.score``. The text is read only once."""
        features = store(self.features(docs))
        return self.fit(features, labels).score(features)

    def features(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and one array of hashed feature buckets per view."""
        fields = F.array(
            F.lit(0).cast("short"),
            *(_bucket(name, F.col(name)) for name in self.fields),
        )
        doc_stats = docs.select(
            "doc_id",
            fields.alias("fields"),
            F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
            text_statistics().alias("counts"),
            map_text_blocks(_word_buckets, "array<short>").alias("words"),
        ).select("*", "counts.*")
        content = _bucketize_measures(
            symbols=(arcsine_sqrt_ratio("n_symbols", "word_chars"), 0.1),
            capitals=(arcsine_sqrt_ratio("n_capitals", "word_chars"), 0.1),
            non_letters=(arcsine_sqrt_ratio("n_non_letters", "word_chars"), 0.1),
            repeats=(arcsine_sqrt_ratio("n_repeat_words", "n_words"), 0.1),
            richness=(vocabulary_richness(), 0.03),
        )
        layout = _bucketize_measures(
            size=(F.log1p("n_bytes"), 0.5),
            lines=(F.log1p("n_lines"), 0.5),
            line_size=(F.log1p(ratio("n_bytes", "n_lines")), 0.25),
            word_size=(F.log1p(ratio("n_bytes", "n_words")), 0.04),
            copied_lines=(arcsine_sqrt_ratio("n_dup_lines", "n_lines"), 0.1),
        )
        view_cols = F.concat(F.slice("fields", 1, 1), content, "words"), F.concat(
            "fields", layout
        )
        return doc_stats.select(
            "doc_id", *(col.alias(view) for col, view in zip(view_cols, VIEWS))
        )

    def fit(self, features: DataFrame, labels: DataFrame) -> QualityModel:
        """Co-train on the output of ``features``, which is scanned twice per round."""
        with ScratchDir(features.sparkSession) as scratch:
            valid_labels = scratch.store(self._usable_labels(labels, features))
            sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                self.max_labels
            )
            labelled = _collect_with_features(
                sample.withColumn("pupil", F.lit(None).cast("string")), features
            )
            held_out = (
                np.arange(len(labelled)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
            )
            training = labelled.filter(~held_out)
            calibration = labelled.filter(held_out)

            models = {
                view: self._fit_view(view, training, calibration, np.zeros(BUCKETS))
                for view in VIEWS
            }
            for round_no in range(1, self.rounds + 1):
                log_odds = features.select(
                    "doc_id",
                    *(models[view].log_odds(view).alias(view) for view in VIEWS),
                )
                unlabelled = scratch.store(
                    log_odds.join(valid_labels, "doc_id", "left_anti")
                )
                pseudo_labelled = _collect_with_features(
                    self.pseudo_labels(unlabelled, round_no * self.per_round), features
                )
                for view in VIEWS:
                    augmented = pa.concat_tables(
                        [training, pseudo_labelled.filter(pc.field("pupil") == view)]
                    )
                    models[view] = self._fit_view(
                        view, augmented, calibration, models[view].weights
                    )
        n_positive = calibration["label"].to_numpy().sum()
        return QualityModel(
            models,
            float(np.log((n_positive + 1) / (len(calibration) - n_positive + 1))),
        )

    def pseudo_labels(self, log_odds: DataFrame, max_per_class: int) -> DataFrame:
        """Assign a ``label`` to each view's most confident predictions. ``pupil`` names the other view, which trains on them."""

        def select_most_confident(
            source_view: str, target_view: str, label: int
        ) -> DataFrame:
            label_log_odds = F.col(source_view) * (2 * label - 1)
            selected = (
                log_odds.filter(_probability(label_log_odds) >= self.confidence)
                .orderBy(-label_log_odds, "doc_id")
                .limit(max_per_class)
            )
            return selected.select(
                "doc_id", F.lit(label).alias("label"), F.lit(target_view).alias("pupil")
            )

        return reduce(
            DataFrame.union,
            (
                select_most_confident(*pair, label)
                for pair in (VIEWS, VIEWS[::-1])
                for label in (0, 1)
            ),
        )

    def _usable_labels(self, labels: DataFrame, features: DataFrame) -> DataFrame:
        binary_labels = labels.select(
            "doc_id", F.col(self.label).cast("int").alias("label")
        ).filter("label IN (0, 1)")
        label_ranges = binary_labels.groupBy("doc_id").agg(
            F.min("label").alias("label"), F.max("label").alias("other")
        )
        return (
            label_ranges.filter("label = other")
            .drop("other")
            .join(features, "doc_id", "left_semi")
        )

    def _fit_view(
        self,
        view: str,
        training: pa.Table,
        calibration: pa.Table,
        initial_weights: np.ndarray,
    ) -> ViewModel:
        """Fit one view's weights, then calibrate on the held-out rows using Platt scaling with smoothed targets."""
        training_matrix = _to_sparse_rows(training[view].combine_chunks())
        weights = fit_logistic(
            training_matrix, training["label"].to_numpy(), initial_weights, self.penalty
        )
        margins = _to_sparse_rows(calibration[view].combine_chunks()).times(weights)
        is_positive = calibration["label"].to_numpy() == 1
        if is_positive.all() or not is_positive.any():
            return ViewModel(weights)
        targets = np.where(
            is_positive,
            (is_positive.sum() + 1) / (is_positive.sum() + 2),
            1 / ((~is_positive).sum() + 2),
        )
        entries = np.column_stack([margins, np.ones(len(margins))]).ravel()
        calibration_matrix = SparseRows(
            2 * np.arange(len(margins) + 1), np.tile([0, 1], len(margins)), entries
        )
        return ViewModel(
            weights,
            *fit_logistic(
                calibration_matrix, targets, np.array([1.0, 0.0]), 1e-6
            ).tolist(),
        )


def _collect_with_features(labels: DataFrame, features: DataFrame) -> pa.Table:
    """Collect a bounded table of ``doc_id``, ``label`` and ``pupil`` with its features, in deterministic hash order."""
    grouped = features.join(F.broadcast(labels), "doc_id").groupBy(
        "doc_id", "label", "pupil"
    )
    deduplicated = (
        grouped.agg(F.max(F.struct(*VIEWS)).alias("own"))
        .selectExpr("hash(doc_id) place", "*", "own.*")
        .drop("own")
    )
    table = deduplicated.toArrow().sort_by(
        [("place", "ascending"), ("doc_id", "ascending")]
    )
    return table.cast(pa.schema(field.with_nullable(True) for field in table.schema))


def _word_buckets(texts: pa.Array) -> pa.Array:
    words = TextBlock(texts).words()
    buckets = FIRST_WORD_BUCKET + (
        words.hashes % np.uint64(BUCKETS - FIRST_WORD_BUCKET)
    ).astype(np.int64)
    entries = np.sort(words.text_no * BUCKETS + buckets)
    text_no, buckets = np.divmod(entries[run_starts(entries)], BUCKETS)
    offsets = sizes_to_offsets(np.bincount(text_no, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), buckets.astype(np.int16))


def _bucket(name: str, value: Column) -> Column:
    return (1 + F.pmod(F.xxhash64(F.lit(name), value), FIRST_WORD_BUCKET - 1)).cast(
        "short"
    )


def _bucketize_measures(**measures: tuple[Column, float]) -> Column:
    """Bin each measure at one, two and four times its bin width, and hash the bins into feature buckets."""
    scaled_measures = (
        (f"{name}/{k}", value / (k * width))
        for name, (value, width) in measures.items()
        for k in (1, 2, 4)
    )
    return F.array(
        *(_bucket(name, F.floor(scaled)) for name, scaled in scaled_measures)
    )


def _to_sparse_rows(features: pa.Array) -> SparseRows:
    """Convert bucket arrays to a sparse matrix. Fields and measures have value 1; a row's words have an L2 norm of about 1."""
    sizes = features.value_lengths().to_numpy()
    columns = features.flatten().to_numpy().astype(np.intp)
    word_values = np.repeat(1 / np.sqrt(sizes, dtype=np.float32), sizes)
    return SparseRows(
        sizes_to_offsets(sizes),
        columns,
        np.where(columns < FIRST_WORD_BUCKET, np.float32(1), word_values),
    )


def _probability(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)
