"""Filter out documents that are too short, too repetitive, or outliers for their language and source.

Each document is represented as a feature vector of transformed text statistics. A robust centre and
covariance are estimated per group, and a document is an outlier if its Mahalanobis distance exceeds a
threshold. Length is not a feature, so a document is not flagged just for being long.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis,
)
from oddsmith.llm.tables import ScratchDir, store
from oddsmith.llm.text_statistics import (
    STATISTICS,
    arcsine_sqrt_ratio,
    ratio,
    text_statistics,
    vocabulary_richness,
)
from oddsmith.operators.joins import join_lookup


def _outlier_features() -> list[tuple[Column, float]]:
    """Return each feature column with its standard deviation floor, the variation tolerated in any group.

    Most clean texts have no symbols or duplicate lines, so without a floor a single one would be an outlier.
    """
    return [
        (F.log1p(ratio("word_chars", "n_words")), 0.05),
        (vocabulary_richness(), 0.025),
        (arcsine_sqrt_ratio("n_symbols", "word_chars"), 0.04),
        (arcsine_sqrt_ratio("n_capitals", "word_chars"), 0.08),
        (arcsine_sqrt_ratio("n_non_letters", "word_chars"), 0.08),
        (arcsine_sqrt_ratio("n_dup_lines", "n_lines"), 0.2),
        (arcsine_sqrt_ratio("n_repeat_words", "n_words"), 0.2),
    ]


@dataclass(frozen=True)
class QualityRules:
    """Two threshold rules plus minimum covariance determinant outlier detection, grouped by the ``by`` columns.

    A document fails the threshold rules if it has fewer than ``min_words`` words (including null and empty
    texts) or more than ``max_repeat_percent`` of its words in repeated n-grams. Estimates use the ``support``
    fraction of the remaining documents, and the outlier cutoff is the chi-square quantile at ``confidence``.

    Null is a valid grouping value. Duplicates count once during fitting so that they can't bias an
    estimate, but every row is evaluated individually, regardless of its id. A group with fewer than
    ``min_group`` distinct documents falls back to a coarser group by dropping the last column of ``by``,
    repeating up to the whole corpus. If that is also too small, distances are null and only the threshold
    rules apply. Empty input gives an empty result, and other columns may have any names.
    """

    by: Sequence[str] = ("lang", "source")
    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    confidence: float = 0.9999
    min_group: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, text statistics, ``base_failed``, ``kept`` and squared ``distance``."""
        features_df = store(self._measure(docs, F.col("doc_id")))
        verdicts = self._verdicts(features_df, self._estimates(features_df))
        return verdicts.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the passing rows unchanged. Texts are scanned twice, which is cheaper than shuffling them."""
        estimates = self._estimates(self._measure(docs))
        return (
            self._verdicts(self._measure(docs, F.struct("*").alias("row")), estimates)
            .filter("kept")
            .select("row.*")
        )

    def _measure(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Compute each row's statistics, feature vector and ``populations`` (group hashes, coarsest first)."""
        grouping_sets = [self.by[:level] for level in range(len(self.by) + 1)]
        populations = F.array(
            *(
                F.xxhash64(F.lit(len(keys)), *keys, *map(F.isnull, keys))
                for keys in grouping_sets
            )
        )
        stats_df = docs.select(
            *passthrough_cols,
            populations.alias("populations"),
            text_statistics().alias("counts")
        )
        n_words = F.col("n_words")
        failed = (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        vector = F.array(*(feature for feature, _ in _outlier_features()))
        return (
            stats_df.select("*", "counts.*")
            .drop("counts")
            .withColumns({"base_failed": failed, "x": vector})
        )

    def _estimates(self, features_df: DataFrame) -> DataFrame:
        """Return each group's estimate from its most specific population that has enough documents."""
        floors = [floor for _, floor in _outlier_features()]
        with ScratchDir(features_df.sparkSession) as scratch:
            vectors = scratch.store(
                features_df.selectExpr(
                    "populations", "if(base_failed, NULL, x) AS x"
                ).distinct()
            )
            points = vectors.filter("x IS NOT NULL").selectExpr(
                "explode(populations) AS population", "x"
            )
            fits = fit_robust_covariance(points, floors, self.support, self.min_group)
            groups = vectors.select("populations").distinct()
            levels = groups.selectExpr(
                "populations", "posexplode(populations) AS (level, population)"
            )
            most_specific_fit = F.max_by(
                F.struct("center", "whitening"), "level"
            ).alias("fit")
            group_fits = (
                join_lookup(levels, fits, ["population"])
                .groupBy("populations")
                .agg(most_specific_fit)
            )
            return store(group_fits.select("populations", "fit.*"))

    def _verdicts(self, features_df: DataFrame, estimates: DataFrame) -> DataFrame:
        dimensions = len(_outlier_features())
        is_outlier = F.coalesce(
            F.col("distance") > chi_square_quantile(self.confidence, dimensions),
            F.lit(False),
        )
        return (
            join_lookup(features_df, estimates, ["populations"], "left")
            .withColumn("distance", squared_mahalanobis(dimensions))
            .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        )
