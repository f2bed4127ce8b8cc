"""Evaluation metrics for binary predictions and risk scores. Higher risk means more likely bad."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.functions.evidence import CLASS_COUNTS
from oddsmith.operators.frames import bucketize
from oddsmith.operators.joins import join_aggregates
from oddsmith.operators.ordering import running_sums

CURVE_POINTS = 1002
SKETCH_ACCURACY = 10_000
BROADCAST_CURVES = 2_000


def confusion_matrix(
    df: DataFrame, predicted_bad: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, recall, precision, F1 and accuracy per ``by`` group.

    Rows with a null prediction are excluded, and metrics with a zero denominator are 0.
    """
    predictions = df.withColumn("_flagged", predicted_bad)
    counts = predictions.groupBy(*by).agg(
        F.expr("count_if(_flagged AND is_bad = 1) AS true_bad"),
        F.expr("count_if(_flagged AND is_bad = 0) AS false_bad"),
        F.expr("count_if(NOT _flagged AND is_bad = 0) AS true_good"),
        F.expr("count_if(NOT _flagged AND is_bad = 1) AS false_good"),
    )
    ratios = {
        "recall": "true_bad, true_bad + false_good",
        "precision": "true_bad, true_bad + false_bad",
        "f1": "2 * true_bad, 2 * true_bad + false_bad + false_good",
        "accuracy": "true_bad + true_good, true_bad + false_bad + true_good + false_good",
    }
    return counts.selectExpr(
        "*",
        *(
            f"coalesce(try_divide({terms}), 0) AS {name}"
            for name, terms in ratios.items()
        ),
    )


class RankingMetrics:
    """Cumulative good and bad counts at each distinct risk score, in descending order of risk.

    All exact curves and summary metrics are derived from this table. Set ``few_values`` only if each group
    has a small, bounded number of distinct scores (e.g. integer scores); the cumulative sums then use
    a plain window function.
    """

    def __init__(
        self, counts: DataFrame, by: Sequence[str] = (), few_values: bool = False
    ):
        """``counts`` holds the ``good`` and ``bad`` row counts per ``by`` group and ``threshold``."""
        self.by = list(by)
        if few_values:
            group_window = Window.partitionBy(*by)
            windows = {
                "cum": group_window.orderBy(F.desc("threshold")),
                "all": group_window,
            }
            sums = {
                f"{kind}_{c}": F.sum(c).over(window)
                for kind, window in windows.items()
                for c in ("good", "bad")
            }
            self.counts = counts.withColumns(sums)
        else:
            self.counts = running_sums(
                counts, ["good", "bad"], [F.desc("threshold")], by
            )

    @classmethod
    def of(
        cls, df: DataFrame, risk: str, by: Sequence[str] = (), few_values: bool = False
    ) -> Self:
        """Build ranking metrics from labelled rows, excluding those with a missing ``risk`` score."""
        scores = df.selectExpr(
            *by, "is_bad", f"{sql.present(df, risk)} AS threshold"
        ).filter("threshold IS NOT NULL")
        return cls(
            scores.groupBy(*by, "threshold").agg(*map(F.expr, CLASS_COUNTS)),
            by,
            few_values,
        )

    def roc_curve(self) -> DataFrame:
        """Return the TPR, FPR and their difference when flagging scores at or above each ``threshold``."""
        return self.counts.selectExpr(
            *self.by,
            "threshold",
            "try_divide(cum_bad, all_bad) AS tpr",
            "try_divide(cum_good, all_good) AS fpr",
            "tpr - fpr AS ks_gap",
        )

    def precision_recall_curve(self) -> DataFrame:
        """Return the number of rows flagged at or above each ``threshold``, with bad-class precision and recall."""
        return self.counts.selectExpr(
            *self.by,
            "threshold",
            "cum_good + cum_bad AS flagged",
            "cum_bad / flagged AS precision",
            "coalesce(try_divide(cum_bad, all_bad), 0) AS recall",
        )

    def power(self, *extra_aggs: Column) -> DataFrame:
        """Compute ``good``, ``bad``, ``auc``, ``gini``, ``ks`` and the highest threshold attaining ``ks`` per group.

        The last four are null if either class is absent. ``extra_aggs`` adds aggregates over :attr:`counts`.
        """
        gaps = self.counts.selectExpr(
            "*",
            "nullif(double(all_good) * all_bad, 0) AS pairs",
            # Cross-multiply integer counts so that floating-point error can't break ties between equal gaps.
            "CAST(cum_bad AS decimal(18)) * CAST(all_good AS decimal(18)) "
            "- CAST(cum_good AS decimal(18)) * CAST(all_bad AS decimal(18)) AS gap",
        )
        auc = "sum(good * (cum_bad - bad / 2)) / max(pairs)"
        return gaps.groupBy(*self.by).agg(
            F.expr("coalesce(sum(good), 0) AS good"),
            F.expr("coalesce(sum(bad), 0) AS bad"),
            F.expr(f"{auc} AS auc"),
            F.expr(f"2 * {auc} - 1 AS gini"),
            F.expr("double(max(gap)) / max(pairs) AS ks"),
            F.expr(
                "max(if(pairs IS NULL, NULL, struct(gap, threshold))).threshold AS ks_threshold"
            ),
            *extra_aggs,
        )


def approximate_roc(
    df: DataFrame, risk: str, by: Sequence[str] = (), max_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute AUC, KS and the ``fpr`` and ``tpr`` arrays of a ROC curve with at most ``max_points`` exact points.

    Uses two scans and no global sort. Thresholds are approximate quantiles of each class, and each yields a
    point on either side of its tied scores, so at the default size less than 0.42% of either class lies
    between adjacent points. This bounds the AUC error by 0.002 and the KS error by 0.005.
    """
    n_quantiles = (max_points - 2) // 4
    probabilities = sql.array(
        sql.literal(i / (n_quantiles + 1)) for i in range(1, n_quantiles + 1)
    )
    scores = df.selectExpr(*by, "is_bad", f"{sql.as_number(df, risk)} AS risk").filter(
        "risk IS NOT NULL"
    )
    good_quantiles, bad_quantiles = (
        f"coalesce(percentile_approx(if(is_bad = {label}, risk, NULL), {probabilities}, {SKETCH_ACCURACY}), array())"
        for label in (0, 1)
    )
    cuts = scores.groupBy(*by).agg(
        F.expr(f"sort_array(array_union({good_quantiles}, {bad_quantiles})) AS cuts")
    )
    with_cuts = join_aggregates(scores, cuts, by, BROADCAST_CURVES)
    bucketed = bucketize(
        with_cuts,
        lambda i: f"try_element_at(cuts, {i}) < risk",
        2 * n_quantiles,
        "passed",
    )
    # Odd indices are the cut points themselves; even indices are the intervals between them.
    bucket_index = F.expr("2 * passed + int(get(cuts, passed) <=> risk) AS threshold")
    bucket_counts = bucketed.groupBy(*by, bucket_index).agg(*map(F.expr, CLASS_COUNTS))
    rates = [
        F.expr(
            f"array_prepend(sort_array(collect_list(try_divide(cum_{c}, all_{c}))), 0D) AS {rate}"
        )
        for rate, c in (("fpr", "good"), ("tpr", "bad"))
    ]
    summary = RankingMetrics(bucket_counts, by, few_values=True).power(*rates)
    return summary.filter("auc IS NOT NULL").select(
        *by, "good", "bad", "auc", "ks", "fpr", "tpr"
    )
