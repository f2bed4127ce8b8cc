"""DeLong significance test for the difference between the AUCs of two risk scores.

AUCs on the same rows are correlated, so their individual standard errors overstate that of their difference.
DeLong, DeLong and Clarke-Pearson (1988) derive it from each row's *placement value*: the fraction of the
opposite class that the row is correctly ranked against. Placements are computed from cumulative sums, so
no pairwise comparison or resampling is needed and groups can be any size.
"""

from collections.abc import Sequence
from functools import partial
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.functions.evidence import CLASS_COUNTS
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.metrics import RankingMetrics
from oddsmith.session import run_concurrently, checkpoint

_SIDES = ("own", "rival")
_CLASSES = ("good", "bad")


def compare_aucs(
    df: DataFrame,
    risk: str,
    baseline: str,
    by: Sequence[str] = (),
    confidence: float = 0.95,
) -> DataFrame:
    """Compare the ``auc`` of ``risk`` with that of ``baseline`` (``rival_auc``) per ``by`` group.

    ``lead`` is their difference. Only ``good`` and ``bad`` rows with both scores are used. The ``verdict``
    on ``risk`` is 'better', 'worse' or 'undecided', from a two-sided test at the given ``confidence``. The AUCs
    are null if a class is absent. If either class has fewer than two rows, the ``standard_error`` of the
    difference is null and the verdict is 'undecided'.
    """
    score_exprs = (
        f"{sql.present(df, column)} AS {side}"
        for column, side in zip((risk, baseline), _SIDES)
    )
    valid_df = df.selectExpr(*by, "is_bad", *score_exprs).dropna(
        subset=["is_bad", *_SIDES]
    )
    counts = checkpoint(valid_df.groupBy(*by, *_SIDES).agg(*map(F.expr, CLASS_COUNTS)))
    placements = run_concurrently(
        df.sparkSession, [partial(_placements, counts, side, by) for side in _SIDES]
    )
    for side, placement_df in zip(_SIDES, placements):
        counts = join_lookup(counts, placement_df, [*by, side])

    def variance_of_mean(label: str) -> str:
        diff = f"(own_{label} - rival_{label})"
        n = f"double(sum({label}))"
        sum_squares = f"sum({label} * {diff} * {diff}) - try_divide(power(sum({label} * {diff}), 2), {n})"
        return f"try_divide(greatest({sum_squares}, 0), {n} * ({n} - 1))"

    totals = counts.groupBy(*by).agg(
        *(F.expr(f"coalesce(sum({label}), 0) AS all_{label}") for label in _CLASSES),
        *(
            F.expr(f"try_divide(sum(bad * {side}_bad), sum(bad)) AS {side}_auc")
            for side in _SIDES
        ),
        F.expr(f"sqrt({sql.total(map(variance_of_mean, _CLASSES))}) AS standard_error"),
    )
    margin = (
        f"{sql.literal(NormalDist().inv_cdf((1 + confidence) / 2))} * standard_error"
    )
    return totals.selectExpr(
        *by,
        *(f"all_{label} AS {label}" for label in _CLASSES),
        "own_auc AS auc",
        "rival_auc",
        "own_auc - rival_auc AS lead",
        "standard_error",
        f"CASE WHEN lead > {margin} THEN 'better' WHEN lead < -{margin} THEN 'worse' ELSE 'undecided' END AS verdict",
    )


def _placements(counts: DataFrame, side: str, by: Sequence[str]) -> DataFrame:
    """Compute the good and bad placement values for each distinct score in ``side``. Ties get half weight."""
    totals = counts.groupBy(*by, F.col(side).alias("threshold")).agg(
        *(F.sum(label).alias(label) for label in _CLASSES)
    )
    placements = RankingMetrics(totals, by).counts.selectExpr(
        *by,
        f"threshold AS {side}",
        f"try_divide(cum_bad - bad / 2, all_bad) AS {side}_good",
        f"try_divide(all_good - cum_good + good / 2, all_good) AS {side}_bad",
    )
    return checkpoint(placements)
