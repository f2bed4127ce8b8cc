"""Score cutoff selection, application decisions and decline reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.functions.evidence import CLASS_COUNTS
from oddsmith.operators.frames import with_sql
from oddsmith.operators.metrics import RankingMetrics
from oddsmith.operators.scorecard import Scorecard
from oddsmith.session import checkpoint

APPROVE = "approve"
DECLINE = "decline"
REFER = "refer"


class Cutoffs:
    """Evaluates each distinct score in labelled data as a cutoff. Applications at or below a cutoff are declined."""

    def __init__(self, scored: DataFrame):
        by_risk = scored.filter("score IS NOT NULL").groupBy(
            (-F.col("score")).alias("threshold")
        )
        self._ranking = RankingMetrics(
            checkpoint(by_risk.agg(*map(F.expr, CLASS_COUNTS))), few_values=True
        )

    def to_table(self) -> DataFrame:
        """Return the ``approved`` count, approval rate, approved bad rate and ``ks`` separation per ``cutoff``."""
        return self._ranking.counts.selectExpr(
            "-threshold AS cutoff",
            "all_good + all_bad - cum_good - cum_bad AS approved",
            "approved / (all_good + all_bad) AS approval_share",
            "try_divide(all_bad - cum_bad, approved) AS approved_bad_rate",
            "try_divide(cum_bad, all_bad) - try_divide(cum_good, all_good) AS ks",
        )

    def best(self) -> int | None:
        """Return the lowest cutoff that maximises KS, compared as exact fractions, or None if a class is absent."""
        return self._ranking.power().selectExpr("-ks_threshold").first()[0]


def decide(df: DataFrame, card: Scorecard, cutoff: int | None) -> DataFrame:
    """Score a raw batch or streaming DataFrame and add ``cutoff``, ``decision`` and ``reasons`` columns.

    A row is referred for manual review if its score or the cutoff is null. Decline reasons are the
    features that scored below their maximum points, ordered by largest shortfall first.
    """
    shortfall_exprs = [
        f"struct(points[{i}] - {max(card.points[feature, bin_.bin_no] for bin_ in card.bins[feature])} AS gap, "
        f"{sql.literal(feature)} AS feature)"
        for i, feature in enumerate(card.bins.features)
    ]
    thresh = f"int({sql.literal(cutoff)})"
    reasons_expr = (
        f"sort_array(filter({sql.array(shortfall_exprs)}, own -> own.gap < 0)).feature"
    )
    output_exprs = {
        "cutoff": thresh,
        "decision": sql.case_when(
            [(f"score <= {thresh}", DECLINE), (f"score > {thresh}", APPROVE)],
            REFER,
            "string",
        ),
        "reasons": f"if(score <= {thresh}, {reasons_expr}, array())",
    }
    return with_sql(card.score(df), output_exprs)
