"""Scorecards that convert a logistic regression on weight of evidence (WoE) into integer points per bin."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.operators.bins import Bin, Bins
from oddsmith.operators.frames import create_local_df, with_sql

INTERCEPT = "intercept"


@dataclass(frozen=True)
class ScoreScale:
    """Scaling parameters: ``score`` points at bad-to-good ``odds``, plus ``points_to_halve`` each time they halve."""

    score: float = 600
    odds: float = 1 / 60
    points_to_halve: float = 20

    @property
    def factor(self) -> float:
        return self.points_to_halve / math.log(2)

    @property
    def offset(self) -> float:
        """The score at even odds."""
        return self.score + self.factor * math.log(self.odds)


def points_table(
    bins_df: DataFrame, terms_df: DataFrame, scale: ScoreScale = ScoreScale()
) -> DataFrame:
    """Build a scorecard for each ``model_name`` from its bins and its ``term`` and ``coef`` values.

    Each bin of a model term gets the same points as in :meth:`Scorecard.build`.
    """
    coefficients_df = terms_df.selectExpr(
        "model_name", "term AS feature", "coef"
    ).filter(F.col("feature") != INTERCEPT)
    intercepts_df = terms_df.filter(F.col("term") == INTERCEPT).selectExpr(
        "model_name", "coef AS intercept"
    )
    unrounded_points = {
        "points": -scale.factor * F.col("coef") * F.col("woe"),
        "base_points": scale.offset - scale.factor * F.col("intercept"),
    }
    joined_df = bins_df.join(coefficients_df, ["model_name", "feature"]).join(
        intercepts_df, "model_name"
    )
    return joined_df.withColumns(
        {name: F.rint(points).cast("int") for name, points in unrounded_points.items()}
    )


@dataclass(frozen=True)
class Scorecard:
    """Bins with their ``points``, keyed by feature and bin number. Higher scores indicate lower risk."""

    bins: Bins
    terms: Mapping[str, float]
    points: Mapping[tuple[str, int], int]
    base_points: int

    @classmethod
    def build(
        cls, bins: Bins, terms: Mapping[str, float], scale: ScoreScale = ScoreScale()
    ) -> Self:
        """Build a scorecard from ``terms``, the model's feature coefficients and intercept.

        All points are rounded to integers (half to even) so that a score can be added up by hand.
        """
        model_bins = bins.only(term for term in terms if term != INTERCEPT)
        points = {
            (b.feature, b.bin_no): round(-scale.factor * terms[b.feature] * b.woe)
            for b in model_bins
        }
        return cls(
            model_bins,
            terms,
            points,
            round(scale.offset - scale.factor * terms[INTERCEPT]),
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a scorecard from the output of :meth:`to_table`."""
        bins = Bins.from_table(table)
        rows = (
            table.select(
                "feature", "bin_no", "coef", "intercept", "points", "base_points"
            )
            .distinct()
            .collect()
        )
        terms = {row.feature: row.coef for row in rows} | {INTERCEPT: rows[0].intercept}
        return cls(
            bins,
            terms,
            {(row.feature, row.bin_no): row.points for row in rows},
            rows[0].base_points,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the rows of :meth:`Bins.to_table` with their points, which is everything needed for scoring."""
        rows = [
            (
                feature,
                bin_no,
                self.terms[feature],
                self.terms[INTERCEPT],
                points,
                self.base_points,
            )
            for (feature, bin_no), points in self.points.items()
        ]
        schema = "feature string, bin_no int, coef double, intercept double, points int, base_points int"
        # The points table has one row per bin, so it is small enough to broadcast.
        return self.bins.to_table(spark).join(
            F.broadcast(create_local_df(spark, rows, schema)), ["feature", "bin_no"]
        )

    def _points_of(self, feature_bin: Bin) -> int:
        return self.points[feature_bin.feature, feature_bin.bin_no]

    def score(self, df: DataFrame, cap: int | None = None) -> DataFrame:
        """Score raw batch or streaming rows using one projection, plus a join per high-cardinality feature.

        Adds ``base_points``, ``points`` (one per feature in code point order, null if no bin matches),
        ``unbinned`` (features with no matching bin) and ``score`` (capped at ``cap``, null if any feature is unbinned).
        """
        point_columns = {
            f"_points_{i}": feature for i, feature in enumerate(self.bins.features)
        }
        lookups = {
            column: self.bins.lookup(df, feature, self._points_of, "int")
            for column, feature in point_columns.items()
        }
        points_df = self.bins.with_lookups(df, lookups)
        total_sql = " + ".join([str(self.base_points), *point_columns])
        unbinned_sql = sql.array(
            f"if({column} IS NULL, {sql.literal(feature)}, NULL)"
            for column, feature in point_columns.items()
        )
        output_exprs = {
            "base_points": str(self.base_points),
            "points": f"CAST({sql.array(point_columns)} AS array<int>)",
            "unbinned": f"array_except({unbinned_sql}, array(string(NULL)))",
            "score": (
                total_sql
                if cap is None
                else f"if({total_sql} > {cap}, {cap}, {total_sql})"
            ),
        }
        return with_sql(points_df, output_exprs).drop(*point_columns)
