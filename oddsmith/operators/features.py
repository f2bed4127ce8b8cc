"""Derived features: elapsed months, ratios, z-scores, feature crosses and principal components."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.functions.evidence import CLASS_COUNTS, woe_iv_columns
from oddsmith.operators.bins import Bins
from oddsmith.operators.frames import (
    class_totals,
    create_local_df,
    aggregate_by_feature,
    with_sql,
)
from oddsmith.operators.moments import moments

DAYS_PER_MONTH = 30
NO_BIN = 0
# Capped because crossed levels are broadcast and inlined into query plans.
MAX_CROSSED_LEVELS = 200_000


def months_elapsed(start: Column, end: Column) -> Column:
    """Return the number of 30-day months between two dates, rounded half to even."""
    return F.rint(F.datediff(end, start) / DAYS_PER_MONTH).cast("int")


def safe_ratio(
    numerator: Column, denominator: Column, cap: float | None = None
) -> Column:
    """Return the ratio, optionally capped at ``cap``, or null if an operand is missing or the denominator is zero."""
    quotient = F.nanvl(F.try_divide(numerator, denominator), F.lit(None))
    return (
        quotient
        if cap is None
        else F.when(quotient > cap, float(cap)).otherwise(quotient)
    )


@dataclass(frozen=True)
class Standardizer:
    """Mean imputation and scaling to unit population variance. ``scales`` maps columns to (mean, stddev)."""

    scales: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's mean and its stddev after imputation. A stddev of zero is replaced with 1."""
        # Special-case constant columns, where avg() can introduce floating-point error.
        agg_exprs = [
            "if(min(value) = max(value), min(value), avg(value))",
            "stddev_pop(value) * sqrt(count(value) / count(*))",
        ]
        stats = aggregate_by_feature(df, columns, agg_exprs).collect()
        return cls(
            {column: (mean or 0.0, stddev or 1.0) for column, mean, stddev in stats}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        return cls({row.feature: (row.mean, row.deviation) for row in table.collect()})

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [(column, *scale) for column, scale in self.scales.items()]
        return create_local_df(
            spark, rows, "feature string, mean double, deviation double"
        )

    def standard_score(self, df: DataFrame, column: str, fill: bool = True) -> str:
        """Return SQL for the column's z-score. If ``fill`` is true, missing values are mean-imputed and score 0."""
        mean, stddev = map(sql.literal, self.scales[column])
        z_score = f"({sql.as_number(df, column)} - {mean}) / {stddev}"
        return f"coalesce({z_score}, 0D)" if fill else z_score


class FeatureCrosses:
    """Pairwise crosses of binned features; each combination of two bins is one level of a cross.

    Unbinned values are assigned to bin 0. The ``_place_*`` columns hold each bin's index within its feature,
    so a level's index is computed from two bin indices without concatenating or comparing strings.
    """

    def __init__(self, bins: Bins, features: Sequence[str]):
        self.bins = bins
        self.features = sorted(features)
        self.pairs = list(combinations(self.features, 2))
        self._bin_numbers = {
            f: [NO_BIN, *(item.bin_no for item in bins[f])] for f in self.features
        }
        self._place_columns = [f"_place_{i}" for i in range(len(self.features))]
        if (
            sum(
                len(self._bin_numbers[a]) * len(self._bin_numbers[b])
                for a, b in self.pairs
            )
            > MAX_CROSSED_LEVELS
        ):
            raise ValueError(
                f"crossing these features gives more than {MAX_CROSSED_LEVELS} levels"
            )

    @property
    def names(self) -> list[str]:
        """The names of the columns added by :meth:`encode`."""
        return [f"{a}_x_{b}_woe" for a, b in self.pairs]

    def _levels(self, a: str, b: str) -> list[tuple]:
        return [
            (a, b, bin_a, bin_b)
            for bin_a in self._bin_numbers[a]
            for bin_b in self._bin_numbers[b]
        ]

    def _with_places(self, df: DataFrame) -> DataFrame:
        def bin_index_sql(feature: str) -> str:
            index = self.bins.lookup(
                df,
                feature,
                lambda item: self._bin_numbers[feature].index(item.bin_no),
                "int",
            )
            return f"coalesce({index}, 0)"

        return self.bins.with_lookups(
            df, dict(zip(self._place_columns, map(bin_index_sql, self.features)))
        )

    def _level_index(self, a: str, b: str) -> str:
        return f"_place_{self.features.index(a)} * {len(self._bin_numbers[b])} + _place_{self.features.index(b)}"

    def fit_woe(self, df: DataFrame) -> DataFrame:
        """Compute class counts and ``woe`` per feature pair and observed bin combination, plus ``pair_iv`` per pair.

        Each combination has a unique code, so all pairs are counted in one aggregation on a single integer key.
        """
        levels, layouts = [], []
        for a, b in self.pairs:
            layout = (
                len(levels),
                self.features.index(a),
                len(self._bin_numbers[b]),
                self.features.index(b),
            )
            layouts.append(f"struct({', '.join(map(str, layout))})")
            levels += self._levels(a, b)
        lookup_df = create_local_df(
            df.sparkSession,
            [(code, *level) for code, level in enumerate(levels)],
            "code int, feature_a string, feature_b string, bin_a int, bin_b int",
        )
        indexed_df = self._with_places(df).selectExpr(
            "is_bad", f"{sql.array(self._place_columns)} AS places"
        )
        pairs_df = indexed_df.selectExpr(
            "*", f"inline({sql.array(layouts)}) AS (first_code, a, stride, b)"
        )
        code = F.expr("first_code + places[a] * stride + places[b] AS code")
        counts = pairs_df.groupBy(code).agg(*map(F.expr, CLASS_COUNTS))
        woe_df = counts.join(F.broadcast(lookup_df), "code").withColumns(
            woe_iv_columns(class_totals(df))
        )
        pair_iv = F.sum("iv_part").over(Window.partitionBy("feature_a", "feature_b"))
        return woe_df.select(
            *lookup_df.columns[1:], "good", "bad", "woe", pair_iv.alias("pair_iv")
        )

    def encode(self, df: DataFrame, woe: DataFrame) -> DataFrame:
        """Add a WoE column per pair (see :attr:`names`), which is null for combinations not seen during fitting."""
        weights = {
            (row.feature_a, row.feature_b, row.bin_a, row.bin_b): row.woe
            for row in woe.collect()
        }

        def lookup_sql(pair: tuple[str, str]) -> str:
            return f"get({sql.double_array(map(weights.get, self._levels(*pair)))}, {self._level_index(*pair)})"

        woe_exprs = [
            f"{lookup_sql(pair)} AS {sql.quote(name)}"
            for pair, name in zip(self.pairs, self.names)
        ]
        return self._with_places(df).selectExpr(*map(sql.quote, df.columns), *woe_exprs)


@dataclass(frozen=True)
class PrincipalComponents:
    """A PCA model: column means and the principal axes of the unscaled covariance matrix, one row per axis."""

    columns: Sequence[str]
    means: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], n_components: int = 2) -> Self:
        """Fit on rows without missing values. Each axis is oriented so that its largest-magnitude entry is positive."""
        stats = moments(df, columns)
        axes = np.linalg.eigh(stats.cross).eigenvectors.T[::-1][:n_components]
        signs = np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])
        return cls(list(columns), stats.means, axes * signs[:, None])

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        features, means, loadings = zip(
            *table.select("feature", "mean", "loadings").collect()
        )
        return cls(list(features), np.array(means), np.array(loadings).T)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.columns, self.means.tolist(), self.axes.T.tolist())
        return create_local_df(
            spark, rows, "feature string, mean double, loadings array<double>"
        )

    def project(self, df: DataFrame) -> DataFrame:
        """Project rows onto the principal axes, adding ``pc1``, ``pc2`` and so on."""
        centred = [
            f"({sql.quote(c)} - {sql.literal(mean)})"
            for c, mean in zip(self.columns, self.means)
        ]

        def projection_sql(axis: np.ndarray) -> str:
            return " + ".join(
                f"{sql.literal(weight)} * {value}"
                for weight, value in zip(axis, centred)
            )

        return with_sql(
            df, {f"pc{i}": projection_sql(axis) for i, axis in enumerate(self.axes, 1)}
        )
