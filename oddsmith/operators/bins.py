"""Storage of fitted bins and mapping of raw values to them.

Bins are stored with one row per range, categorical level or missing bin, regardless of cardinality. Ranges
and low-cardinality levels are inlined as expressions; high-cardinality levels are joined from a lookup table.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import astuple, dataclass, fields, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.functions.evidence import (
    CLASS_COUNTS,
    ClassTotals,
    WoeStats,
    compute_woe_iv,
)
from oddsmith.operators.frames import (
    collect_within,
    create_local_df,
    aggregate_by_feature,
    with_sql,
)
from oddsmith.operators.joins import join_levels

RANGE = "range"
LEVELS = "levels"
MISSING = "missing"
MAX_BINS = 20_000
# Maximum number of levels per feature to inline in a SQL expression.
LISTED_LEVELS = 512

_BIN_FIELDS = (
    "feature string, bin_no int, kind string, bin_low double, bin_up double, members array<string>, "
    "good bigint, bad bigint, woe double"
)
# Formats a bin edge with ten significant digits and no trailing zeros.
_EDGE_FORMAT_SQL = r"lower(regexp_replace(format_string('%.10g', {}), r'(?:(\.\d*[1-9])0*|\.0*)(?=e|$)|inity', '$1'))"
# Scorecard display label for a row of the bins table.
BIN_LABEL_SQL = (
    f"CASE kind WHEN '{RANGE}' THEN concat('(', {_EDGE_FORMAT_SQL.format('bin_low')}, ', ', {_EDGE_FORMAT_SQL.format('bin_up')}, ']') "
    f"WHEN '{LEVELS}' THEN concat('{{', level, '}}') ELSE 'missing or unlisted' END"
)


@dataclass(frozen=True)
class Bin:
    """A bin for a range (``bin_low < x <= bin_up``), levels (``members``) or missing values, depending on ``kind``.

    Levels that belong to no other bin also map to the missing bin. ``good`` and ``bad`` are training row counts.
    """

    feature: str
    bin_no: int
    kind: str
    bin_low: float = -math.inf
    bin_up: float = math.inf
    members: tuple[str, ...] = ()
    good: int | None = None
    bad: int | None = None
    woe: float | None = None

    @classmethod
    def from_fields(cls, record: Mapping) -> Self:
        return cls(**{**record, "members": tuple(record["members"])})


class Bins:
    """A collection of bins, grouped by feature.

    Members of the ``unlisted`` features are not held on the driver. They stay in ``levels``, a lookup
    table with columns ``feature``, ``level`` and ``bin_no``.
    """

    def __init__(self, bins: Iterable[Bin], levels: DataFrame | None = None):
        self._by_feature: dict[str, list[Bin]] = {}
        for bin_ in sorted(bins, key=lambda b: (b.feature, b.bin_no)):
            self._by_feature.setdefault(bin_.feature, []).append(bin_)
        categorical = {
            bin_.feature for bin_ in self if bin_.kind == LEVELS and levels is not None
        }
        self.levels, self.unlisted = levels, sorted(
            categorical - {bin_.feature for bin_ in self if bin_.members}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load bins from a table with the :meth:`to_table` schema or a ``members`` column. Counts are optional."""
        cols = [field.name for field in fields(Bin) if field.name in table.columns]
        if "members" not in cols and (
            level_rows := collect_within(table.select(*cols, "level"), LISTED_LEVELS)
        ):
            bins = {Bin(**dict(zip(cols, row))) for row in level_rows}
            return cls(bins)._with_members(
                (r.feature, r.bin_no, r.level) for r in level_rows if r.kind == LEVELS
            )
        rows = collect_within(
            table.select(cols) if "members" in cols else table.select(cols).distinct(),
            MAX_BINS,
        )
        if rows is None:
            raise ValueError(f"a model may have at most {MAX_BINS} bins")
        bins = [Bin.from_fields({"members": (), **row.asDict()}) for row in rows]
        return (
            cls(bins)
            if "members" in cols
            else cls(bins, table.filter(F.col("kind") == LEVELS)).listed()
        )

    def listed(self, max_levels: int | None = None) -> Self:
        """Return the bins with members collected to the driver for features with at most ``max_levels`` levels."""
        if not self.unlisted:
            return self
        max_levels = max_levels or LISTED_LEVELS
        levels = collect_within(self._levels_of(self.unlisted), max_levels)
        if levels is None:
            level_counts = (
                self._levels_of(self.unlisted).groupBy("feature").count().collect()
            )
            levels = self._levels_of(
                [feature for feature, count in level_counts if count <= max_levels]
            ).collect()
        return self._with_members(levels)

    def _with_members(self, levels: Iterable[tuple[str, int, str]]) -> Self:
        members: dict[tuple[str, int], list[str]] = {}
        for feature, bin_no, level in sorted(levels):
            members.setdefault((feature, bin_no), []).append(level)
        bins = (
            replace(
                bin_,
                members=tuple(members.get((bin_.feature, bin_.bin_no), bin_.members)),
            )
            for bin_ in self
        )
        return type(self)(bins, self.levels)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per range, ``level`` or missing bin, with a ``label`` and the bin's training ``total``."""
        bins_df = create_local_df(spark, map(astuple, self), _BIN_FIELDS).coalesce(1)
        # One row per bin or inlined level, so it is small enough to broadcast.
        table = bins_df.selectExpr(
            "* EXCEPT (members)", "explode_outer(members) AS level"
        )
        if self.unlisted:
            is_unlisted = F.col("feature").isin(self.unlisted) & (
                F.col("kind") == LEVELS
            )
            unlisted_bins = F.broadcast(table.filter(is_unlisted).drop("level"))
            unlisted_levels = self._levels_of(self.unlisted).join(
                unlisted_bins, ["feature", "bin_no"]
            )
            table = table.filter(~is_unlisted).unionByName(unlisted_levels)
        return table.selectExpr("*", "good + bad AS total", f"{BIN_LABEL_SQL} AS label")

    def _levels_of(self, features: list[str]) -> DataFrame:
        return (
            self.levels.filter(F.col("feature").isin(features))
            .select("feature", "bin_no", "level")
            .dropna()
        )

    def __iter__(self) -> Iterator[Bin]:
        return (bin_ for bins in self._by_feature.values() for bin_ in bins)

    def __getitem__(self, feature: str) -> list[Bin]:
        return self._by_feature.get(feature, [])

    @property
    def features(self) -> list[str]:
        """The binned feature names, sorted by code point."""
        return list(self._by_feature)

    def only(self, features: Iterable[str]) -> Self:
        return type(self)(
            (bin_ for feature in features for bin_ in self[feature]), self.levels
        )

    def with_woe(self) -> Self:
        """Return a copy with weight of evidence (WoE) computed from the training counts."""
        return type(self)(
            (replace(bin_, woe=self._evidence(bin_).woe) for bin_ in self), self.levels
        )

    def information_values(self) -> dict[str, float]:
        """Compute each feature's information value (IV) from its training counts."""
        return {
            feature: sum(self._evidence(b).iv_part for b in bins)
            for feature, bins in self._by_feature.items()
        }

    def _evidence(self, bin_: Bin) -> WoeStats:
        bins = self[bin_.feature]
        return compute_woe_iv(
            bin_.good,
            bin_.bad,
            ClassTotals(sum(b.good for b in bins), sum(b.bad for b in bins)),
        )

    def joined(self, df: DataFrame) -> DataFrame:
        """Join the bin number columns that :meth:`lookup` needs for unlisted features, unless already present."""
        cols = {
            feature: name
            for feature in self.unlisted
            if (name := _bin_column_name(feature)) not in df.columns
        }
        return (
            join_levels(df, self._levels_of(self.unlisted), cols, "bin_no")
            if cols
            else df
        )

    def with_lookups(self, df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
        """Add or replace columns using SQL expressions built with :meth:`lookup`."""
        return with_sql(self.joined(df), expressions).drop(
            *set(map(_bin_column_name, self.unlisted)) - set(df.columns)
        )

    def lookup(
        self, df: DataFrame, feature: str, value_fn: Callable[[Bin], object], dtype: str
    ) -> str:
        """Build SQL over :meth:`joined` rows that maps a feature to ``value_fn(bin)``, or null if no bin matches."""
        bins, column = self[feature], sql.quote(feature)
        # Null never satisfies a comparison and NaN sorts above infinity, so both fall through to ELSE.
        range_bins = sorted(
            (b for b in bins if b.kind == RANGE), key=lambda b: (b.bin_up, b.bin_low)
        )
        branches = [
            (f"double({column}) <= {sql.literal(b.bin_up)}", value_fn(b))
            for b in range_bins
        ]
        column_type = df.schema[feature].dataType.simpleString()
        for bin_ in bins:
            if bin_.kind == LEVELS and feature in self.unlisted:
                branches.append(
                    (
                        f"{sql.quote(_bin_column_name(feature))} = {bin_.bin_no}",
                        value_fn(bin_),
                    )
                )
            elif bin_.kind == LEVELS and bin_.members:
                members = ", ".join(
                    f"try_cast({sql.literal(member)} AS {column_type})"
                    for member in bin_.members
                )
                branches.append(
                    (f"{sql.present(df, feature)} IN ({members})", value_fn(bin_))
                )
        return sql.case_when(
            branches,
            next((value_fn(b) for b in bins if b.kind == MISSING), None),
            dtype,
        )

    def bin_no(self, df: DataFrame, feature: str) -> str:
        """Build a SQL expression for the feature's bin number."""
        return self.lookup(df, feature, lambda bin_: bin_.bin_no, "int")

    def assign(self, df: DataFrame, suffix: str = "_bin") -> DataFrame:
        """Add each feature's bin number as ``<feature><suffix>``; an empty suffix replaces the raw values."""
        return self.with_lookups(
            df,
            {feature + suffix: self.bin_no(df, feature) for feature in self.features},
        )

    def encode(self, df: DataFrame, suffix: str = "_woe") -> DataFrame:
        """Add each feature's weight of evidence as ``<feature><suffix>``."""
        woe_exprs = {
            name + suffix: self.lookup(df, name, lambda bin_: bin_.woe, "double")
            for name in self.features
        }
        return self.with_lookups(df, woe_exprs)

    def fully_binned(self, df: DataFrame) -> DataFrame:
        """Filter to rows that match a bin for every feature."""
        to_check = [
            feature
            for feature, bins in self._by_feature.items()
            if all(b.kind != MISSING for b in bins)
        ]
        predicate = " AND ".join(
            self.lookup(df, feature, lambda _: True, "boolean") for feature in to_check
        )
        return (
            self.joined(df)
            .filter(predicate or "true")
            .drop(*map(_bin_column_name, self.unlisted))
        )

    def count(self, df: DataFrame) -> DataFrame:
        """Count ``good`` and ``bad`` rows per ``feature`` and non-empty ``bin_no`` (null for unmatched rows)."""
        return aggregate_by_feature(
            self.joined(df),
            self.features,
            CLASS_COUNTS,
            ["value AS bin_no"],
            self.bin_no,
        )


def _bin_column_name(feature: str) -> str:
    return f"_bin_of_{feature}"
