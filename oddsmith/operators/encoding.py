"""Encoders for categorical columns. Fitted state is a plain table, saved and reloaded as Parquet."""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions import sql
from oddsmith.functions.evidence import woe_iv_columns
from oddsmith.operators.cleaning import STRING_SENTINEL
from oddsmith.operators.frames import (
    class_totals,
    collect_within,
    create_local_df,
    with_sql,
)
from oddsmith.operators.joins import join_lookup, look_up
from oddsmith.operators.ordering import row_numbers
from oddsmith.operators.profiling import level_counts, value_counts

MAX_INDICATORS = 20_000


def fit_woe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``good``, ``bad``, ``woe`` and ``iv_part`` per ``feature`` and ``level`` from labelled rows.

    Null is treated as its own level.
    """
    return level_counts(df, columns).withColumns(woe_iv_columns(class_totals(df)))


def information_values(woe: DataFrame) -> DataFrame:
    """Compute each feature's information value (``iv``) from a weight of evidence (WoE) table."""
    return woe.groupBy("feature").agg(F.sum("iv_part").alias("iv"))


def new_nulls(df: DataFrame, fitted_df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array column naming the features that are null in this row but had no nulls during fitting."""
    nullable = {
        row.feature
        for row in fitted_df.filter("level IS NULL").select("feature").collect()
    }
    name_exprs = [
        f"if({sql.present(df, c)} IS NULL, {sql.literal(c)}, NULL)"
        for c in columns
        if c not in nullable
    ]
    return F.expr(f"array_compact(CAST({sql.array(name_exprs)} AS array<string>))")


def woe_encode(
    df: DataFrame,
    woe: DataFrame,
    columns: Sequence[str],
    on_new_null: Literal["drop", "keep", "raise"] = "drop",
) -> DataFrame:
    """Add ``<column>_woe``, which is null for levels not seen during fitting.

    ``on_new_null`` controls how to handle rows with a null in a feature that had no nulls during fitting.
    """
    if on_new_null not in ("drop", "keep", "raise"):
        raise ValueError(
            f"on_new_null must be 'drop', 'keep' or 'raise', not {on_new_null!r}"
        )
    if on_new_null != "keep":
        unseen_nulls = new_nulls(df, woe, columns)
        error = F.raise_error(
            F.concat(F.lit("the fit saw no null in "), F.array_join(unseen_nulls, ", "))
        )
        df = df.filter(
            F.when(F.size(unseen_nulls) == 0, True).otherwise(
                error if on_new_null == "raise" else False
            )
        )
    return look_up(df, woe, columns, "woe")


class Indicator(NamedTuple):
    """A 0/1 indicator column. ``column`` is ``name``, suffixed if needed to avoid a case-insensitive collision."""

    feature: str
    level: str | None
    name: str
    column: str


class OneHotVocabulary:
    """A one-hot vocabulary: features in the given order, each with its levels sorted and none dropped."""

    def __init__(self, features: Sequence[str], indicators: Sequence[Indicator]):
        self.features = list(features)
        self.indicators = list(indicators)

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], null_is_level: bool = True
    ) -> Self:
        """Learn the levels of each column. If ``null_is_level`` is false, nulls are encoded as all zeros."""
        levels = _levels(df, columns)
        rows = collect_within(
            levels if null_is_level else levels.dropna(), MAX_INDICATORS
        )
        if rows is None:
            raise ValueError(
                f"{list(columns)} have more than {MAX_INDICATORS} levels; use sparse vectors"
            )
        rows.sort(
            key=lambda row: (columns.index(row.feature), row.level is None, row.level)
        )
        name_counts = Counter(name.lower() for name in df.columns)
        indicators = []
        for feature, level in rows:
            name = f"{feature}_{STRING_SENTINEL if level is None else level}"
            name_counts[name.lower()] += 1
            occurrence = name_counts[name.lower()]
            indicators.append(
                Indicator(
                    feature,
                    level,
                    name,
                    name if occurrence == 1 else f"{name}#{occurrence}",
                )
            )
        return cls(columns, indicators)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        rows = table.select("position", *Indicator._fields).collect()
        indicators = [Indicator(*row[1:]) for row in sorted(rows)]
        return cls(
            list(dict.fromkeys(indicator.feature for indicator in indicators)),
            indicators,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (position, *indicator) for position, indicator in enumerate(self.indicators)
        ]
        return create_local_df(
            spark,
            rows,
            "position int, feature string, level string, name string, column string",
        )

    def _levels(self, feature: str) -> list[str | None]:
        return [
            indicator.level
            for indicator in self.indicators
            if indicator.feature == feature
        ]

    def _place(self, df: DataFrame, feature: str) -> str:
        """Return SQL for the 1-based position of the row's level within the feature's levels."""
        positions = {
            level: position for position, level in enumerate(self._levels(feature), 1)
        }
        return sql.translate(sql.as_level(df, feature), positions, "int")

    def widen(self, df: DataFrame) -> DataFrame:
        """Replace the features with one 0/1 column per indicator."""
        passthrough_columns = [
            sql.quote(column) for column in df.columns if column not in self.features
        ]
        indicator_exprs = [
            f"int({sql.as_level(df, feature)} <=> {sql.literal(level)}) AS {sql.quote(column)}"
            for feature, level, _, column in self.indicators
        ]
        return df.selectExpr(*passthrough_columns, *indicator_exprs)

    def vector(self, df: DataFrame) -> Column:
        """Return all of a row's indicators as a single array column."""

        def one_hot_sql(feature: str) -> str:
            # Slice an array of zeros with a 1 in the middle, offset so that the 1 lands at the level's position.
            size = len(self._levels(feature))
            template = (
                f"concat(array_repeat(0, {size}), array(1), array_repeat(0, {size}))"
            )
            return f"slice({template}, {size + 2} - coalesce({self._place(df, feature)}, 0), {size})"

        return F.expr(f"concat({', '.join(map(one_hot_sql, self.features))})")

    def active_names(self, df: DataFrame) -> Column:
        """Return an array column with the names of the indicators set to 1."""
        names = {
            f: {i.level: i.name for i in self.indicators if i.feature == f}
            for f in self.features
        }
        name_exprs = [
            sql.translate(sql.as_level(df, feature), mapping, "string")
            for feature, mapping in names.items()
        ]
        return F.expr(f"array_except({sql.array(name_exprs)}, array(string(NULL)))")

    def status(self, df: DataFrame) -> Column:
        """Return 'new_null' or 'unseen' for rows with an out-of-vocabulary value, otherwise 'ok'."""
        nulls = [
            (f"{sql.present(df, f)} IS NULL", "new_null")
            for f in self.features
            if None not in self._levels(f)
        ]
        unseen = [
            (f"{self._place(df, feature)} IS NULL", "unseen")
            for feature in self.features
        ]
        return F.expr(sql.case_when(nulls + unseen, "ok", "string"))

    def decode(self, vector: str) -> Column:
        """Decode an array of indicators back to one level per feature."""
        decoded, start = [], 1
        for levels in map(self._levels, self.features):
            position = f"int(array_position(slice({sql.quote(vector)}, {start}, {len(levels)}), 1))"
            decoded.append(
                f"string(get({sql.array(map(sql.literal, levels))}, {position} - 1))"
            )
            start += len(levels)
        return F.expr(f"if({sql.quote(vector)} IS NULL, NULL, {sql.array(decoded)})")


def fit_labels(df: DataFrame, column: str) -> DataFrame:
    """Build a vocabulary of any size: sorted distinct non-null values as ``level``, with a dense 0-based ``code``."""
    levels = df.selectExpr(f"{sql.present(df, column)} AS level").dropna().distinct()
    return row_numbers(levels, ["level"]).selectExpr("level", "position - 1 AS code")


def label_encode(
    df: DataFrame, column: str, vocabulary: DataFrame, name: str = "code"
) -> DataFrame:
    """Add the label code for ``column``. Nulls stay null, and an out-of-vocabulary value fails the job."""
    keyed_df = with_sql(df, {"_level": sql.present(df, column)})
    joined = join_lookup(
        keyed_df,
        vocabulary.selectExpr("level AS _level", "code AS _code"),
        ["_level"],
        "left",
    )
    error = F.raise_error(
        F.concat(
            F.lit(f"the vocabulary of {column} lacks "), F.col("_level").cast("string")
        )
    )
    return joined.withColumn(
        name, F.when(F.isnotnull("_level"), F.coalesce("_code", error))
    ).drop("_level", "_code")


def label_decode(
    df: DataFrame, code: str, vocabulary: DataFrame, name: str
) -> DataFrame:
    """Decode the ``code`` column with the vocabulary and add the level as ``name``."""
    return join_lookup(
        df, vocabulary.select("code", "level").toDF(code, name), [code], "left"
    )


def ordinal_encode(df: DataFrame, ranks: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Add ``<column>_rank`` from explicit mappings. Nulls use the 'NA' entry; other unmapped levels become null."""

    def rank_sql(column: str) -> str:
        return sql.translate(
            sql.as_level(df, column),
            {None: ranks[column].get(STRING_SENTINEL), **ranks[column]},
            "int",
        )

    return with_sql(df, {f"{column}_rank": rank_sql(column) for column in ranks})


def fit_dimensions(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Assign a 0-based sparse vector dimension to each numeric feature and 'feature=level', ordered by name."""
    levels = _levels(df, categorical).dropna()
    numeric_df = create_local_df(
        df.sparkSession,
        [(column, None) for column in numeric],
        "feature string, level string",
    )
    named_df = levels.unionByName(numeric_df).withColumn(
        "name", F.concat_ws("=", "feature", "level")
    )
    indexed_df = row_numbers(named_df, ["name", "feature"])
    return indexed_df.selectExpr(
        "int(position - 1) AS dimension", "name", "feature", "level"
    )


def sparse_vectors(
    df: DataFrame, dimensions: DataFrame, categorical: Sequence[str]
) -> DataFrame:
    """Add a sparse vector per row: ``n_dims``, the sorted ``indices`` of non-zero dimensions, and their ``entries``."""
    numeric_dims = dimensions.filter("level IS NULL").collect()
    pairs = [
        (str(row.dimension), sql.as_number(df, row.feature)) for row in numeric_dims
    ]
    pairs += [(sql.quote(f"{column}_dimension"), "1D") for column in categorical]
    entries_sql = sql.array(
        f"named_struct('index', {index}, 'entry', {entry})" for index, entry in pairs
    )
    return (
        look_up(df, dimensions, categorical, "dimension")
        .selectExpr(
            "*",
            f"sort_array(filter({entries_sql}, c -> c.index IS NOT NULL AND c.entry != 0)) AS _cells",
        )
        .selectExpr(
            *map(sql.quote, df.columns),
            f"int({dimensions.count()}) AS n_dims",
            "_cells.index AS indices",
            "_cells.entry AS entries",
        )
    )


def _levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return value_counts(df, columns).selectExpr("feature", "value AS level")
