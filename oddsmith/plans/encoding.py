"""Jobs that encode raw features as model inputs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators import encoding
from oddsmith.operators.cleaning import drop_incomplete_rows
from oddsmith.operators.encoding import OneHotVocabulary
from oddsmith.operators.features import (
    FeatureCrosses,
    PrincipalComponents,
    Standardizer,
)
from oddsmith.operators.frames import with_sql
from oddsmith.plans.inputs import (
    CREDIT_MODEL,
    labelled_applications,
    labelled_loans,
    read_live_requests,
    union_past_and_live,
    load_bins,
)
from oddsmith.sources.columns import (
    CATEGORICAL_FEATURES,
    CREDIT_FEATURES,
    LOAN_CATEGORIES,
    LOAN_FREE_TEXTS,
    LOAN_MEASURES,
    NUMERIC_FEATURES,
)
from oddsmith.sources.runs import Run
from oddsmith.sources.tables import read_table, repartition_if_small

# Manually assigned ranks for ordinal features; 'NA' represents a missing value.
CODE_RANKS = {
    "status_account": {"NA": 1, "A14": 2, "A11": 3, "A12": 4, "A13": 5},
    "saving_account": {"NA": 1, "A65": 1, "A61": 3, "A62": 5, "A63": 6, "A64": 8},
    "present_emp": {"NA": 1, "A71": 2, "A72": 5, "A73": 6, "A74": 8, "A75": 10},
    "property": {"NA": 1, "A124": 1, "A123": 4, "A122": 6, "A121": 9},
}
NOMINAL_FEATURES = tuple(
    feature for feature in CATEGORICAL_FEATURES if feature not in CODE_RANKS
)

UNCROSSED_FEATURES = (
    "duration",
    "other_debtors",
    "inst_plans",
    "telephone",
    "foreign_worker",
)
CROSSED_FEATURES = tuple(
    feature for feature in CREDIT_FEATURES if feature not in UNCROSSED_FEATURES
)


class FeatureSet(NamedTuple):
    """A model's raw feature names in column order. ``coded`` is the categorical subset."""

    names: Sequence[str]
    coded: Sequence[str]

    @property
    def numeric(self) -> list[str]:
        return [name for name in self.names if name not in self.coded]

    @property
    def unscaled(self) -> list[str]:
        return [f"{name}_woe" if name in self.coded else name for name in self.names]

    @property
    def scores(self) -> list[str]:
        """Names of the z-score columns produced by :func:`standard_scores`."""
        return [f"{name}_z" for name in self.names]


CREDIT_INPUTS = FeatureSet(CREDIT_FEATURES, CATEGORICAL_FEATURES)
LOAN_INPUTS = FeatureSet(LOAN_MEASURES + LOAN_CATEGORIES, LOAN_CATEGORIES)
STANDARD_SCORES = CREDIT_INPUTS.scores


def onehot_encode_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a one-hot vocabulary on historical applications, then encode and decode new ones with the saved copy.

    Writes the ``vocabulary`` and a ``refused`` table of requests with out-of-vocabulary values.
    """
    run = Run(spark, "onehot_encode_applications", output_dir)
    fitted_vocabulary = OneHotVocabulary.fit(
        read_table(spark, data_dir, "credit_apps"), NOMINAL_FEATURES
    )
    vocabulary = OneHotVocabulary.from_table(
        run.save("vocabulary", fitted_vocabulary.to_table(spark))
    )
    requests = read_live_requests(spark, data_dir, NOMINAL_FEATURES)
    validated_df = requests.withColumn("status", vocabulary.status(requests))
    run.finish(refused=validated_df.filter("status != 'ok'"))
    encoded_df = validated_df.withColumn(
        "indicators", F.when(F.col("status") == "ok", vocabulary.vector(validated_df))
    )
    return encoded_df.select(
        "request_id",
        "status",
        "indicators",
        vocabulary.decode("indicators").alias("decoded"),
    )


def woe_encode_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit weight of evidence (WoE) on historical applications, then encode new ones with the saved mappings.

    Writes ``woe_maps``, ``information_values``, and a ``left_out`` table of requests with nulls in
    features that were never null in the training data.
    """
    run = Run(spark, "woe_encode_applications", output_dir)
    woe_maps = run.save(
        "woe_maps",
        encoding.fit_woe(labelled_applications(spark, data_dir), NOMINAL_FEATURES),
    )
    requests = read_live_requests(spark, data_dir, NOMINAL_FEATURES)
    unseen_nulls = requests.select(
        "request_id",
        encoding.new_nulls(requests, woe_maps, NOMINAL_FEATURES).alias("new_nulls"),
    )
    run.finish(
        information_values=encoding.information_values(woe_maps),
        left_out=unseen_nulls.filter("size(new_nulls) > 0"),
    )
    woe_columns = [f"{feature}_woe" for feature in NOMINAL_FEATURES]
    usable_condition = " AND ".join(f"{column} IS NOT NULL" for column in woe_columns)
    encoded_df = encoding.woe_encode(requests, woe_maps, NOMINAL_FEATURES)
    return encoded_df.selectExpr(
        "request_id", *woe_columns, f"{usable_condition} AS usable"
    )


def fit_standard_scores(
    run: Run, train_df: DataFrame, features: FeatureSet = CREDIT_INPUTS
) -> tuple[DataFrame, Standardizer]:
    """Fit and write the ``woe_maps`` and ``scales`` required by :func:`standard_scores`."""
    woe_maps = run.save("woe_maps", encoding.fit_woe(train_df, features.coded))
    scaler = Standardizer.fit(
        encoding.woe_encode(train_df, woe_maps, features.coded, "keep"),
        features.unscaled,
    )
    run.save("scales", scaler.to_table(run.spark))
    return woe_maps, scaler


def standard_scores(
    rows: DataFrame,
    woe_maps: DataFrame,
    scaler: Standardizer,
    passthrough_columns: Sequence[str],
    features: FeatureSet = CREDIT_INPUTS,
) -> DataFrame:
    """Return ``passthrough_columns`` and the z-score of every feature.

    Categories are WoE-encoded, with null for unseen values. Missing numeric values are imputed with the mean.
    """
    encoded_df = encoding.woe_encode(rows, woe_maps, features.coded, "keep")
    z_score_exprs = [
        scaler.standard_score(encoded_df, column, fill=column in features.numeric)
        for column in features.unscaled
    ]
    return encoded_df.selectExpr(
        *passthrough_columns,
        *(f"{expr} AS {name}" for expr, name in zip(z_score_exprs, features.scores)),
    )


def fit_sparse_records(
    run: Run, train_df: DataFrame, features: FeatureSet = CREDIT_INPUTS
) -> tuple[DataFrame, Standardizer]:
    """Fit and write the named vector ``dimensions`` and the ``scales`` required by :func:`sparse_records`."""
    scaler = Standardizer.fit(train_df, features.numeric)
    run.save("scales", scaler.to_table(run.spark))
    return (
        run.save(
            "dimensions",
            encoding.fit_dimensions(train_df, features.numeric, features.coded),
        ),
        scaler,
    )


def sparse_records(
    rows: DataFrame,
    dimensions: DataFrame,
    scaler: Standardizer,
    features: FeatureSet = CREDIT_INPUTS,
) -> DataFrame:
    """Standardise the numeric features and add a sparse vector that combines them with one-hot encoded categories."""
    scaled_df = with_sql(
        rows, {name: scaler.standard_score(rows, name) for name in features.numeric}
    )
    return encoding.sparse_vectors(scaled_df, dimensions, features.coded)


def standardized_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the standardised feature matrix for historical and new applications, fitted on historical data."""
    run = Run(spark, "standardized_model_inputs", output_dir)
    historical_df = labelled_applications(spark, data_dir)
    woe_maps, scaler = fit_standard_scores(run, historical_df)
    run.finish()
    return standard_scores(
        union_past_and_live(historical_df, read_live_requests(spark, data_dir)),
        woe_maps,
        scaler,
        ["origin", "row_id"],
    )


def dummy_encode_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical loan features. Writes a ``wide_table`` of numeric and indicator columns."""
    loans = read_table(spark, data_dir, "loan_book").select(
        "loan_id", *LOAN_MEASURES, *LOAN_CATEGORIES
    )
    vocabulary = OneHotVocabulary.fit(loans, LOAN_CATEGORIES, null_is_level=False)
    loans = repartition_if_small(loans, "loan_id")
    Run(spark, "dummy_encode_loans", output_dir).finish(
        wide_table=vocabulary.widen(loans)
    )
    return loans.select(
        "loan_id",
        vocabulary.vector(loans).alias("indicators"),
        vocabulary.active_names(loans).alias("active"),
    )


def label_encode_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the high-cardinality job titles as dense codes, then decode them. Writes the ``vocabulary``."""
    loans = read_table(spark, data_dir, "loan_book").select("loan_id", "emp_title")
    fitted_vocabulary = encoding.fit_labels(loans, "emp_title")
    vocabulary = Run(spark, "label_encode_titles", output_dir).finish(
        vocabulary=fitted_vocabulary
    )["vocabulary"]
    encoded_df = encoding.label_encode(loans, "emp_title", vocabulary).drop("emp_title")
    return encoding.label_decode(encoded_df, "code", vocabulary, "decoded")


def ordinal_encode_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the four ordinal features of new applications with their manually assigned ranks."""
    return encoding.ordinal_encode(
        read_live_requests(spark, data_dir, list(CODE_RANKS)), CODE_RANKS
    ).drop(*CODE_RANKS)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence for every level of the categorical and free-text loan columns."""
    return encoding.fit_woe(
        labelled_loans(spark, data_dir), LOAN_CATEGORIES + LOAN_FREE_TEXTS
    )


def code_information_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value of each categorical credit feature from its unbinned levels."""
    return encoding.information_values(
        encoding.fit_woe(labelled_applications(spark, data_dir), CATEGORICAL_FEATURES)
    )


def crossed_bin_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence for pairwise crosses of fifteen binned credit features."""
    crosses = FeatureCrosses(load_bins(spark, data_dir, CREDIT_MODEL), CROSSED_FEATURES)
    return crosses.fit_woe(
        repartition_if_small(labelled_applications(spark, data_dir), "app_id")
    )


def sparse_record_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode applications as sparse vectors of one-hot and numeric features. Writes the named ``dimensions``."""
    applications = read_table(spark, data_dir, "credit_apps")
    fitted_dimensions = encoding.fit_dimensions(
        applications, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    dimensions = Run(spark, "sparse_record_vectors", output_dir).finish(
        dimensions=fitted_dimensions
    )["dimensions"]
    vectors = encoding.sparse_vectors(
        repartition_if_small(applications, "app_id"), dimensions, CATEGORICAL_FEATURES
    )
    return vectors.select("app_id", "n_dims", "indices", "entries")


def principal_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project numeric application features onto the first two principal components to inspect class overlap.

    Writes the means and components to ``axes`` so that resampled rows can be projected later.
    """
    complete_df = drop_incomplete_rows(
        labelled_applications(spark, data_dir), NUMERIC_FEATURES
    )
    pca = PrincipalComponents.fit(complete_df, NUMERIC_FEATURES)
    Run(spark, "principal_components", output_dir).finish(axes=pca.to_table(spark))
    return pca.project(complete_df).select("app_id", "is_bad", "pc1", "pc2")
