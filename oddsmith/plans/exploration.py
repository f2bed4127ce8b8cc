"""Jobs for exploratory data analysis and profiling before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators import profiling
from oddsmith.operators.cleaning import BAD, GOOD, outcome_class
from oddsmith.operators.frames import create_local_df
from oddsmith.operators.moments import correlations
from oddsmith.plans.inputs import labelled_applications
from oddsmith.plans.intake import deduplicate_and_clean_entries
from oddsmith.session import checkpoint
from oddsmith.sources.columns import (
    BAD_STATUSES,
    CATEGORICAL_FEATURES,
    GOOD_STATUSES,
    INDETERMINATE_STATUSES,
    LOAN_MEASURES,
    NUMERIC_FEATURES,
)
from oddsmith.sources.runs import Run
from oddsmith.sources.tables import read_table, repartition_if_small


def explore_credit_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and profile the raw credit orders, returning each feature's completeness and summary statistics.

    Writes the cleaned ``orders``, the returned ``overview``, ``box_stats``, ``histograms`` by class, and
    ``levels`` with the share and bad rate of each category.
    """
    run = Run(spark, "explore_credit_orders", output_dir)
    orders = run.save(
        "orders",
        deduplicate_and_clean_entries(read_table(spark, data_dir, "credit_orders")),
    )
    outputs = run.finish(
        overview=profiling.overview(orders, NUMERIC_FEATURES, CATEGORICAL_FEATURES),
        box_stats=lambda: profiling.box_stats(orders, NUMERIC_FEATURES),
        histograms=lambda: profiling.class_histograms(orders, NUMERIC_FEATURES),
        levels=lambda: profiling.level_profile(orders, CATEGORICAL_FEATURES),
    )
    return outputs["overview"]


def infer_feature_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each loan column's cardinality and infer whether to bin it as numeric or categorical.

    Writes the ``roles`` and a ``histogram`` of the distinct counts.
    """
    run = Run(spark, "infer_feature_roles", output_dir)
    loans = repartition_if_small(
        read_table(spark, data_dir, "loan_book"), "loan_id"
    ).drop("loan_id", "loan_status")
    roles = run.save("roles", profiling.cardinality_profile(loans, loans.columns))
    run.finish(histogram=profiling.histogram(roles, "distinct_values", buckets=10))
    return roles.withColumnRenamed("feature", "column_name")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for every numeric loan column."""
    loans = read_table(spark, data_dir, "loan_book")
    numeric_df = repartition_if_small(
        loans.select("loan_id", *_double_columns(loans)), "loan_id", reused=True
    )
    return profiling.describe(numeric_df, _double_columns(loans)).withColumnRenamed(
        "feature", "column_name"
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric loan column in a single scan, with approximate percentiles and distinct counts."""
    loans = repartition_if_small(read_table(spark, data_dir, "loan_book"), "loan_id")
    return profiling.sketch_profile(loans, _double_columns(loans)).withColumnRenamed(
        "feature", "column_name"
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each loan column and group the missing rates into ten buckets."""
    loans = read_table(spark, data_dir, "loan_book")
    return profiling.missing_profile(loans).withColumnRenamed("feature", "column_name")


def status_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by status and class, and compute the good-to-bad ratio."""
    label = outcome_class(
        F.col("loan_status"), GOOD_STATUSES, BAD_STATUSES, INDETERMINATE_STATUSES
    )
    loans = read_table(spark, data_dir, "loan_book").filter("loan_status IS NOT NULL")
    class_counts = dict(loans.groupBy(label).count().collect())
    good_to_bad = (
        class_counts.get(GOOD, 0) / class_counts[BAD] if BAD in class_counts else None
    )
    rows = [
        (class_label, count, good_to_bad) for class_label, count in class_counts.items()
    ]
    class_counts_df = create_local_df(
        spark, rows, "label int, label_loans bigint, good_to_bad double"
    )
    status_counts_df = (
        loans.groupBy("loan_status")
        .agg(F.count("*").alias("loans"))
        .withColumn("label", label)
    )
    return status_counts_df.join(F.broadcast(class_counts_df), "label").select(
        "loan_status", "loans", *class_counts_df.columns
    )


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare good and bad applications with a 20-bucket histogram of each numeric feature."""
    return profiling.class_histograms(
        labelled_applications(spark, data_dir), NUMERIC_FEATURES
    ).drop("density")


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outliers of each numeric feature over deduplicated order entries."""
    entries = (
        read_table(spark, data_dir, "credit_orders")
        .select("entry_id", *NUMERIC_FEATURES)
        .distinct()
    )
    return profiling.box_stats(checkpoint(entries.drop("entry_id")), NUMERIC_FEATURES)


def category_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume and bad rate for every level of each categorical feature."""
    return profiling.level_profile(
        labelled_applications(spark, data_dir), CATEGORICAL_FEATURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the numeric loan features using pairwise-complete observations."""
    return correlations(read_table(spark, data_dir, "loan_book"), sorted(LOAN_MEASURES))


def _double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]
