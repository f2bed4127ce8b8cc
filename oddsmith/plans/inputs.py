"""Input readers and transformations shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators.bins import Bins
from oddsmith.operators.cleaning import label_outcomes
from oddsmith.operators.monitoring import Bands
from oddsmith.operators.scorecard import Scorecard
from oddsmith.sources.columns import (
    BAD_STATUSES,
    BAD_TARGET,
    CREDIT_FEATURES,
    GOOD_STATUSES,
    GOOD_TARGET,
    LOAN_MEASURES,
)
from oddsmith.sources.tables import read_table, repartition_if_small

CREDIT_MODEL, LOAN_MODEL = "credit", "loan"

# Reporting bands for each scorecard. Loan scores are capped at the upper bound.
CREDIT_BANDS = Bands(330, 660, 30)
LOAN_BANDS = Bands(300, 900, 50, close_last=True)


def label_targets(df: DataFrame, keep_others: bool = False) -> DataFrame:
    """Map the ``target`` code of credit records to the ``is_bad`` label."""
    return label_outcomes(df, "target", [GOOD_TARGET], [BAD_TARGET], keep_others)


def labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical applications that have a known outcome."""
    return label_targets(read_table(spark, data_dir, "credit_apps"))


def labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans whose status maps to a good or bad label."""
    return label_outcomes(
        read_table(spark, data_dir, "loan_book"),
        "loan_status",
        GOOD_STATUSES,
        BAD_STATUSES,
    )


def labelled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numeric features of the labelled loans, for jobs that scan them multiple times."""
    return repartition_if_small(
        labelled_loans(spark, data_dir).select("loan_id", "is_bad", *LOAN_MEASURES),
        "loan_id",
        reused=True,
    )


def read_live_requests(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CREDIT_FEATURES
) -> DataFrame:
    """Read deduplicated online applications. Duplicates are exact copies, so columns are pruned before the shuffle."""
    return (
        read_table(spark, data_dir, "live_apps")
        .select("request_id", *columns)
        .distinct()
    )


def union_past_and_live(historical_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Union historical applications and online requests, returning ``origin``, ``row_id`` and the credit features."""
    return historical_df.selectExpr(
        "'past' AS origin", "app_id AS row_id", *CREDIT_FEATURES
    ).unionByName(
        live_df.selectExpr("'live' AS origin", "request_id AS row_id", *CREDIT_FEATURES)
    )


def load_bins(spark: SparkSession, data_dir: str, model_name: str) -> Bins:
    """Load the bins of a production model."""
    return Bins.from_table(
        read_table(spark, data_dir, "model_bins").filter(
            F.col("model_name") == model_name
        )
    )


def load_scorecard(spark: SparkSession, data_dir: str, model_name: str) -> Scorecard:
    """Build a production model's scorecard from its saved bins and coefficients."""
    terms = (
        read_table(spark, data_dir, "model_terms")
        .filter(F.col("model_name") == model_name)
        .select("term", "coef")
    )
    return Scorecard.build(
        load_bins(spark, data_dir, model_name), dict(terms.collect())
    )


def encode_complete_rows(df: DataFrame, bins: Bins) -> DataFrame:
    """Keep rows that match a bin for every feature, and replace each value with its bin's weight of evidence."""
    return bins.encode(bins.fully_binned(df), suffix="")
