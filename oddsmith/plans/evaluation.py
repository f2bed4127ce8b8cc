"""Jobs that evaluate credit bureau risk estimates against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators import metrics
from oddsmith.operators.comparison import compare_aucs
from oddsmith.operators.joins import join_lookup
from oddsmith.operators.profiling import histogram
from oddsmith.plans.inputs import CREDIT_MODEL, labelled_applications, load_scorecard
from oddsmith.session import checkpoint
from oddsmith.sources.tables import read_table


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau's confusion matrix, classifying probabilities of 0.5 or more as bad."""
    return metrics.confusion_matrix(
        _reports_with_outcome(spark, data_dir), F.col("p_bad") >= 0.5, ["bureau"]
    )


def roc_ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau's full ROC and KS curves, using every distinct probability as a threshold."""
    return _ranking(spark, data_dir).roc_curve()


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau's precision and recall for the bad class at every distinct probability."""
    return _ranking(spark, data_dir).precision_recall_curve()


def auc_gini_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bureau's exact AUC, Gini coefficient and KS statistic."""
    return _ranking(spark, data_dir).power()


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bureau's AUC and KS without sorting, with a ROC curve small enough to plot."""
    return metrics.approximate_roc(
        checkpoint(_reports_with_outcome(spark, data_dir)), "p_bad", ["bureau"]
    )


def probability_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of predicted probabilities for each bureau and class."""
    reports = checkpoint(_reports_with_outcome(spark, data_dir))
    return histogram(reports, "p_bad", ["bureau", "is_bad"], buckets=100).drop(
        "bucket_up"
    )


def compare_bureaus_with_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each bureau's AUC is significantly higher than that of the in-house scorecard.

    Both are evaluated on the same applications. Reports are deduplicated per application and bureau, keeping
    the highest ``report_id``, because repeated observations would overstate the significance.
    """
    latest_reports = (
        _estimates(spark, data_dir)
        .groupBy("app_id", "bureau")
        .agg(F.max_by("p_bad", "report_id").alias("p_bad"))
    )
    scored_df = load_scorecard(spark, data_dir, CREDIT_MODEL).score(
        labelled_applications(spark, data_dir)
    )
    card_risk_df = checkpoint(
        scored_df.selectExpr("app_id", "is_bad", "-score AS card_risk")
    )
    comparison_df = compare_aucs(
        latest_reports.join(card_risk_df, "app_id"), "p_bad", "card_risk", ["bureau"]
    )
    return comparison_df.withColumnRenamed("rival_auc", "card_auc")


def _estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bureau_reports").filter(
        "p_bad IS NOT NULL AND NOT isnan(p_bad)"
    )


def _reports_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = labelled_applications(spark, data_dir).select("app_id", "is_bad")
    return join_lookup(_estimates(spark, data_dir), outcomes, ["app_id"]).select(
        "bureau", "p_bad", "is_bad"
    )


def _ranking(spark: SparkSession, data_dir: str) -> metrics.RankingMetrics:
    return metrics.RankingMetrics.of(
        _reports_with_outcome(spark, data_dir), "p_bad", ["bureau"]
    )
