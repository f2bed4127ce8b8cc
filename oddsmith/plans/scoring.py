"""Jobs that apply the production scorecards and monitor their performance and stability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.text import parse_month, utc_date
from oddsmith.operators import monitoring
from oddsmith.operators.backtest import backtest
from oddsmith.operators.bins import BIN_LABEL_SQL
from oddsmith.operators.decisions import Cutoffs, decide
from oddsmith.operators.metrics import RankingMetrics
from oddsmith.operators.scorecard import points_table
from oddsmith.plans.inputs import (
    CREDIT_BANDS,
    CREDIT_MODEL,
    LOAN_BANDS,
    LOAN_MODEL,
    labelled_applications,
    labelled_loans,
    read_live_requests,
    load_bins,
    load_scorecard,
)
from oddsmith.sources.columns import CREDIT_FEATURES
from oddsmith.sources.runs import Run
from oddsmith.sources.tables import read_table


def scorecard_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each model's saved bins and coefficients to integer scorecard points.

    Writes ``cards`` with each bin's bounds or categories, so that scoring needs no other table.
    """
    points_df = points_table(
        *(read_table(spark, data_dir, name) for name in ("model_bins", "model_terms"))
    )
    labelled_df = (
        points_df.withColumn("level", F.array_join("members", ", "))
        .withColumn("label", F.expr(BIN_LABEL_SQL))
        .drop("level")
    )
    saved_df = Run(spark, "scorecard_points", output_dir).finish(cards=labelled_df)[
        "cards"
    ]
    return saved_df.select(
        "model_name",
        "feature",
        "bin_no",
        "label",
        "woe",
        "coef",
        "points",
        "base_points",
    )


def score_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score live applications with the credit scorecard, including the points per feature. Writes ``scores``."""
    scored_df = load_scorecard(spark, data_dir, CREDIT_MODEL).score(
        read_live_requests(spark, data_dir)
    )
    output_df = scored_df.select("request_id", "base_points", "points", "score")
    return Run(spark, "score_applications", output_dir).finish(scores=output_df)[
        "scores"
    ]


def decide_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Approve or decline live applications at the score cutoff that best separates historical good and bad ones.

    Writes ``decisions`` with the decline reasons, and ``cutoffs`` with the outcome of each candidate cutoff.
    """
    scorecard = load_scorecard(spark, data_dir, CREDIT_MODEL)
    cutoffs = Cutoffs(scorecard.score(labelled_applications(spark, data_dir)))
    decisions_df = decide(
        read_live_requests(spark, data_dir), scorecard, cutoffs.best()
    )
    output_df = decisions_df.select(
        "request_id", "score", "cutoff", "decision", "reasons"
    )
    run = Run(spark, "decide_applications", output_dir)
    return run.finish(decisions=output_df, cutoffs=cutoffs.to_table())["decisions"]


def loan_score_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the volume, bad rate and KS of the loan portfolio per 50-point score band.

    Writes these ``bands`` together with the minimum and maximum score.
    """
    scored_df = load_scorecard(spark, data_dir, LOAN_MODEL).score(
        labelled_loans(spark, data_dir), cap=LOAN_BANDS.high
    )
    bands_df = Run(spark, "loan_score_bands", output_dir).finish(
        bands=monitoring.band_report(scored_df, LOAN_BANDS)
    )["bands"]
    return bands_df.drop("lowest_score", "highest_score")


def score_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of live against historical application scores, by band."""
    scorecard = load_scorecard(spark, data_dir, CREDIT_MODEL)
    baseline = monitoring.ScoreBaseline.of(
        scorecard.score(read_table(spark, data_dir, "credit_apps")), CREDIT_BANDS
    )
    # Score before deduplicating redelivered requests, so that only two columns are shuffled.
    live_df = (
        scorecard.score(read_table(spark, data_dir, "live_apps"))
        .select("request_id", "score")
        .distinct()
    )
    return baseline.compare_by_band(live_df).drop("expected_total", "actual_total")


def band_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the number of bad applications decreases monotonically across score bands."""
    scored_df = load_scorecard(spark, data_dir, CREDIT_MODEL).score(
        labelled_applications(spark, data_dir)
    )
    return monitoring.band_order(scored_df, CREDIT_BANDS)


def feature_stability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a stability index per feature and UTC month over the saved bins, to identify sources of drift."""
    requests_df = read_live_requests(spark, data_dir, ["applied_at", *CREDIT_FEATURES])
    live_df = requests_df.withColumn(
        "month_start", F.trunc(utc_date(F.col("applied_at")), "month")
    )
    baseline_df = read_table(spark, data_dir, "credit_apps")
    bins = load_bins(spark, data_dir, CREDIT_MODEL)
    return monitoring.feature_stability(
        baseline_df, live_df, bins, ["month_start"]
    ).withColumnRenamed("rows", "requests")


def scorecard_power_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loan scorecard's discriminatory power (AUC and KS) by ZIP code."""
    loans_df = labelled_loans(spark, data_dir).filter("zip_code IS NOT NULL")
    scored_df = load_scorecard(spark, data_dir, LOAN_MODEL).score(loans_df)
    metrics = RankingMetrics.of(
        scored_df.withColumn("risk", -F.col("score")),
        "risk",
        ["zip_code"],
        few_values=True,
    )
    power_df = metrics.power(
        F.expr("-sum(threshold * (good + bad)) / sum(good + bad) AS mean_score")
    )
    return power_df.select("zip_code", "good", "bad", "mean_score", "auc", "ks")


def loan_scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the loan scorecard's stability and ranking performance by issue quarter, and compare it with a refit."""
    loans_df = labelled_loans(spark, data_dir).withColumn(
        "period", F.trunc(parse_month(F.col("issue_d")), "quarter")
    )
    report_df = backtest(
        loans_df, load_scorecard(spark, data_dir, LOAN_MODEL), LOAN_BANDS
    )
    return report_df.withColumnRenamed("period", "quarter_start")
