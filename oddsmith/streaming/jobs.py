"""Structured Streaming job entry points.

Each call processes all available files and returns the current state of the output table. The table and
the stream's checkpoint are stored in ``<output_dir>/<job>``, so a later call with the same ``output_dir``
resumes from the checkpoint. Without an ``output_dir``, the job starts from scratch in the shared directory.
Upsert tables are also published as a full snapshot after each call, as a run of ``<job>/published``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions.text import utc_date
from oddsmith.operators.cleaning import first_per_key
from oddsmith.operators.monitoring import ScoreBaseline
from oddsmith.plans.inputs import CREDIT_BANDS, CREDIT_MODEL, load_scorecard
from oddsmith.sources.runs import Run
from oddsmith.sources.tables import SCHEMAS, read_table, stream_table
from oddsmith.streaming.sinks import InsertOnceTable, UpsertTable

FILES_PER_BATCH = 1_000

SCORE_SCHEMA = (
    "request_id bigint, applied_at timestamp, score int, unbinned array<string>"
)
REQUEST_SCHEMA = "request_id bigint, week_start date, score int"
WEEK_SCHEMA = "week_start date, requests bigint, unscored bigint, psi double"
# Orders that arrive together have nearby IDs, so each micro-batch touches only a few partitions.
ORDER_PERIOD = "pmod(order_id div 1000000, 1024)"


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming online applications with the credit scorecard and write each to ``scores`` exactly once."""
    job_dir = _folder(spark, "stream_score_applications", output_dir)
    scores = InsertOnceTable(
        spark, f"{job_dir}/scores", SCORE_SCHEMA, ["request_id"], order="applied_at"
    )
    apps_stream = stream_table(spark, data_dir, "live_apps", files_per_batch)
    scored = load_scorecard(spark, data_dir, CREDIT_MODEL).score(apps_stream)
    period = F.trunc(utc_date(F.col("applied_at")), "month").alias("period")
    _run_available_now(
        scored.select("request_id", "applied_at", "score", "unbinned", period),
        job_dir,
        scores.insert,
    )
    return scores.read()


def stream_stability_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track the population stability index (PSI) of online scores against historical scores, per UTC week.

    ``requests`` stores the week and score of each deduplicated request. Whenever requests arrive for a week,
    however late, that week's row in ``weeks`` is recomputed from ``requests``.
    """
    job_dir = _folder(spark, "stream_stability_monitor", output_dir)
    requests = InsertOnceTable(
        spark, f"{job_dir}/requests", REQUEST_SCHEMA, ["request_id"], order="request_id"
    )
    versions = InsertOnceTable(
        spark,
        f"{job_dir}/weeks",
        WEEK_SCHEMA,
        ["week_start", "requests"],
        order="week_start",
    )
    weeks = UpsertTable(versions, "week_start", rank="-requests")
    scorecard = load_scorecard(spark, data_dir, CREDIT_MODEL)
    baseline = ScoreBaseline.of(
        scorecard.score(read_table(spark, data_dir, "credit_apps")), CREDIT_BANDS
    )

    def upsert_weekly_psi(batch_df: DataFrame) -> None:
        psi_df = baseline.compare(
            requests.read(requests.insert(batch_df)), ["week_start"]
        )
        updates_df = psi_df.selectExpr(
            "week_start", "rows AS requests", "unscored", "psi"
        )
        weeks.upsert(updates_df.withColumn("period", F.year("week_start")))

    scored = scorecard.score(
        stream_table(spark, data_dir, "live_apps", files_per_batch)
    )
    weekly = scored.select(
        "request_id",
        F.trunc(utc_date(F.col("applied_at")), "week").alias("week_start"),
        "score",
    )
    _run_available_now(
        weekly.withColumn("period", F.col("week_start")), job_dir, upsert_weekly_psi
    )
    return Run(spark, "published", job_dir).finish(weeks=weeks.read())["weeks"]


def stream_first_order_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the first entry of each order into ``orders``, handling duplicate and out-of-order entries.

    The streaming state holds the earliest entry seen so far. Lateness is unbounded, so there is no watermark.
    """
    job_dir = _folder(spark, "stream_first_order_entries", output_dir)
    keys = ["order_id", "entry_id"]
    versions = InsertOnceTable(
        spark, f"{job_dir}/orders", SCHEMAS["credit_orders"], keys, order="order_id"
    )
    orders = UpsertTable(versions, "order_id", rank="entry_id")
    earliest = first_per_key(
        stream_table(spark, data_dir, "credit_orders", files_per_batch),
        ["order_id"],
        "entry_id",
    )
    _run_available_now(
        earliest.withColumn("period", F.expr(ORDER_PERIOD)), job_dir, orders.upsert
    )
    return Run(spark, "published", job_dir).finish(orders=orders.read())["orders"]


def _folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return f"{output_dir}/{job}" if output_dir else Run(spark, job).folder


def _run_available_now(
    stream_df: DataFrame, job_dir: str, write_batch: Callable[[DataFrame], object]
) -> None:
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: write_batch(batch_df)
    )
    writer.option("checkpointLocation", f"{job_dir}/checkpoint").trigger(
        availableNow=True
    ).start().awaitTermination()
