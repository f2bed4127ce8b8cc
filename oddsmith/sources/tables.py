"""Schemas and readers for the lender's tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from oddsmith.session import apply_defaults, checkpoint
from oddsmith.sources import columns

MIN_TASK_ROWS = 1_500


def _columns_ddl(names: Iterable[str], dtype: str) -> str:
    return ", ".join(f"{name} {dtype}" for name in names)


_CREDIT_FEATURES_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in columns.CREDIT_FEATURE_TYPES.items()
)
_FILE_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, raw_line string"
_LOAN_TEXTS = (
    *columns.LOAN_CATEGORIES,
    *columns.LOAN_FREE_TEXTS,
    "description",
    "member_ref",
    *columns.LOAN_MONTHS,
    "revol_util",
    *columns.RATING_COLUMNS,
    *columns.POST_ORIGINATION_TEXTS,
)

SCHEMAS = {
    "credit_apps": f"app_id bigint, {_CREDIT_FEATURES_DDL}, target int",
    "credit_orders": (
        f"entry_id bigint, order_id bigint, apply_time string, job_time string, {_CREDIT_FEATURES_DDL}, target int"
    ),
    "live_apps": f"request_id bigint, applied_at timestamp, received_at timestamp, {_CREDIT_FEATURES_DDL}",
    "bureau_reports": "report_id bigint, app_id bigint, bureau string, p_bad double",
    "credit_file_lines": _FILE_LINES_SCHEMA,
    "loan_file_lines": _FILE_LINES_SCHEMA,
    "loan_book": (
        f"loan_id bigint, loan_status string, {_columns_ddl(columns.LOAN_MEASURES, 'double')}, "
        f"{_columns_ddl(_LOAN_TEXTS, 'string')}, {_columns_ddl(columns.POST_ORIGINATION_AMOUNTS, 'double')}"
    ),
    "model_bins": (
        "bin_id bigint, model_name string, feature string, bin_no int, kind string, "
        "bin_low double, bin_up double, members array<string>, woe double"
    ),
    "model_terms": "term_id bigint, model_name string, term string, coef double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, or infer the schema if none is declared."""
    apply_defaults(spark)
    return (
        spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    ).parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(rows: DataFrame, key: str, reused: bool = False) -> DataFrame:
    """Repartition a table by a unique ``key`` if it has too few input splits to use every core.

    Intended for jobs with expensive per-row work. Set ``reused`` to checkpoint the result if it will be
    scanned repeatedly. Larger tables are returned unchanged, without a shuffle or a checkpoint.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        len(rows.inputFiles()) >= num_cores
        or rows.select(key).rdd.getNumPartitions() > num_cores
    ):
        return rows
    num_partitions = min(rows.count() // MIN_TASK_ROWS, num_cores)
    repartitioned_df = (
        rows.repartition(num_partitions, key) if num_partitions > 1 else rows
    )
    return checkpoint(repartitioned_df) if reused else repartitioned_df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    apply_defaults(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
