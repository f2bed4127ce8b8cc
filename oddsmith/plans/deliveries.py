"""Jobs that ingest and score batches of raw text files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators.bins import RANGE
from oddsmith.operators.scorecard import Scorecard
from oddsmith.plans.inputs import CREDIT_MODEL, LOAN_MODEL, load_scorecard
from oddsmith.session import checkpoint
from oddsmith.sources.columns import CREDIT_FEATURE_TYPES
from oddsmith.sources.runs import Run
from oddsmith.sources.text_files import CsvExport, CsvFiles, parse_records, read_lines


def load_export_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    header_line: int = 2,
) -> DataFrame:
    """Load a directory of CSV exports into one typed table, handling varying column order and multiline fields.

    Reads from ``data_dir``. Writes ``records`` keyed by file and record number, the ``column_types``
    inferred from all records, and a ``quarantine`` table of records with the wrong field count.
    """
    run = Run(spark, "load_export_files", output_dir)
    files = CsvFiles(spark, data_dir, header_line)
    column_types = run.save("column_types", files.column_types())
    return run.finish(
        records=files.typed_records(column_types), quarantine=files.rejected
    )["records"]


def score_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    credit_dir: str = "",
    loan_dir: str = "",
) -> DataFrame:
    """Score each line of the headerless credit files and loan exports with the production scorecards.

    Writes ``scores`` keyed by model, file and line, and a ``quarantine`` table of lines with a non-null ``problem``.
    The score is null for quarantined lines and for lines with a value that matches no bin.
    """
    if not (credit_dir or loan_dir):
        raise ValueError("name a folder of credit files, one of loan exports, or both")
    scored_dfs = []
    for model_name, input_dir, parse in (
        (CREDIT_MODEL, credit_dir, _parse_credit_records),
        (LOAN_MODEL, loan_dir, _parse_loan_records),
    ):
        if input_dir:
            card = load_scorecard(spark, data_dir, model_name)
            scored_dfs.append(
                card.score(parse(read_lines(spark, input_dir), card)).select(
                    F.lit(model_name).alias("model_name"),
                    "file_name",
                    F.col("line_no").cast("int"),
                    "problem",
                    F.expr("if(problem IS NULL, score, NULL) AS score"),
                    F.expr("if(problem IS NULL, NULL, raw_line) AS raw_line"),
                )
            )
    lines = checkpoint(reduce(DataFrame.union, scored_dfs))
    quarantine_df = lines.filter("problem IS NOT NULL").drop("score")
    outputs = Run(spark, "score_delivery", output_dir).finish(
        scores=lines.drop("raw_line"), quarantine=quarantine_df
    )
    return outputs["scores"]


def _parse_credit_records(lines: DataFrame, _: Scorecard) -> DataFrame:
    return parse_records(lines, CREDIT_FEATURE_TYPES)


def _parse_loan_records(lines: DataFrame, card: Scorecard) -> DataFrame:
    numeric_features = {
        feature_bin.feature for feature_bin in card.bins if feature_bin.kind == RANGE
    }
    column_types = {
        name: "double" if name in numeric_features else "string"
        for name in card.bins.features
    }
    return CsvExport(lines).checked_records(column_types)
