"""Jobs that ingest raw data and prepare clean tables for modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.functions import text
from oddsmith.operators import cleaning, selection
from oddsmith.operators.features import months_elapsed, safe_ratio
from oddsmith.operators.profiling import profile_column_counts
from oddsmith.plans.inputs import label_targets, labelled_loans
from oddsmith.sources.columns import (
    POST_ORIGINATION_COLUMNS,
    CREDIT_FEATURE_TYPES,
    CREDIT_FEATURES,
    LOAN_CATEGORIES,
    LOAN_FREE_TEXTS,
    LOAN_MEASURES,
    LOAN_MONTHS,
    RATING_COLUMNS,
)
from oddsmith.sources.runs import Run
from oddsmith.sources.tables import read_table, repartition_if_small
from oddsmith.sources.text_files import CsvExport, parse_records

# Replaces an annual income of zero to avoid division by zero in the payment-to-income ratio.
NOMINAL_INCOME = 10.0

DERIVED_FEATURES = (
    "revol_util",
    "mth_interval",
    "sec_mth_interval",
    "issue_m",
    "pay_in_rate",
    "coll_loan_rate",
    "credit_open_rate",
    "revol_total_rate",
    "good_bankcard_rate",
    "good_rev_accts_rate",
)
MODELLING_FEATURES = (*DERIVED_FEATURES, *LOAN_MEASURES, *LOAN_CATEGORIES)


def ingest_credit_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each non-blank line of the headerless credit files into typed columns, or record its parse error.

    Lines are parsed once and written to the ``lines/outcome=accepted`` partition or, with their raw text, to
    ``lines/outcome=quarantine``. Each run writes its own tables, so reruns never create duplicates.
    """
    parsed_df = parse_records(
        read_table(spark, data_dir, "credit_file_lines"), CREDIT_FEATURE_TYPES
    )
    validated_df = parsed_df.selectExpr(
        "* EXCEPT (raw_line)",
        "if(problem IS NULL, NULL, raw_line) AS raw_line",
        "if(problem IS NULL, 'accepted', 'quarantine') AS outcome",
    )
    run = Run(spark, "ingest_credit_file", output_dir)
    lines = run.save("lines", validated_df, partition_by="outcome")
    run.finish()
    return lines.select("line_id", "problem", *CREDIT_FEATURES, "is_bad")


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the loan export schema from all records, since a single value can change a column's type."""
    return CsvExport(
        repartition_if_small(read_table(spark, data_dir, "loan_file_lines"), "line_id")
    ).column_types()


def ingest_loan_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the loan export records with an inferred schema. Writes ``column_types`` and ``loans``."""
    run = Run(spark, "ingest_loan_export", output_dir)
    export = CsvExport(
        repartition_if_small(read_table(spark, data_dir, "loan_file_lines"), "line_id")
    )
    return run.finish(
        loans=export.typed_records(run.save("column_types", export.column_types()))
    )["loans"]


def deduplicate_and_clean_entries(entries: DataFrame) -> DataFrame:
    """Keep the first entry per order, strip noise tokens from its account status, parse dates and add a 0/1 label."""
    cleaned_df = cleaning.first_per_key(entries, ["order_id"], "entry_id").withColumns(
        {
            "status_account": text.strip_tokens(F.col("status_account")),
            "apply_time": text.parse_date(F.col("apply_time")),
            "job_time": text.parse_date(F.col("job_time")),
        }
    )
    return label_targets(cleaned_df, keep_others=True)


def clean_credit_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and clean the raw credit orders to one row per order. Writes ``orders`` and ``row_counts``."""
    entries = read_table(spark, data_dir, "credit_orders")
    outputs = Run(spark, "clean_credit_orders", output_dir).finish(
        orders=deduplicate_and_clean_entries(entries),
        row_counts=cleaning.duplicate_counts(entries, "order_id", "entry_id"),
    )
    return outputs["orders"]


def screen_columns(loans: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the first matching exclusion reason for each of ``columns``, or 'kept' if none applies."""
    counts = profile_column_counts(loans, columns)
    exclusions = {
        "after_lending": POST_ORIGINATION_COLUMNS,
        "rating": RATING_COLUMNS,
        "sparse": selection.sparse_columns(counts),
        "constant": selection.constant_columns(counts),
        "dominant": selection.dominated_columns(loans, counts),
        "free_text": LOAN_FREE_TEXTS,
    }
    return selection.first_verdicts(loans.sparkSession, counts, exclusions)


def screen_loan_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine which loan columns are eligible for modelling. Writes the labelled ``loans`` with those columns."""
    loans = repartition_if_small(
        labelled_loans(spark, data_dir), "loan_id", reused=True
    )
    cleaning.require_columns(
        loans, [*POST_ORIGINATION_COLUMNS, *RATING_COLUMNS, *LOAN_FREE_TEXTS]
    )
    verdicts = screen_columns(
        loans,
        [column for column in loans.columns if column not in ("loan_id", "is_bad")],
    )
    screened_df = cleaning.drop_columns(
        loans, selection.features_where(verdicts, "verdict != 'kept'")
    )
    Run(spark, "screen_loan_columns", output_dir).finish(
        loans=screened_df, verdicts=verdicts
    )
    return verdicts.withColumnRenamed("feature", "column_name")


def derive_features(loans: DataFrame) -> DataFrame:
    """Parse the month and percentage strings, and add credit history lengths, the issue month and six ratios."""
    issue_date, earliest_credit_date, secondary_earliest_credit_date = (
        text.parse_month(F.col(column)) for column in LOAN_MONTHS
    )
    income = F.when(F.col("annual_inc") == 0, NOMINAL_INCOME).otherwise(
        F.col("annual_inc")
    )
    payment_to_income = safe_ratio(F.col("installment") * 12, income, cap=2)
    return loans.withColumns(
        {
            "revol_util": text.parse_percent(F.col("revol_util")),
            "mth_interval": months_elapsed(earliest_credit_date, issue_date),
            "sec_mth_interval": months_elapsed(
                secondary_earliest_credit_date, issue_date
            ),
            "issue_m": F.month(issue_date),
            # Precision is irrelevant once payments reach income, so bucket the ratio as 1 or 2 (the cap).
            "pay_in_rate": F.when(
                payment_to_income >= 1, F.floor(payment_to_income)
            ).otherwise(payment_to_income),
            "coll_loan_rate": safe_ratio(
                F.col("tot_coll_amt"), F.col("installment"), cap=1
            ),
            "credit_open_rate": safe_ratio(F.col("open_acc"), F.col("total_acc")),
            "revol_total_rate": safe_ratio(F.col("revol_bal"), F.col("tot_cur_bal")),
            "good_bankcard_rate": safe_ratio(F.col("num_bc_sats"), F.col("num_bc_tl")),
            "good_rev_accts_rate": safe_ratio(
                F.col("num_rev_tl_bal_gt_0"), F.col("num_rev_accts")
            ),
        }
    )


def prepare_loan_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label the loans and derive features, dropping rows without a good or bad status, including empty rows.

    Writes the ``modelling_table``, which also contains the raw numeric and categorical features.
    """
    loans = repartition_if_small(labelled_loans(spark, data_dir), "loan_id")
    features_df = derive_features(loans).select(
        "loan_id", "is_bad", *MODELLING_FEATURES
    )
    saved_df = Run(spark, "prepare_loan_features", output_dir).finish(
        modelling_table=features_df
    )["modelling_table"]
    return saved_df.select("loan_id", "is_bad", *DERIVED_FEATURES)


def fill_missing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty loan rows and fill missing values with sentinels: -7777 if numeric, 'NA' if categorical."""
    loans = read_table(spark, data_dir, "loan_book")
    columns = (*LOAN_MEASURES, *LOAN_CATEGORIES)
    non_empty_df = cleaning.drop_empty_rows(
        loans, [column for column in loans.columns if column != "loan_id"]
    )
    return cleaning.fill_sentinels(non_empty_df.select("loan_id", *columns), columns)


def fill_loan_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features of all loans with the labelled loans' means, for models that reject nulls."""
    loans = read_table(spark, data_dir, "loan_book").select("loan_id", *LOAN_MEASURES)
    return cleaning.fill_means(loans, LOAN_MEASURES, labelled_loans(spark, data_dir))
