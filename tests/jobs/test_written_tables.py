"""Tests for the auxiliary tables that jobs write alongside their main result."""

import csv

import pytest

from oddsmith.operators.scorecard import Scorecard
from oddsmith.plans import deliveries, encoding, exploration, intake, scoring
from oddsmith.plans.inputs import read_live_requests
from oddsmith.sources import columns
from oddsmith.sources.runs import LatestRun
from tests.helpers import compute_scorecard_scores, collect_sorted_rows


def test_credit_ingestion_is_idempotent(spark, data_dir, tmp_path):
    for _ in range(2):
        result = intake.ingest_credit_file(spark, data_dir, str(tmp_path)).toPandas()
    run = LatestRun(spark, "ingest_credit_file", str(tmp_path))
    accepted, quarantine = (
        run.table(f"lines/outcome={outcome}").toPandas()
        for outcome in ("accepted", "quarantine")
    )
    quarantine = quarantine[["line_id", "file_name", "line_no", "raw_line", "problem"]]
    assert sorted([*accepted.line_id, *quarantine.line_id]) == sorted(
        set(result.line_id)
    )
    assert quarantine.notna().all(axis=None) and set(quarantine.problem) == {
        "field_count",
        "number",
        "target",
    }


def test_loan_export_ingestion_matches_csv_reader(run_job, db):
    result, read_output = run_job(intake.ingest_loan_export)
    column_types = read_output("column_types").sort_values("column_no")
    parsers = [
        {"bigint": int, "double": float, "string": str}[name]
        for name in column_types.inferred_type
    ]
    expected = {}
    for file_name, line_no, line in db.sql(
        "SELECT file_name, line_no, raw_line FROM loan_file_lines"
    ).fetchall():
        if line_no > 2 and len(fields := next(csv.reader([line]))) == 66:
            expected[file_name, line_no] = [
                parse(field) if field else None for parse, field in zip(parsers, fields)
            ]
    loaded = result.astype(object).where(result.notna(), None).itertuples(index=False)
    assert {
        (file_name, line_no): fields for file_name, line_no, *fields in loaded
    } == expected


def test_order_cleaning_reports_row_counts(run_job, db):
    _, read_output = run_job(intake.clean_credit_orders)
    counts_query = "SELECT count(*), count(DISTINCT credit_orders), count(DISTINCT order_id) FROM credit_orders"
    assert (
        list(read_output("row_counts").itertuples(index=False))
        == db.sql(counts_query).fetchall()
    )


def test_exploration_report(run_job):
    _, read_output = run_job(exploration.explore_credit_orders)
    assert set(read_output("box_stats").feature) == set(columns.NUMERIC_FEATURES)
    assert len(read_output("histograms")) == 7 * 2 * 20
    assert read_output("levels").groupby(
        "feature"
    ).row_share.sum().to_numpy() == pytest.approx([1] * 13)
    assert read_output("levels").level.isna().any()


def test_screened_and_modelling_tables_exclude_leakage_columns(run_job):
    screening, read_output = run_job(intake.screen_loan_columns)
    assert set(read_output("loans")) == {
        "loan_id",
        "is_bad",
        *screening.column_name[screening.verdict == "kept"],
    }
    excluded_cols = (
        columns.POST_ORIGINATION_COLUMNS
        + columns.RATING_COLUMNS
        + columns.LOAN_FREE_TEXTS
        + columns.LOAN_MONTHS
    )
    assert not set(run_job(intake.prepare_loan_features)[1]("modelling_table")) & set(
        excluded_cols
    )


def test_every_request_is_encoded_or_reported_as_rejected(run_job):
    one_hot, read_output = run_job(encoding.onehot_encode_applications)
    assert set(read_output("refused").request_id) == set(
        one_hot.request_id[one_hot.status != "ok"]
    )
    assert len(read_output("vocabulary")) == len(one_hot.indicators.dropna().iloc[0])
    woe_encoded, read_output = run_job(encoding.woe_encode_applications)
    assert sorted(
        [*woe_encoded.request_id, *read_output("left_out").request_id]
    ) == sorted(one_hot.request_id)
    assert len(read_output("information_values")) == 9


def test_wide_dummy_table_matches_indicators(run_job):
    result, read_output = run_job(encoding.dummy_encode_loans)
    wide = (
        read_output("wide_table")
        .set_index("loan_id")
        .drop(columns=list(columns.LOAN_MEASURES))
    )
    assert wide.loc[result.loan_id].to_numpy().tolist() == [
        list(vector) for vector in result.indicators
    ]


def test_persisted_scorecard_reproduces_scores(spark, data_dir, run_job, tmp_path):
    scoring.scorecard_points(spark, data_dir, str(tmp_path))
    scorecard = Scorecard.from_table(
        LatestRun(spark, "scorecard_points", str(tmp_path))
        .table("cards")
        .where("model_name = 'credit'")
    )
    scores = (
        scorecard.score(read_live_requests(spark, data_dir))
        .select("request_id", "score")
        .dropna()
    )
    assert (
        dict(scores.collect())
        == run_job(scoring.score_applications)[0]
        .set_index("request_id")
        .score.dropna()
        .to_dict()
    )


def test_score_delivery_scores_valid_lines_and_quarantines_malformed_lines(
    spark, data_dir, db, applications, loans, tmp_path
):
    """Input files are generated from table rows and include deliberately malformed lines."""
    credit = (
        applications.dropna()
        .head(3)
        .astype(dict.fromkeys(columns.NUMERIC_FEATURES, int))
    )
    loan = loans.drop(columns="is_bad").head(3)
    records = (
        credit[list(columns.CREDIT_FEATURES)]
        .assign(target=1)
        .to_csv(sep=" ", header=False, index=False)
    )
    non_numeric_line = (
        loan.head(1)
        .assign(**dict.fromkeys(columns.LOAN_MEASURES, "n/a"))
        .to_csv(header=False, index=False)
    )
    export = f"Notice\n{loan.to_csv(index=False)}{non_numeric_line}\nTotal\n"
    files = {"credit/may/a.txt": f"\n{records}cut\n", "loan/b.csv": export}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(text, "utf-8")

    scores = deliveries.score_delivery(
        spark, data_dir, f"{tmp_path}/out", f"{tmp_path}/credit", f"{tmp_path}/loan"
    )
    assert collect_sorted_rows(scores) == [
        *(
            ("credit", "may/a.txt", line_no, None, score)
            for line_no, score in enumerate(
                compute_scorecard_scores(db, credit, "credit"), 2
            )
        ),
        ("credit", "may/a.txt", 5, "field_count", None),
        *(
            ("loan", "b.csv", line_no, None, score)
            for line_no, score in enumerate(
                compute_scorecard_scores(db, loan, "loan"), 3
            )
        ),
        ("loan", "b.csv", 6, "number", None),
        ("loan", "b.csv", 8, "field_count", None),
    ]
    quarantine = LatestRun(spark, "score_delivery", f"{tmp_path}/out").table(
        "quarantine"
    )
    assert collect_sorted_rows(quarantine, "line_no", "raw_line") == [
        (5, "cut"),
        (6, non_numeric_line.rstrip("\n")),
        (8, "Total"),
    ]
