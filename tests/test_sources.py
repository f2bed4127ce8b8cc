"""The files and malformed lines in this module are synthetic test data."""

from types import SimpleNamespace

import pytest

from oddsmith import cli
from oddsmith.session import get_checkpoint_dir
from oddsmith.sources.runs import LatestRun, Run
from oddsmith.sources.tables import repartition_if_small
from oddsmith.sources.text_files import CsvExport, CsvFiles, parse_records, read_lines
from tests.helpers import collect_sorted_rows


def test_lines_are_numbered_across_file_splits(spark, tmp_path, many_partitions):
    files = {
        "a.txt": [f"line {i}" for i in range(300)],
        "b 5%+.txt": ["only", "", "three"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        actual = collect_sorted_rows(read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, i, line)
        for name, lines in files.items()
        for i, line in enumerate(lines, 1)
    ]
    assert actual == expected


def test_parse_records_casts_fields_or_reports_first_error(table):
    expected = {
        "A11 12 0.5 1": (None, "A11", 12, 0.5, 0),
        "\t NA   NA\tNA 2 ": (None, None, None, None, 1),
        "A11 12 0.5": ("field_count", None, None, None, None),
        "A11 x 0.5 1 1": ("field_count", None, None, None, None),
        "A11 12k 0.5 3": ("number", None, None, None, None),
        "A11 12 0.5 01": ("target", None, None, None, None),
    }
    lines_df = table("raw_line string", zip([*expected, "", " \t"]))
    parsed_df = parse_records(
        lines_df, {"code": "string", "months": "int", "rate.pct": "double"}
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_csv_export_is_read_with_inferred_schema(spark, tmp_path):
    header = 'A notice, with a comma\nid,"amount",name,empty\n'
    (tmp_path / "a.csv").write_text(
        header + '1,10,"Smith, ""Al""",\n2,,NA,\n3,4\n\nTotal: 2\n'
    )
    (tmp_path / "b.csv").write_text(header + '"3",1e3,7,""\n4,1,2,3,4\n')
    export = CsvExport(read_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(export.column_types()) == [
        (1, "id", 3, 3, 3, "bigint"),
        (2, "amount", 2, 1, 2, "double"),
        (3, "name", 3, 1, 1, "string"),
        (4, "empty", 0, 0, 0, "double"),
    ]
    typed_df = export.typed_records(export.column_types())
    assert collect_sorted_rows(typed_df, *export.names) == [
        (1, 10.0, 'Smith, "Al"', None),
        (2, None, "NA", None),
        (3, 1000.0, "7", None),
    ]


def test_csv_files_handles_multiline_records_and_per_file_headers(spark, tmp_path):
    files = {
        "a.csv": 'Notice\nid,amount,note\n1,10,"two\nlines, ""quoted"""\n\n2,,C:\\\n3,4\n4,1,"id\n\n"\nTotal: 3\n',
        "b [5%].csv": 'A notice, and, three fields\r\nnote,id,"term"\r\n"é",5,36\r\nx,6,60,extra\r\nNA,7,\r\n',
        "c.csv": "Nothing today\nid,amount,note\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    export = CsvFiles(spark, str(tmp_path))
    typed_df = export.typed_records(export.column_types())
    assert typed_df.dtypes[2:] == [
        ("id", "bigint"),
        ("amount", "double"),
        ("note", "string"),
        ("term", "double"),
    ]
    assert collect_sorted_rows(typed_df) == [
        ("a.csv", 1, 1, 10, 'two\nlines, "quoted"', None),
        ("a.csv", 2, 2, None, "C:\\", None),
        ("a.csv", 4, 4, 1, "id\n\n", None),
        ("b [5%].csv", 1, 5, None, "é", 36),
        ("b [5%].csv", 3, 7, None, "NA", None),
    ]
    rejected = [
        (name, record_no, raw.strip())
        for name, record_no, raw in collect_sorted_rows(export.rejected)
    ]
    assert rejected == [
        ("a.csv", 3, "3,4"),
        ("a.csv", 5, "Total: 3"),
        ("b [5%].csv", 2, "x,6,60,extra"),
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [("Notice\n", "no file has a header"), ("Notice\nid,ID\n", "twice")],
)
def test_csv_files_rejects_missing_header_or_duplicate_columns(
    spark, tmp_path, content, complaint
):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        CsvFiles(spark, str(tmp_path))


def test_latest_run_reads_consistent_snapshot_of_last_completed_run(spark, tmp_path):
    def write_run(num_rows: int, finish: bool = True) -> None:
        run = Run(spark, "job", str(tmp_path))
        run.save("maps", spark.range(num_rows))
        if finish:
            run.finish(model=spark.range(num_rows))

    write_run(1)
    write_run(2)
    write_run(3, finish=False)
    latest_run = LatestRun(spark, "job", str(tmp_path))
    write_run(4)
    assert (latest_run.table("maps").count(), latest_run.table("model").count()) == (
        2,
        2,
    )
    with pytest.raises(FileNotFoundError):
        latest_run.table("other")


def test_repartitions_only_tables_with_few_partitions_and_enough_rows(spark, tmp_path):
    run = Run(spark, "job", str(tmp_path))
    parallelism = spark.sparkContext.defaultParallelism
    tiny_df = run.save("tiny", spark.range(0, 1_000, 1, 1))
    small_df = run.save("small", spark.range(0, 10_000 * parallelism, 1, 1))
    large_df = run.save(
        "large", spark.range(0, 10_000 * parallelism, 1, 2 * parallelism)
    )
    assert repartition_if_small(small_df, "id").rdd.getNumPartitions() == parallelism
    assert (
        repartition_if_small(tiny_df, "id") is tiny_df
        and repartition_if_small(large_df, "id") is large_df
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_cli_runs_job_and_saves_result(spark, data_dir, tmp_path, capsys):
    cli.main(["status_class_balance", "--data", data_dir, "--output", str(tmp_path)])
    assert "Fully Paid" in capsys.readouterr().out
    assert (
        LatestRun(spark, "status_class_balance-result", str(tmp_path))
        .table("result")
        .count()
        > 0
    )
