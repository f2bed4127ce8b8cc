"""Check that each job with a reference query matches DuckDB's result and has a scalable physical plan."""

import re

import pytest

from oddsmith.cli import JOBS
from oddsmith.sources.runs import Run
from oddsmith.statements import list_sql_jobs, load_job_sql
from tests.helpers import assert_same_table, physical_plan


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_reference_query(spark, data_dir, db, monkeypatch, job):
    plans = []

    def capture_plan_and_save(run, name, df, *args, original_save=Run.save, **kwargs):
        plans.append(physical_plan(df))
        return original_save(run, name, df, *args, **kwargs)

    def capture_plan_and_checkpoint(
        df, original_checkpoint=type(spark.range(0)).checkpoint
    ):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(Run, "save", capture_plan_and_save)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", capture_plan_and_checkpoint)
    result = JOBS[job](spark, data_dir)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", "".join([*plans, physical_plan(result)])
    )
    assert_same_table(result.toArrow(), db.sql(load_job_sql(job)).to_arrow_table())


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = physical_plan(JOBS["stratified_split"](spark, data_dir))
    assert (
        "PushedFilters: [In(target, [1,2])]" in plan
        and "ReadSchema: struct<app_id:bigint,target:int>" in plan
    )
    assert "Exchange" not in plan
