"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

import pytest

from oddsmith.cli import JOBS

ROOT = Path(__file__).parents[1]


def test_all_jobs_are_documented():
    assert re.findall(
        r"^\| `(\w+)`", (ROOT / "docs" / "jobs.md").read_text("utf-8"), re.MULTILINE
    ) == list(JOBS)


@pytest.fixture
def run_example(spark):
    """Provide a function that finds a README example by keyword, runs it on synthetic loans and returns its globals."""
    loans_df = spark.range(3_000).selectExpr(
        "id",
        "pmod(hash(id, 1), 90000) AS income",
        "18 + pmod(hash(id, 2), 60) AS age",
        "concat('r', id % 9) AS region",
        "int(pmod(hash(id, 3), 100000) > 2 * income) AS is_bad",
    )

    def run(keyword: str) -> dict:
        readme = (ROOT / "README.md").read_text("utf-8")
        namespace = {"loans": loans_df}
        (example,) = (
            code
            for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
            if keyword in code
        )
        exec(example, namespace)
        return namespace

    return run


def test_operator_example(run_example):
    assert run_example("split_rows")["power"].first().auc > 0.85


def test_recipe_example(run_example):
    namespace = run_example("scorecard_pipeline")
    assert {row.feature for row in namespace["card"].collect()} == {"income"}
    assert {row.feature for row in namespace["removed"].collect()} == {"age", "region"}


def test_calibration_example(run_example):
    namespace = run_example("Calibrator")
    assert all(
        band.expected == pytest.approx(band.bad)
        for band in namespace["by_band"].collect()
    )
    assert namespace["contest"].first().verdict == "better"
