"""Shared fixtures: a single Spark session and the generated lender tables used by the job tests."""

import os
from functools import cache

import numpy as np
import pandas as pd
import pytest

from oddsmith.operators.frames import create_local_df
from oddsmith.session import CHECKPOINT_DIR_KEY, build_session
from oddsmith.sources.runs import LatestRun
from tests.helpers import connect_duckdb


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the job tests read",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Use a time zone far from UTC to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs span partition boundaries as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def db(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def applications(db) -> pd.DataFrame:
    query = "SELECT * EXCLUDE (target), target - 1 AS is_bad FROM credit_apps WHERE target IN (1, 2) ORDER BY app_id"
    return db.sql(query).to_arrow_table().to_pandas()


@pytest.fixture(scope="session")
def loans(db) -> pd.DataFrame:
    loan_book = (
        db.sql("SELECT * FROM loan_book ORDER BY loan_id").to_arrow_table().to_pandas()
    )
    labels = {
        "Current": 0,
        "Fully Paid": 0,
        "Charged Off": 1,
        "Late (16-30 days)": 1,
        "Late (31-120 days)": 1,
    }
    return loan_book[loan_book.loan_status.isin(labels)].assign(
        is_bad=lambda df: df.loan_status.map(labels)
    )


@pytest.fixture(scope="session")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("outputs"))


@pytest.fixture(scope="session")
def run_job(spark, data_dir, output_dir):
    """Provide a cached runner that executes each job once and returns its result and an output table reader."""

    @cache
    def run(job):
        result = job(spark, data_dir, output_dir).toArrow().to_pandas()
        return (
            result,
            lambda name: LatestRun(spark, job.__name__, output_dir)
            .table(name)
            .toArrow()
            .to_pandas(),
        )

    return run


@pytest.fixture(scope="session")
def table(spark):
    """Provide a factory that builds a small DataFrame with a few partitions from a DDL schema and rows."""

    def create_df(ddl, rows, partitions=3):
        native_rows = [
            [value.item() if isinstance(value, np.generic) else value for value in row]
            for row in rows
        ]
        return create_local_df(spark, native_rows, ddl).coalesce(partitions)

    return create_df
