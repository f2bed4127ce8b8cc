"""Versioned output storage for batch jobs.

Each run writes its tables to a new directory, ``<output_dir>/<job>/<start time>-<random>/<table>``.
Outputs are immutable, so a rerun can't duplicate rows, a failed run can't corrupt the last successful
one, and the mappings and scorecards behind an earlier score remain available for audit. A run is
visible to readers only once it finishes, so they never mix tables from different runs.
"""

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession

from oddsmith.session import run_concurrently, hadoop_path, get_checkpoint_dir

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


class Run:
    """Output writer for one job run. Uses the shared checkpoint directory if ``output_dir`` is not set."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self.folder = f"{_job_dir(spark, job, output_dir)}/{run_id}"
        log.info("%s writes to %s", job, self.folder)

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        path = f"{self.folder}/{name}"
        (df.coalesce(1) if df.isLocal() else df).write.parquet(
            path, partitionBy=partition_by
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def save_stage(self, name: str, stage: Transformer) -> None:
        """Write a fitted MLlib model or pipeline."""
        stage.save(f"{self.folder}/{name}")

    def save_all(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently and return DataFrames backed by the written files.

        If building a table triggers Spark jobs, pass a callable so that those jobs also run concurrently.
        """

        def build_and_save(name: str) -> DataFrame:
            return self.save(
                name, tables[name]() if callable(tables[name]) else tables[name]
            )

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [partial(build_and_save, name) for name in tables]
                ),
            )
        )

    def finish(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write the remaining tables with :meth:`save_all` and mark the run as complete."""
        saved_tables = self.save_all(**tables)
        file_system, marker_path = hadoop_path(
            self.spark, f"{self.folder}/{FINISHED_MARKER}"
        )
        file_system.create(marker_path).close()
        return saved_tables


class LatestRun:
    """Reader for a job's latest finished run. Stays pinned to that run even if a newer one finishes."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        job_dir = _job_dir(spark, job, output_dir)
        marker_paths = glob_paths(spark, f"{job_dir}/*/{FINISHED_MARKER}")
        if not marker_paths:
            raise FileNotFoundError(f"no run under {job_dir} has finished")
        self.spark = spark
        self.folder = max(marker_paths).removesuffix(f"/{FINISHED_MARKER}")

    def table(self, name: str) -> DataFrame:
        """Read a table written by the run."""
        return self.spark.read.parquet(self._path(name))

    def stage(self, name: str) -> Transformer:
        """Load an MLlib model or pipeline written by the run, resolving its class from the saved metadata."""
        return DefaultParamsReader.loadParamsInstance(self._path(name), self.spark)

    def _path(self, name: str) -> str:
        if not glob_paths(self.spark, f"{self.folder}/{name}"):
            raise FileNotFoundError(f"the run {self.folder} has written no {name}")
        return f"{self.folder}/{name}"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern on any Hadoop-compatible file system."""
    file_system, glob_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    ]


def _job_dir(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return f"{output_dir or get_checkpoint_dir(spark) + '/oddsmith'}/{job}"
