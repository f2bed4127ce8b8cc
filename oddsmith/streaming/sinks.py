"""Keyed Parquet sinks for ``foreachBatch``. A batch may be replayed after a failure, so both are idempotent.

Both are append-only and write only new rows. Each batch reads only the ``period`` partitions that it touches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.operators.cleaning import first_per_key
from oddsmith.operators.frames import create_local_df
from oddsmith.session import checkpoint
from oddsmith.sources.runs import glob_paths


@dataclass(frozen=True)
class InsertOnceTable:
    """An append-only table deduplicated on ``keys``, regardless of how often or how late a row is delivered.

    Keys are checked against the table itself, so the stream needs neither a watermark nor unbounded state.
    Duplicates must have the same ``period`` partition and the same value in the non-null sort column ``order``,
    because the lookup scans only the batch's partitions and its range of that column.
    """

    spark: SparkSession
    path: str
    ddl: str
    keys: Sequence[str]
    order: str

    def read(self, periods: list | None = None) -> DataFrame:
        """Read the whole table, or only the given ``period`` partitions."""
        period_glob = (
            "*" if periods is None else "{" + ",".join(map(str, periods)) + "}"
        )
        paths = glob_paths(self.spark, f"{self.path}/period={period_glob}")
        return (
            self.spark.read.schema(self.ddl).parquet(*paths)
            if paths
            else create_local_df(self.spark, [], self.ddl)
        )

    def insert(self, batch_df: DataFrame) -> list:
        """Append the rows with new keys and return the periods present in the batch."""
        # A stateful stream's batch must be computed exactly once, even if an executor is lost.
        batch_df = checkpoint(batch_df)
        bounds_df = batch_df.groupBy("period").agg(F.min(self.order), F.max(self.order))
        periods, min_values, max_values = bounds_df.toArrow().to_pydict().values()
        if periods:
            existing_df = self.read(periods).filter(
                F.col(self.order).between(min(min_values), max(max_values))
            )
            new_df = batch_df.distinct().join(
                existing_df.select(*self.keys), list(self.keys), "left_anti"
            )
            # Range partitioning limits the periods each task writes and spreads a skewed period across tasks.
            sort_cols = dict.fromkeys(["period", self.order, *self.keys])
            sorted_df = new_df.repartitionByRange(*sort_cols).sortWithinPartitions(
                *sort_cols
            )
            sorted_df.write.mode("append").partitionBy("period").parquet(self.path)
        return periods


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that stores all ``versions`` and returns the lowest-ranked row per ``key``.

    ``rank`` is a SQL expression on the row, independent of its batch, so replays and arrival order have no effect.
    """

    versions: InsertOnceTable
    key: str
    rank: str

    def read(self) -> DataFrame:
        ranked_df = self.versions.read().withColumn("_rank", F.expr(self.rank))
        return first_per_key(ranked_df, [self.key], "_rank").drop("_rank")

    def upsert(self, rows: DataFrame) -> None:
        """Append the new versions in ``rows``, which must include a ``period`` column."""
        self.versions.insert(rows)
