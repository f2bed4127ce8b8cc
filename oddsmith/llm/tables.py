"""Helpers for reading the corpus and materialising intermediate tables so that they survive executor loss."""

import math
import uuid
from collections.abc import Iterator
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.session import apply_defaults, hadoop_path, get_checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_shared_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory shared by all executors."""
    return f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, by default to the shared directory, and read it back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics. It also
    lets adaptive query execution split skewed keys when two stored tables are joined.
    """
    path = path or new_shared_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchDir:
    """Context manager that creates a shared temporary directory for intermediate tables and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = new_shared_path(spark)
        self._file_system, self._location = hadoop_path(spark, self._folder)

    def __enter__(self) -> Self:
        self._file_system.mkdirs(self._location)
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)

    def new_uri(self) -> str:
        """Return a unique, fully qualified URI in the directory, which tasks can also open."""
        return f"{self._file_system.makeQualified(self._location).toString()}/{uuid.uuid4().hex}"

    def store(self, df: DataFrame) -> DataFrame:
        """Store ``df`` in the scratch directory. The result is only readable inside the ``with`` block."""
        return store(df, f"{self._folder}/{uuid.uuid4().hex}")

    def store_counting(self, df: DataFrame, flag: str) -> tuple[DataFrame, int]:
        """Store ``df`` and return it with the number of rows where ``flag`` is true."""
        # An Observation would save this small scan, but leaves the session unserialisable, which breaks MLlib models.
        stored_df = self.store(df)
        return stored_df, stored_df.filter(flag).count()


def text_hash(docs: DataFrame) -> Column:
    """Hash ``text`` to distinguish documents whose ``doc_id`` is null or duplicated."""
    return F.xxhash64(docs["text"].cast("string")).alias("text_hash")


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether every ``doc_id`` is unique and non-null, without reading the text column."""
    return (
        docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty()
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``ids``, using a null-safe anti join."""
    excluded_ids = store(ids.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )


def collect_in_chunks(
    lookup_df: DataFrame, row_bytes: Column, max_bytes: int
) -> Iterator[pa.Table]:
    """Collect the distinct rows of a lookup table to the driver in chunks of up to roughly ``max_bytes``."""
    distinct_df = lookup_df.distinct()
    n_chunks = math.ceil(
        (distinct_df.agg(F.sum(row_bytes)).first()[0] or 1) / max_bytes
    )
    for chunk_index in range(n_chunks):
        yield distinct_df.filter(
            F.pmod(F.xxhash64(*distinct_df.columns), n_chunks) == chunk_index
        ).toArrow()
