"""Helpers for conversations of any length, stored as one row per turn (``conv_id``, ``turn``, ``role``, ``text``)."""

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from oddsmith.llm.arrays import batch_by_weight
from oddsmith.llm.tables import ScratchDir
from oddsmith.operators.ordering import row_numbers
from oddsmith.session import ship_package

_PREFIX_CHARS = 16
_DIGESTS_PER_BATCH = 10_000


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Cast the four turn columns, fill null roles and texts with '', and add ``said``, the SHA-256 of role and text."""
    fill_exprs = (
        f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")
    )
    content_hash = F.expr("unhex(sha2(concat(length(role), ':', role, text), 256))")
    return turns.selectExpr(
        "bigint(conv_id) AS conv_id", "bigint(turn) AS turn", *fill_exprs
    ).withColumn("said", content_hash)


def add_turn_positions(turns: DataFrame, *text_metrics: Column) -> DataFrame:
    """Apply :func:`normalize_turns`, replace the text with ``text_metrics``, and add a 1-based ``position``.

    Turns are ordered by ``turn``, nulls first. Ties are broken by role, text prefix and content hash,
    which gives a consistent order across conversations without shuffling the full text.
    """
    text_prefix = F.left("text", F.lit(_PREFIX_CHARS)).alias("opening")
    with ScratchDir(turns.sparkSession) as scratch:
        metrics_df = scratch.store(
            normalize_turns(turns).select(
                "conv_id", "turn", "role", "said", text_prefix, *text_metrics
            )
        )
        return row_numbers(
            metrics_df, ["turn", "role", "opening", "said"], by=["conv_id"]
        ).drop("opening")


def sha256_by_key(
    df: DataFrame, key: str, order_col: str, text: Column, separator: str
) -> DataFrame:
    """Compute the ``sha256`` of each ``key``'s ``text`` values, sorted by ``order_col`` and joined with ``separator``.

    SHA-256 can't be partially aggregated, so a single task processes all rows for a key. The rows are
    hashed incrementally, and the concatenated text is never materialised.
    """
    ship_package(df.sparkSession)
    schema = StructType().add(key, df.schema[key].dataType).add("sha256", "string")
    row_type = to_arrow_type(schema)
    separator_bytes = separator.encode()

    def hash_group(rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(rows)[1])
        for _, text_bytes in rows:
            hasher.update(separator_bytes + text_bytes)
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(batch[0].to_pylist(), batch[2].to_pylist()) for batch in batches
        )
        digests = (
            (group_key, hash_group(group_rows))
            for group_key, group_rows in groupby(rows, itemgetter(0))
        )
        for digest_batch in batch_by_weight(digests, lambda _: 1, _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(digest_batch, row_type))

    sorted_df = (
        df.select(key, order_col, text.cast("binary"))
        .repartition(key)
        .sortWithinPartitions(key, order_col)
    )
    return sorted_df.mapInArrow(hash_partition, schema)
