"""Exact text deduplication that shuffles only likely duplicates (Sanders, Schlag and Müller, 2013).

1. Each partition hashes its texts to short fingerprints, sorts them, and sends each fingerprint range to
   that range's *owner* as one Golomb-coded message. This costs about 1.5 bytes per document.
2. The owner responds to each message with a bitmap of the fingerprints it received more than once.
3. Each partition reads its responses and rescans its texts. A text with a unique fingerprint has no
   duplicates. The rest are *candidates*, and only those are shuffled and compared byte by byte.

A partition sends each fingerprint at most twice and each candidate text once, so large duplicate groups
do not cause task skew. A text is treated as unique only if a response confirms its own fingerprint. If
the two scans are partitioned differently, there are more candidates but the result is the same.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsmith.llm import golomb
from oddsmith.llm.arrays import sizes_to_offsets, run_starts
from oddsmith.llm.tables import ScratchDir, store
from oddsmith.operators.joins import join_lookup
from oddsmith.session import ship_package

_MESSAGE_SCHEMA = "sender int, owner int, count bigint, code binary"


@dataclass(frozen=True)
class Exchange:
    """Fingerprint exchange between partitions and ``owners``, each responsible for ``span`` consecutive values."""

    owners: int
    span: int

    def fingerprints(self, hashes: pa.Array) -> np.ndarray:
        return hashes.to_numpy() % (self.owners * self.span)

    def messages(self, sender: int, fingerprints: np.ndarray) -> pa.RecordBatch:
        """Encode the sender's fingerprints as one message per destination owner. Duplicates are sent twice."""
        distinct, counts = np.unique(fingerprints, return_counts=True)
        owner_ids, local_fingerprints = np.divmod(
            np.repeat(distinct, np.minimum(counts, 2)), self.span
        )
        bounds = np.append(run_starts(owner_ids), len(owner_ids))
        payloads = pa.array(
            [
                golomb.encode(local_fingerprints[start:end], self.span)
                for start, end in pairwise(bounds)
            ],
            pa.binary(),
        )
        routing_columns = {
            "sender": np.full(len(payloads), sender, np.int32),
            "owner": owner_ids[bounds[:-1]].astype(np.int32),
        }
        return pa.record_batch(
            routing_columns | {"count": np.diff(bounds), "code": payloads}
        )

    def answers(self, messages: pa.Table) -> pa.Table:
        """Add a ``bitmap`` to each of an owner's messages, flagging the fingerprints received more than once.

        Responses include the encoded fingerprints because tasks keep no state between scans.
        """
        received = np.concatenate(self._decoded(messages))
        _, distinct_idx, counts = np.unique(
            received, return_inverse=True, return_counts=True
        )
        is_duplicate = counts[distinct_idx] > 1
        bounds = sizes_to_offsets(messages["count"].to_numpy())
        bitmaps = [
            np.packbits(is_duplicate[start:end]).tobytes()
            for start, end in pairwise(bounds)
        ]
        return messages.append_column("bitmap", pa.array(bitmaps, pa.binary()))

    def cleared(self, responses: pa.Table) -> Iterator[np.ndarray]:
        """Yield the fingerprints that each response marks as unique."""
        for owner_id, bitmap, local_fingerprints in zip(
            responses["owner"].to_pylist(),
            responses["bitmap"],
            self._decoded(responses),
        ):
            is_duplicate = np.unpackbits(
                np.frombuffer(bitmap.as_py(), np.uint8), count=len(local_fingerprints)
            )
            yield owner_id * self.span + local_fingerprints[is_duplicate == 0]

    def _decoded(self, messages: pa.Table) -> list[np.ndarray]:
        payloads = messages["code"].to_pylist()
        counts = messages["count"].to_pylist()
        return [
            golomb.decode(payload, count, self.span)
            for payload, count in zip(payloads, counts)
        ]


@dataclass(frozen=True)
class ExactDedup:
    """Deduplicates rows (``doc_id``, ``text``) by exact text match, keeping the largest id in each group.

    Null text is treated as empty, and texts may be any length. Null ids sort lowest. Exactly one row per
    group is kept, even if rows are identical or share an id. Empty input produces an empty result, and
    extra columns may have any name.

    One in 2 ** ``precision_bits`` unique texts is a false positive. Each adds one text to the shuffle but
    never affects the result. Each owner holds at most about ``rows_per_owner`` fingerprints.
    """

    precision_bits: int = 10
    rows_per_owner: int = 2_000_000

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``."""
        texts = docs.select("doc_id", _text_or_empty(docs["text"]).alias("text"))
        with ScratchDir(docs.sparkSession) as scratch:
            candidate_text = F.when(
                self.is_suspect(texts, scratch), F.col("text")
            ).alias("text")
            rank = F.struct(
                "doc_id", F.monotonically_increasing_id().alias("row_no")
            ).alias("rank")
            flagged = store(
                texts.select(
                    rank, _digest(F.col("text")).alias("text_sha256"), candidate_text
                )
            )
        candidates = flagged.filter("text IS NOT NULL")
        aggregations = F.max("rank").alias("best"), F.count("*").alias("copies")
        group_stats = store(
            candidates.groupBy("text_sha256", "text").agg(*aggregations)
        )
        # If comparing the full texts found no hash collisions, the digest alone is a safe join key.
        if group_stats.groupBy("text_sha256").count().filter("count > 1").isEmpty():
            grouped = join_lookup(
                candidates.drop("text"), group_stats.drop("text"), ["text_sha256"]
            )
        else:
            grouped = join_lookup(
                candidates, group_stats, ["text_sha256", "text"]
            ).drop("text")
        singletons = flagged.filter("text IS NULL").selectExpr(
            "rank", "text_sha256", "rank AS best", "1L AS copies"
        )
        return grouped.unionByName(singletons).selectExpr(
            "rank.doc_id",
            "best.doc_id AS keep_id",
            "copies AS group_size",
            "rank = best AS kept",
            "text_sha256",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct text, with all columns unchanged."""
        with ScratchDir(docs.sparkSession) as scratch:
            flagged = store(
                docs.select(
                    F.struct("*").alias("row"),
                    self.is_suspect(docs, scratch).alias("suspect"),
                )
            )
        text = _text_or_empty(F.col("row.text"))
        rank = F.struct("row.doc_id", F.xxhash64(F.to_json("row")))
        deduplicated = (
            flagged.filter("suspect")
            .groupBy(F.xxhash64(text), text)
            .agg(F.max_by("row", rank).alias("row"))
        )
        return (
            flagged.filter("NOT suspect")
            .select("row.*")
            .union(deduplicated.select("row.*"))
        )

    def is_suspect(self, docs: DataFrame, scratch: ScratchDir) -> Column:
        """Run the fingerprint exchange and return a predicate on ``docs`` that is true for every duplicated text.

        Responses are written to ``scratch``, one directory per partition, and read by that partition's task.
        """
        spark = docs.sparkSession
        row_count = docs.count()
        hashes = F.xxhash64(_text_or_empty(docs["text"]))
        ship_package(spark)
        num_owners = max(
            math.ceil(row_count / self.rows_per_owner),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        exchange = Exchange(
            num_owners, (row_count << self.precision_bits) // num_owners + 1
        )
        responses_uri = scratch.new_uri()

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if fingerprints := [exchange.fingerprints(batch[0]) for batch in batches]:
                yield exchange.messages(
                    TaskContext.get().partitionId(), np.concatenate(fingerprints)
                )

        def build_responses(messages: pa.Table) -> pa.Table:
            return exchange.answers(messages)

        def flag_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            response_tables = _read_parquet_folder(
                f"{responses_uri}/sender={TaskContext.get().partitionId()}"
            )
            known_unique = np.sort(
                np.concatenate(
                    [
                        [-1],
                        *(
                            fingerprints
                            for table in response_tables
                            for fingerprints in exchange.cleared(table)
                        ),
                    ]
                )
            )
            for fingerprints in map(exchange.fingerprints, batches):
                yield pa.array(
                    known_unique.take(
                        np.searchsorted(known_unique, fingerprints), mode="clip"
                    )
                    != fingerprints
                )

        messages_by_owner = (
            docs.select(hashes)
            .mapInArrow(encode_partition, _MESSAGE_SCHEMA)
            .repartitionById(num_owners, "owner")
        )
        responses = messages_by_owner.groupBy("owner").applyInArrow(
            build_responses, f"{_MESSAGE_SCHEMA}, bitmap binary"
        )
        responses.repartition(num_owners, "sender").write.parquet(
            responses_uri, partitionBy="sender"
        )
        return F.arrow_udf(flag_candidates, "boolean").asNondeterministic()(hashes)


def _text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _read_parquet_folder(uri: str) -> Iterator[pa.Table]:
    """Yield one table per Parquet file in a directory, or nothing if the directory does not exist."""
    file_system, folder = fs.FileSystem.from_uri(uri)
    for entry in file_system.get_file_info(
        fs.FileSelector(folder, allow_not_found=True)
    ):
        if entry.extension == "parquet":
            with file_system.open_input_file(entry.path) as source:
                yield pq.ParquetFile(source).read(use_threads=False)
