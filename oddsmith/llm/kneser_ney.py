"""An interpolated modified Kneser-Ney language model (Chen and Goodman 1998), trained with Spark.

A text's tokens are its ASCII-lowercased words plus one end token. No n-grams are pruned.

Each order takes one shuffle. N-grams are sharded by the hash of the full n-gram, so frequent words and
contexts cause no skew. Each shard's task writes its sorted hash arrays and emits counts for the next lower
order: every distinct n-gram adds one continuation to its suffix and one successor to its prefix.
An n-gram's row therefore holds both its count and its statistics as a context, and scoring needs one
lookup per token and order, in files that the workers memory-map. Scoring requires no shuffle.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmith.llm.arrays import (
    sizes_to_offsets,
    hash_columns,
    narrowed,
    concat_ranges,
    sliding_window_columns,
    make_struct_array,
)
from oddsmith.llm.count_blocks import (
    merge_shard_blocks,
    encode_shard_blocks,
    sum_by_key,
)
from oddsmith.llm.hash_arrays import (
    ShardedHashTable,
    create_folder,
    distribute_tables,
    write_shard,
)
from oddsmith.llm.tables import new_shared_path
from oddsmith.llm.words import TextBlock, block_slices, map_text_blocks
from oddsmith.session import ship_package

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START, _UNKNOWN, _FIRST_ID = 0, 1, 2
_END_HASH = 0
_TEXT_BLOCK_BYTES = 3 * 2**20
# New words are rare, so a vocabulary shard can cover ``shard_tokens`` times this many bytes of text.
_BYTES_PER_NEW_WORD = 32
# Row layout below the highest order: count, sum of successor counts, and number of successors seen 1, 2 and 3+ times.
_ROW_WIDTH = 5
# A message holds either a block of counts for a shard or a finished shard's count stats, forwarded to the last stage.
_MESSAGE_DDL = "shard int, block binary, tally array<bigint>"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.binary(), "tally": pa.list_(pa.int64())}
)
_COUNT_STAT_FIELDS = ("total", "distinct", "once", "twice", "thrice", "four_times")


@dataclass(frozen=True)
class KneserNey:
    """A model stored in ``folder``. ``tallies`` holds ``_COUNT_STAT_FIELDS`` for the vocabulary, then each order."""

    folder: str
    order: int
    word_shards: int
    gram_shards: int = 0
    tallies: Sequence[Sequence[int]] = ()

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_tokens: int = 10**6,
    ) -> Self:
        """Train on the ``text`` column and write the model to a new ``folder``, by default under the shared folder.

        A null or empty text contributes only its end token, and duplicate rows count each time. Empty input
        gives an empty vocabulary, where the unknown token has probability 1. One shard is created per
        ``shard_tokens`` tokens, which bounds task memory. The folder must be mounted on all machines or
        be on storage that Arrow can write to, and takes about 8 bytes per token.
        """
        spark = docs.sparkSession
        texts = docs.selectExpr("string(text) AS text")
        ship_package(spark)
        total_bytes = texts.selectExpr(
            "count(*) + coalesce(sum(octet_length(text)), 0)"
        ).first()[0]
        word_shards = math.ceil(total_bytes / (shard_tokens * _BYTES_PER_NEW_WORD))
        model = cls(
            create_folder(spark, folder or new_shared_path(spark)), order, word_shards
        )
        count_stats = [[0] * len(_COUNT_STAT_FIELDS)] * (order + 1)
        if total_bytes:
            words = texts.mapInArrow(model._send_words, _MESSAGE_DDL)
            count_stats = _collect_count_stats(
                _write_shards(words, word_shards, model._write_words)
            )
            model = replace(
                model, gram_shards=math.ceil(count_stats[0][0] / shard_tokens)
            )
            messages = texts.mapInArrow(model._send_grams, _MESSAGE_DDL)
            for length in range(order, 0, -1):
                messages = _write_shards(
                    messages, model.gram_shards, partial(model._write_grams, length)
                )
            count_stats += _collect_count_stats(messages)
        metadata_json = json.dumps(asdict(replace(model, tallies=count_stats)))
        spark.range(1, numPartitions=1).select(F.lit(metadata_json)).write.text(
            f"{model.folder}/model"
        )
        return cls.load(spark, model.folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model that ``train`` wrote to ``folder``."""
        model = cls(**json.loads(spark.read.text(f"{folder}/model").first().value))
        distribute_tables(spark, model.folder)
        return model

    @property
    def train_tokens(self) -> int:
        return self.tallies[0][0]

    def discounts(self, length: int) -> np.ndarray:
        """Return the discounts for n-grams of this length with counts of 0, 1, 2 and 3+."""
        count_freqs = np.array(self.tallies[length][2:])
        with np.errstate(divide="ignore", invalid="ignore"):
            estimates = (
                np.arange(1, 4)
                - np.arange(2, 5)
                * count_freqs[0]
                / (count_freqs[0] + 2 * count_freqs[1])
                * count_freqs[1:]
                / count_freqs[:-1]
            )
        return np.array(
            [
                0,
                *np.where(
                    (estimates > 0) & (count_freqs[1:] > 0),
                    estimates,
                    FALLBACK_DISCOUNTS,
                ),
            ]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

        ``score`` is the log10 probability of the whole text. ``base_score`` is the same under a baseline
        unigram model with add-one smoothing. All out-of-vocabulary tokens map to one unknown token. Empty
        input returns an empty result, and other columns may have any names.
        """
        result_type = "n_tokens bigint, n_known bigint, base_score double, score double"
        scored = docs.select(
            "doc_id",
            map_text_blocks(self._score, result_type, _TEXT_BLOCK_BYTES).alias("own"),
        )
        return scored.selectExpr(
            "doc_id", "own.*", "pow(10, -own.score / own.n_tokens) AS perplexity"
        )

    @cached_property
    def _tables(self) -> list[ShardedHashTable]:
        """The vocabulary table (id and count per token), followed by one n-gram table per order."""
        lengths = range(1, self.order + 1)
        ngram_tables = (
            ShardedHashTable(
                self.folder, f"order{n}", self.gram_shards, self._row_width(n)
            )
            for n in lengths
        )
        return [
            ShardedHashTable(self.folder, "words", self.word_shards, 2),
            *ngram_tables,
        ]

    def _row_width(self, length: int) -> int:
        return 1 if length == self.order else _ROW_WIDTH

    def _send_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = (
            sum_by_key(_with_unit_counts([_hash_tokens(texts)[0]]), 1)
            for texts in _iter_text_blocks(batches)
        )
        return _counts_to_messages(counts, 1, self.word_shards)

    def _write_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write a vocabulary shard. Ids follow frequency rank within the shard, so most are small and compress well."""
        shard = TaskContext.get().partitionId()
        hashes, counts = merge_shard_blocks(
            (block for batch in batches for block in batch["block"]), 2, 1
        )
        ranked = np.lexsort((hashes, counts))[::-1]
        ids = (
            _FIRST_ID
            + shard
            + self.word_shards * np.arange(len(ranked), dtype=np.uint64)
        )
        keys = hash_columns([hashes[ranked]])
        columns = np.stack([ids, counts[ranked]])
        write_shard(self.folder, "words", shard, keys, columns, whole_keys=True)
        yield _count_stats_message(shard, 0, counts)

    def _send_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def extract_ngrams(texts: pa.Array) -> np.ndarray:
            padded_ids, positions, _, _ = self._encode(texts)
            return _with_unit_counts(
                [padded_ids[positions - lag] for lag in reversed(range(self.order))]
            )

        return _counts_to_messages(
            map(extract_ngrams, _iter_text_blocks(batches)),
            self.order,
            self.gram_shards,
        )

    def _write_grams(
        self, length: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        stats_batches = []

        def iter_blocks() -> Iterator[pa.Scalar]:
            for batch in batches:
                stats_batches.append(batch.filter(batch["tally"].is_valid()))
                yield from batch["block"].drop_null()

        ngrams, columns = np.split(
            merge_shard_blocks(iter_blocks(), length + self._row_width(length), length),
            [length],
        )
        write_shard(self.folder, f"order{length}", shard, hash_columns(ngrams), columns)
        yield from (*stats_batches, _count_stats_message(shard, length, columns[0]))
        if length > 1:
            yield from _counts_to_messages(
                _lower_order_counts(ngrams, columns[0]), length - 1, self.gram_shards
            )

    def _encode(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids (each text left-padded with start tokens), positions, training counts and text lengths."""
        tokens, sizes = _hash_tokens(texts)
        token_idx, unique_tokens = pd.factorize(tokens)
        ids, counts = self._tables[0].look_up(hash_columns([unique_tokens]))
        padded_offsets = sizes_to_offsets(sizes + self.order - 1)
        positions = concat_ranges(padded_offsets[:-1] + self.order - 1, sizes)
        padded_ids = np.full(padded_offsets[-1], _START, np.uint64)
        padded_ids[positions] = np.maximum(ids, _UNKNOWN)[token_idx]
        return padded_ids, positions, counts[token_idx], sizes

    def _score(self, texts: pa.Array) -> pa.Array:
        if self.train_tokens:
            padded_ids, positions, counts, sizes = self._encode(texts)
            probabilities = self._probabilities(padded_ids, positions)
        else:
            tokens, sizes = _hash_tokens(texts)
            counts = np.zeros(len(tokens))
            probabilities = np.ones(len(tokens))
        starts = sizes_to_offsets(sizes)[:-1]
        base_probs = (counts + 1) / (self.train_tokens + self.tallies[0][1] + 1)
        return make_struct_array(
            n_tokens=sizes,
            n_known=np.add.reduceat(counts > 0, starts, dtype=np.int64),
            base_score=np.add.reduceat(np.log10(base_probs), starts),
            score=np.add.reduceat(np.log10(probabilities), starts),
        )

    def _probabilities(
        self, padded_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Interpolate each order, starting from the uniform distribution. Unseen contexts use the lower order."""
        probabilities = np.full(len(positions), 1 / (self.tallies[0][1] + 1))
        total, distinct, once, twice, *_ = self.tallies[1]
        successor_counts = (once, twice, distinct - once - twice)
        for length in range(1, self.order + 1):
            keys = hash_columns(sliding_window_columns(padded_ids, length))
            # Only unigrams repeat often enough within a block to be worth deduplicating before the lookup.
            ngram_idx, keys = (
                pd.factorize(keys) if length == 1 else (np.arange(len(keys)), keys)
            )
            columns, discounts = self._tables[length].look_up(keys), self.discounts(
                length
            )
            counts = columns[0][ngram_idx[positions - length + 1]]
            backoff_mass = sum(
                discount * count
                for discount, count in zip(discounts[1:], successor_counts)
            )
            mass = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
            )
            np.divide(mass, total, out=probabilities, where=total > 0)
            if length < self.order:
                context_idx = ngram_idx[positions - length]
                total, *successor_counts = (
                    column[context_idx] for column in columns[1:]
                )
        return probabilities


def _iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][rows]
        for batch in batches
        for rows in block_slices(batch["text"], _TEXT_BLOCK_BYTES)
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the token count of each text."""
    words = TextBlock(pc.ascii_lower(texts)).words()
    return np.insert(words.hashes, words.bounds[1:], _END_HASH), words.counts + 1


def _with_unit_counts(key_columns: list[np.ndarray]) -> np.ndarray:
    return np.stack(
        [*map(narrowed, key_columns), np.ones(len(key_columns[0]), np.uint8)]
    )


def _lower_order_counts(ngrams: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield continuation counts for the suffixes of distinct n-grams, then successor counts for their prefixes."""
    ngrams = ngrams[:, counts > 0]
    counts = counts[counts > 0]
    zeros = np.zeros_like(counts)
    yield np.stack([*ngrams[1:], zeros + 1, *[zeros] * (_ROW_WIDTH - 1)])
    yield np.stack([*ngrams[:-1], zeros, counts, counts == 1, counts == 2, counts > 2])


def _counts_to_messages(
    counts: Iterable[np.ndarray], key_rows: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    for shard_ids, blocks in encode_shard_blocks(counts, key_rows, num_shards):
        yield pa.record_batch(
            [shard_ids.tolist(), blocks, [None] * len(blocks)],
            schema=_MESSAGE_ARROW_SCHEMA,
        )


def _count_stats_message(shard: int, length: int, counts: np.ndarray) -> pa.RecordBatch:
    stats = [
        length,
        int(counts.sum()),
        np.count_nonzero(counts),
        *((counts == k).sum() for k in range(1, 5)),
    ]
    return pa.record_batch([[shard], [None], [stats]], schema=_MESSAGE_ARROW_SCHEMA)


def _write_shards(messages: DataFrame, num_shards: int, write_fn) -> DataFrame:
    """Run ``write_fn`` once per shard, in the partition whose id equals the shard id."""
    return messages.repartitionById(num_shards, "shard").mapInArrow(
        write_fn, _MESSAGE_DDL
    )


def _collect_count_stats(messages: DataFrame) -> list[list[int]]:
    sums = (F.sum(F.col("tally")[i]) for i in range(1, len(_COUNT_STAT_FIELDS) + 1))
    return [
        list(row[1:])
        for row in sorted(messages.groupBy(F.col("tally")[0]).agg(*sums).collect())
    ]
