"""Detect benchmark items in training documents, including edited or reworded copies.

N-grams that are rare in the benchmark serve as seeds. A single scan joins passages to items on these
seeds, prunes pairs whose score upper bound is too low, and aligns the rest word by word. Frequency is
measured in the benchmark rather than the corpus, because leaked n-grams become common in the corpus.

A run of common n-grams long enough to count as a leak by itself is a *shared segment*. It is searched
for once, like an item, and only the passages containing it are aligned with the items that share it.
The benchmark side of the join is broadcast to avoid shuffling text.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from oddsmith.llm.alignment import GAP, MATCH, MISMATCH, align
from oddsmith.llm.arrays import (
    sizes_to_offsets,
    hash_columns,
    mix64,
    concat_ranges,
    run_starts,
    sliding_window_columns,
)
from oddsmith.llm.tables import collect_in_chunks, store, text_hash
from oddsmith.llm.words import TextBlock, Words, block_slices, byte_class
from oddsmith.session import ship_package

_ASCII_SEPARATORS = byte_class(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_LEAK_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, score int, similarity double, first_word bigint, last_word bigint"
_TEXT_BLOCK_BYTES = 4 * 2**20
_JOIN_BATCH_SIZE = 2**20
_CELLS_PER_BATCH = 2**17
# Start and end code points of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_BOUNDS = (
    0xE00,
    0xF00,
    0x1000,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
    0xF900,
    0xFB00,
)
# General, ideographic and full-width punctuation.
_UNICODE_SEPARATOR_BOUNDS = (
    0x2000,
    0x2080,
    0x3000,
    0x3040,
    0xFF00,
    0xFF10,
    0xFF1A,
    0xFF21,
)

# One column per candidate passage: target index, text index and estimated start word of the match.
Passages = np.ndarray


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric words, so matching ignores case, punctuation and whitespace.

    In scripts written without spaces, each character is treated as a word.
    """
    block = TextBlock(pc.utf8_lower(texts))
    data = block.data
    separator_mask = block.mask(_ASCII_SEPARATORS).copy()
    three_byte_idx = np.add.outer(np.flatnonzero(data >> 4 == 0xE), range(3))
    code_points = (data[three_byte_idx] & [0xF, 0x3F, 0x3F]) @ [1 << 12, 1 << 6, 1]
    is_separator, is_unspaced = (
        np.searchsorted(bounds, code_points, "right") % 2 == 1
        for bounds in (_UNICODE_SEPARATOR_BOUNDS, _UNSPACED_SCRIPT_BOUNDS)
    )
    # U+0080 to U+00BF contain additional spaces and quotation marks.
    separator_mask[np.add.outer(np.flatnonzero(data == 0xC2), range(2))] = (
        separator_mask[three_byte_idx[is_separator | is_unspaced]]
    ) = True
    words = block.words(separator_mask)
    char_starts = three_byte_idx[is_unspaced, 0]
    insert_idx = np.searchsorted(words.starts, char_starts)
    return Words(
        block,
        np.insert(words.starts, insert_idx, char_starts),
        np.insert(words.ends, insert_idx, char_starts + 3),
    )


@dataclass(frozen=True)
class _SearchTargets:
    """Index of search targets: the benchmark items followed by their shared segments.

    ``hashes`` holds the concatenated word hashes, delimited by ``bounds``, and ``required`` holds each
    target's minimum score. ``owners`` maps a shared segment to the items containing it and its offset in
    each. ``seeds`` maps each n-gram size to the sorted n-grams with their targets and offsets.
    """

    item_ids: list[int | None]
    hashes: np.ndarray
    bounds: np.ndarray
    required: np.ndarray
    owners: dict[int, np.ndarray]
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def leaks_in(self, words: Words) -> Iterator[tuple]:
        """Yield the text index, item id, score, similarity and span of each passage that meets its score threshold."""
        for candidates in self.passages(words):
            yield from self._leaks_among(words, candidates)

    def passages(self, words: Words) -> Iterator[Passages]:
        """Yield candidate passages around seed hits in bounded batches.

        Start offsets are rounded down to a stride of half the target length to deduplicate hits from the same copy.
        """
        for ngram_size, (seed_ngrams, seed_targets, offsets) in self.seeds.items():
            ngrams, positions = words.grams(ngram_size)
            is_seed = pd.Series(ngrams).isin(seed_ngrams).to_numpy()
            ngrams = ngrams[is_seed]
            positions = positions[is_seed]
            seed_starts = np.searchsorted(seed_ngrams, ngrams)
            counts = np.searchsorted(seed_ngrams, ngrams, "right") - seed_starts
            for low, high in pairwise(
                [*run_starts(counts.cumsum() // _JOIN_BATCH_SIZE), len(counts)]
            ):
                seed_idx = concat_ranges(seed_starts[low:high], counts[low:high])
                hits = np.repeat(positions[low:high], counts[low:high])
                target_idx = seed_targets[seed_idx]
                text_idx = words.text_no[hits]
                starts = hits - words.bounds[text_idx] - offsets[seed_idx]
                starts -= starts % _stride(self.sizes[target_idx])
                yield pd.DataFrame(
                    {"target": target_idx, "text": text_idx, "begin": starts}
                ).drop_duplicates().to_numpy().T

    def _leaks_among(self, words: Words, passages: Passages) -> Iterator[tuple]:
        for target_idx, text_idx, start, score, *span in self._aligned(words, passages):
            if target_idx in self.owners:
                items, offsets = self.owners[target_idx]
                yield from self._leaks_among(
                    words,
                    np.stack([items, np.full_like(items, text_idx), start - offsets]),
                )
            else:
                yield text_idx, self.item_ids[target_idx], score, score / (
                    MATCH * self.sizes[target_idx]
                ), *span

    def _aligned(self, words: Words, passages: Passages) -> Iterator[tuple]:
        """Yield passages that meet their threshold, with score and span. Targets of similar length are batched."""
        padded_lengths = np.ceil(
            2 ** (np.ceil(4 * np.log2(self.sizes[passages[0]])) / 4)
        ).astype(int)
        for length in np.unique(padded_lengths):
            # Widen the window to allow for words inserted on either side of the seed.
            bucket = passages[:, padded_lengths == length]
            window = np.arange(-_stride(length), length + 2 * _stride(length))
            batch_size = _CELLS_PER_BATCH // len(window) + 1
            for batch in np.split(
                bucket, range(batch_size, bucket.shape[1], batch_size), axis=1
            ):
                target_idx, text_idx, start = batch[:, :, None]
                in_bounds = (start + window >= 0) & (
                    start + window < words.counts[text_idx]
                )
                passage_hashes = (
                    words.hashes.take(
                        words.bounds[text_idx] + start + window, mode="clip"
                    )
                    * in_bounds
                )
                in_target = in_bounds & self._vocabularies.take(
                    self._slots(target_idx, passage_hashes)
                )
                may_match = _score_upper_bounds(in_target) >= self.required[batch[0]]
                if not may_match.any():
                    continue
                batch = batch[:, may_match]
                target_idx = target_idx[may_match]
                positions = np.arange(length)
                # Passages are padded with 0 and targets with 1, so padding never matches.
                target_hashes = self.hashes.take(
                    self.bounds[target_idx] + positions, mode="clip"
                )
                scores, match_starts, match_ends = align(
                    np.where(positions < self.sizes[target_idx], target_hashes, 1),
                    passage_hashes[may_match],
                )
                spans = batch[2] + window[0] + [match_starts, match_ends - 1]
                yield from np.vstack([batch, scores, spans]).T[
                    scores >= self.required[batch[0]]
                ].tolist()

    @cached_property
    def _vocabularies(self) -> np.ndarray:
        """Single-hash Bloom filter of each target's words, with a false positive rate of at most 1/16."""
        bloom_filter = np.zeros(16 << len(self.hashes).bit_length(), bool)
        bloom_filter[
            self._slots(np.repeat(np.arange(len(self.sizes)), self.sizes), self.hashes)
        ] = True
        return bloom_filter

    def _slots(self, target_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (mix64(target_idx.astype(np.uint64)) + hashes).view(np.int64) & (
            16 << len(self.hashes).bit_length()
        ) - 1


@dataclass(frozen=True)
class Decontamination:
    """Detects benchmark items (``item_id``, ``text``) that have leaked into documents.

    A passage is aligned with an item if they share an n-gram of ``seed_words`` words that occurs at most
    ``max_seed_count`` times in the benchmark, or if it contains one of the item's shared segments. Every
    verbatim excerpt that meets the score threshold is therefore found, and each text's result is independent
    of the rest of the corpus. An item shorter than ``seed_words`` is its own seed, so exclude generic items
    such as 'yes' that could appear in any text.

    A matching word scores 2, and a substitution, insertion or deletion scores -1. A passage is a leak if it
    reaches ``min_similarity`` times the item's maximum score, or the score of ``sure_words`` matching words.
    Scores below that of ``min_words`` matching words are treated as coincidental unless the whole item matches.

    Items and texts that are null or have no words never match, and empty input produces no leaks. Each text
    is evaluated independently, even with a null or duplicate id, and extra columns may have any name. A
    benchmark larger than ``max_broadcast_bytes`` is searched in chunks, each with its own seeds.
    """

    seed_words: int = 3
    max_seed_count: int = 4
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    max_broadcast_bytes: int = 16 * 2**20

    def leaks(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the top-scoring passage per contaminated document (``doc_id``, ``text_hash``) and ``item_id``.

        Each row has the ``score``, the ``similarity`` (1 for a full verbatim copy), and ``first_word`` and
        ``last_word`` as zero-based indices into the text's words from :func:`extract_normalized_words`.
        Ties go to the last passage.
        """
        ship_package(docs.sparkSession)
        texts = docs.select("doc_id", text_hash(docs), F.expr("string(text) AS text"))
        items = benchmark.selectExpr("item_id", "string(text) AS text")
        chunks = collect_in_chunks(
            items,
            F.coalesce(F.octet_length("text"), F.lit(0)) + 32,
            self.max_broadcast_bytes,
        )
        passages = reduce(
            DataFrame.union,
            (self._searched(texts, self.targets(chunk)) for chunk in chunks),
        )
        best_match = F.max(
            F.struct("score", "similarity", "first_word", "last_word")
        ).alias("best")
        group_keys = ["doc_id", "text_hash", "item_id"]
        return (
            passages.groupBy(group_keys).agg(best_match).select(*group_keys, "best.*")
        )

    def filter(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated documents and return the remaining rows unchanged."""
        contaminated = store(self.leaks(docs, benchmark).select("doc_id", "text_hash"))
        join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
            text_hash(docs) == contaminated["text_hash"]
        )
        return docs.join(contaminated, join_condition, "left_anti")

    def required_score(self, word_count: int) -> int:
        """Return the minimum score that counts as a leak for an item of ``word_count`` words."""
        required_words = min(
            max(self.min_similarity * word_count, self.min_words),
            self.sure_words,
            word_count,
        )
        return math.ceil(MATCH * required_words)

    def targets(self, chunk: pa.Table) -> _SearchTargets:
        """Build the search index for one benchmark chunk: its items, their shared segments and the seeds of both."""
        words = extract_normalized_words(chunk["text"].combine_chunks())
        ngram_size = self.seed_words
        ngrams, positions = words.grams(ngram_size)
        _, ngram_idx, counts = np.unique(
            ngrams, return_inverse=True, return_counts=True
        )
        is_rare = counts[ngram_idx] <= self.max_seed_count
        min_scores = [self.required_score(size) for size in words.counts.tolist()]

        common_positions = positions[~is_rare]
        segment_occurrences = {}
        run_offsets = run_starts(
            common_positions
            - np.arange(len(common_positions))
            + words.text_no[common_positions]
        )
        for start, end in pairwise([*run_offsets, len(common_positions)]):
            item_idx, segment = (
                words.text_no[common_positions[start]],
                words.hashes[
                    common_positions[start] : common_positions[end - 1] + ngram_size
                ],
            )
            if MATCH * len(segment) >= min_scores[item_idx]:
                segment_occurrences.setdefault(segment.tobytes(), []).append(
                    (item_idx, common_positions[start] - words.bounds[item_idx])
                )
        segments = [
            np.frombuffer(segment_bytes, np.uint64)
            for segment_bytes in segment_occurrences
        ]
        owners = {
            target_idx: np.array(occurrences).T
            for target_idx, occurrences in enumerate(
                segment_occurrences.values(), len(min_scores)
            )
        }
        min_scores += [
            min(min_scores[item_idx] for item_idx, _ in occurrences)
            for occurrences in segment_occurrences.values()
        ]

        sizes = np.array([*words.counts, *map(len, segments)], np.int64)
        hashes = np.concatenate([words.hashes, *segments])
        bounds = sizes_to_offsets(sizes)
        segment_positions = concat_ranges(
            bounds[len(chunk) : -1], sizes[len(chunk) :] - ngram_size + 1
        )
        starts_by_size = {
            size: bounds[:-1][sizes == size] for size in range(1, ngram_size)
        }
        starts_by_size[ngram_size] = np.concatenate(
            [positions[is_rare], segment_positions]
        )
        seeds = {
            size: _build_seed_index(hashes, bounds, starts, size)
            for size, starts in starts_by_size.items()
            if len(starts)
        }
        return _SearchTargets(
            chunk["item_id"].to_pylist(),
            hashes,
            bounds,
            np.array(min_scores),
            owners,
            seeds,
        )

    def _searched(self, texts: DataFrame, targets: _SearchTargets) -> DataFrame:
        broadcast_targets = texts.sparkSession.sparkContext.broadcast(targets)
        leak_type = to_arrow_type(StructType.fromDDL(_LEAK_SCHEMA))

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in block_slices(batch["text"], _TEXT_BLOCK_BYTES):
                    keys = list(
                        zip(
                            batch["doc_id"][row_slice].to_pylist(),
                            batch["text_hash"][row_slice].to_pylist(),
                        )
                    )
                    words = extract_normalized_words(batch["text"][row_slice])
                    leak_rows = [
                        (*keys[text_idx], *leak)
                        for text_idx, *leak in broadcast_targets.value.leaks_in(words)
                    ]
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(leak_rows, leak_type)
                    )

        return texts.mapInArrow(search_batches, _LEAK_SCHEMA)


def _build_seed_index(
    hashes: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, ...]:
    ngrams = hash_columns(
        column[starts] for column in sliding_window_columns(hashes, ngram_size)
    )
    order = np.argsort(ngrams)
    target_idx = np.searchsorted(bounds, starts, "right") - 1
    return ngrams[order], target_idx[order], (starts - bounds[target_idx])[order]


def _score_upper_bounds(in_target: np.ndarray) -> np.ndarray:
    """Bound each passage's alignment score by its maximum subarray sum, scoring any word in the target as a match."""
    prefix_sums = np.where(in_target, MATCH, max(MISMATCH, GAP)).cumsum(axis=1)
    return (
        prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0), axis=1)
    ).max(axis=1)


def _stride(length: int | np.ndarray) -> int | np.ndarray:
    return length // 2 + 1
