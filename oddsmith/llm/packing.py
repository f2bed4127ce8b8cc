"""Pack documents into training sequences with Sum-of-Squares bin packing (Csirik et al. 2006).

The algorithm is online. It counts the partially filled context windows at each fill level and places each
document so as to minimize the sum of the squared counts. This keeps gaps of all sizes available, so most
later documents fill a window exactly. Each partition is packed as an independent stream, so no shuffle
is needed.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oddsmith.llm.arrays import batch_by_weight
from oddsmith.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from oddsmith.llm.words import block_slices
from oddsmith.session import ship_package

_SEQUENCE_SCHEMA = (
    "sequence_id bigint, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_SEQUENCES_PER_PARTITION = 2**33
_TEXT_BLOCK_BYTES = 4 * 2**20
_BATCH_BYTES = 4 * 2**20
_BYTES_PER_TOKEN = TOKEN_ID_DTYPE.itemsize


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at position ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _BYTES_PER_TOKEN

    def part(self, start: int, stop: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start * _BYTES_PER_TOKEN : stop * _BYTES_PER_TOKEN],
        )


Window = list[Piece]


class OpenWindows:
    """The partially filled windows of a stream, indexed by fill level."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self._at_level: list[list[Window]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding ``length`` tokens minimizes the sum of squares.

        Level 0 means opening a new window. Ties go to the highest level.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * self.counts[length:] + 1
        source_delta[0] = target_delta[-1] = 0
        return (
            len(source_counts) - 1 - int((source_delta + target_delta)[::-1].argmin())
        )

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window at the best fill level, and return the window if it is now full."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self.capacity:
            return window
        self._at_level[level].append(window)
        self.counts[level] += 1
        self.size += 1
        return None

    def drain(self, top_up: bool) -> Iterator[Window]:
        """Flush all open windows. With ``top_up``, split the emptiest windows to fill the fullest."""
        levels = np.repeat(np.arange(self.capacity + 1), self.counts).tolist()
        pending = deque(self._take(level) for level in levels)
        while pending:
            window = pending.pop()
            gap = self.capacity - sum(piece.length for piece in window)
            while top_up and gap and pending:
                piece = pending[0].pop()
                if piece.length > gap:
                    pending[0].append(piece.part(gap, piece.length))
                elif not pending[0]:
                    pending.popleft()
                window.append(piece.part(0, gap))
                gap -= window[-1].length
            yield window

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.size -= 1
        return self._at_level[level].pop()


def pack_stream(
    documents: Iterable[Piece], capacity: int, max_open: int, top_up: bool
) -> Iterator[Window]:
    """Pack a stream of whole documents, yielding each window as it is closed."""
    windows = OpenWindows(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_window := windows.place(document.part(start, start + capacity)):
                yield full_window
        if windows.size > max_open:
            yield from windows.drain(top_up)
    yield from windows.drain(top_up)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    top_up: bool = True,
    max_open: int = 8192,
    special_as_text: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per sequence, with ``sequence_id``, ``ids`` and ``pieces``. ``ids`` holds little-endian
    unsigned 32-bit integers, without padding.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields only that
    token. A document longer than ``capacity`` fills whole windows, and the remainder is packed like any other
    document. See ``TextEncoder`` for ``special_as_text``.

    Open windows are flushed at the end of a partition and whenever there are more than ``max_open``. With
    ``top_up``, each flush leaves at most one window partially filled, at the cost of splitting a few more documents.

    Every row is packed, including those with a null or duplicate id, and empty input yields no sequences.
    Partitions are sorted by id, so a retried task produces the same sequences. Other columns are ignored,
    regardless of their names.
    """
    ship_package(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        TextEncoder(tokenizer_path, special_as_text)
    )
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for rows in block_slices(batch["text"], _TEXT_BLOCK_BYTES):
                for doc_id, ids in zip(
                    batch["doc_id"][rows].to_pylist(),
                    encoder.value.encode(batch["text"][rows]),
                ):
                    yield Piece(
                        doc_id, len(ids) // _BYTES_PER_TOKEN + 1, 0, ids + end_bytes
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        windows = enumerate(
            pack_stream(tokenize_batches(batches), capacity, max_open, top_up), first_id
        )
        for rows in batch_by_weight(
            (_window_to_row(*window) for window in windows),
            lambda row: len(row["ids"]),
            _BATCH_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    sorted_docs = docs.selectExpr(
        "doc_id", "string(text) AS text"
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its document and sequence offsets, its ``ids`` and their CRC-32."""
    pieces = sequences.selectExpr("sequence_id", "ids AS sequence", "inline(pieces)")
    with_ids = pieces.selectExpr(
        "*",
        f"substring(sequence, int({_BYTES_PER_TOKEN} * offset + 1), int({_BYTES_PER_TOKEN} * length)) AS ids",
    )
    checksum = "crc32(ids) AS ids_crc32"
    return with_ids.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _window_to_row(sequence_id: int, window: Window) -> dict:
    offsets = accumulate((piece.length for piece in window), initial=0)
    pieces = [
        (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        for piece, offset in zip(window, offsets)
    ]
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(piece.ids for piece in window),
        "pieces": pieces,
    }
