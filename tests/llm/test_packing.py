"""Test the bin-packing heuristic against brute force, and packed token IDs against the tokenizer."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from oddsmith.llm import tokenizing
from oddsmith.llm.packing import (
    OpenWindows,
    Piece,
    pack_sequences,
    pack_stream,
    explode_pieces,
)
from oddsmith.llm.tokenizing import TextEncoder
from tests.helpers import physical_plan


def reference_token_ids(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
        ).tobytes()
        for text in texts
    ]


def make_document(doc_id, length):
    return Piece(doc_id, length, 0, bytes(4 * length))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_path, writer, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    path = os.path.join(os.path.dirname(tokenizer_path), name)
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "\x1c",
        "'s",
        "'",
        "re",
        "é",
        "😀",
        "12",
        ".",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        " ",
        *("".join(writer.random.choices(fragments, k=i % 12)) for i in range(4_000)),
    ]
    encoder = TextEncoder(path)
    column = pa.array(texts)
    batches = (column[:2], column[2:3], column[3:1_000], column[1_000:])
    assert [
        ids for batch in batches for ids in encoder.encode(batch)
    ] == reference_token_ids(path, texts)


def test_special_tokens_are_recognized_unless_special_as_text_is_set(tokenizer_path):
    encoders = TextEncoder(tokenizer_path), TextEncoder(
        tokenizer_path, special_as_text=True
    )
    default_ids, text_ids = (
        np.frombuffer(
            encoder.encode(pa.array(["a <|endoftext|> b"]))[0], "<u4"
        ).tolist()
        for encoder in encoders
    )
    assert default_ids == [64, 220, 50256, 275]
    assert (
        50256 not in text_ids
        and Tokenizer.from_file(tokenizer_path).decode(text_ids) == "a <|endoftext|> b"
    )


def test_each_placement_minimizes_sum_of_squares(writer):
    windows, levels = OpenWindows(20), []

    def simulate_placement(level, length):
        other_levels = Counter(levels) - Counter([level])
        return [
            *other_levels.elements(),
            *([level + length] if level + length < 20 else []),
        ]

    for doc_id in range(600):
        length = writer.random.choice([3, 4, 7, 9, 11, 12, 20])
        candidates = [level for level in {0, *levels} if level + length <= 20]
        best = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in Counter(simulate_placement(level, length)).values()),
                -level,
            ),
        )
        assert (windows.place(make_document(doc_id, length)) is not None) == (
            best + length == 20
        )
        levels = simulate_placement(best, length)
        assert windows.counts.tolist() == [levels.count(level) for level in range(21)]


def test_documents_that_fit_no_open_window_are_split_only_with_top_up():
    def pack(top_up):
        return list(
            pack_stream(
                (make_document(doc_id, 70) for doc_id in range(100)), 100, 49, top_up
            )
        )

    assert [[piece.length for piece in window] for window in pack(False)] == [
        [70]
    ] * 100
    assert [sum(piece.length for piece in window) for window in pack(True)] == [
        100
    ] * 70


def test_pieces_reconstruct_documents_and_fill_sequences(
    corpus, writer, tokenizer_path
):
    texts = [
        None,
        "",
        *(writer.text(writer.random.randint(1, 400)) for _ in range(300)),
    ]
    pieces = explode_pieces(pack_sequences(corpus(texts), tokenizer_path, capacity=256))
    assert "Exchange" not in physical_plan(pieces)
    rows = pieces.collect()
    reconstructed = defaultdict(bytes)
    sequence_lengths = Counter()
    for piece in sorted(rows, key=lambda row: row.start):
        assert 4 * piece.start == len(
            reconstructed[piece.doc_id]
        ) and piece.ids_crc32 == zlib.crc32(piece.ids)
        reconstructed[piece.doc_id] += piece.ids
    for piece in sorted(rows, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths[
            piece.sequence_id
        ] and 4 * piece.doc_tokens == len(reconstructed[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert reconstructed == {
        doc_id: ids + bytes(4)
        for doc_id, ids in enumerate(reference_token_ids(tokenizer_path, texts))
    }
    assert (
        max(sequence_lengths.values()) == 256
        and sum(size < 256 for size in sequence_lengths.values()) <= 3
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, odd_rows, tokenizer_path):
    expected = Counter()
    for row, ids in zip(
        odd_rows, reference_token_ids(tokenizer_path, [row[1] for row in odd_rows])
    ):
        expected[row[0]] += len(ids) // 4 + 1
    pieces = explode_pieces(pack_sequences(odd_docs, tokenizer_path))
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == expected
    assert pack_sequences(odd_docs.limit(0), tokenizer_path).isEmpty()
