"""Encode full texts as token ids using a ``tokenizers`` library tokenizer file."""

import json
import os
import string
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from oddsmith.llm.arrays import sizes_to_offsets
from oddsmith.llm.words import SPACES, TextBlock, byte_class

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 2_000_000

_WORDS_PER_CALL = 256
_VISIBLE_ASCII = byte_class(range(0x21, 0x7F))
_LETTERS = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())


class TextEncoder:
    """Encodes texts without adding special tokens.

    By default, a special token's string inside a text is encoded as that token. With ``special_as_text``
    it is encoded as ordinary text, so a document can't inject an early end-of-text token.

    A plain byte-level tokenizer never produces a token that crosses the start of a word. For these
    tokenizers, texts are split into words and each word's ids are cached by its 64-bit hash, which gives
    the same ids several times faster. The file is read at construction, so executors don't need a copy.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._definition = Path(path).read_text("utf-8")
        self._special_as_text = special_as_text
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
        )
        self._added = [token["content"] for token in config.get("added_tokens", ())]
        # Word cache: token ids per word, plus the sorted word hashes and their row indices into those ids.
        self._ids = pa.array([], pa.large_binary())
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return tokenizer

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian uint32 bytes. Null texts are treated as empty."""
        if not self._by_word:
            return [self._encode_whole(text or "") for text in texts.to_pylist()]
        block = TextBlock(texts)
        encoded = self._encode_by_word(block)
        # The tokenizer extracts added tokens before splitting into words, so texts containing one are encoded whole.
        for token in (
            added_token
            for added_token in self._added
            if added_token.encode() in block.raw
        ):
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                encoded[row] = self._encode_whole(texts[row].as_py())
        return encoded

    def _encode_whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()

    def _encode_by_word(self, block: TextBlock) -> list[bytes]:
        split_points = _find_safe_split_points(block)
        _, offsets, ids = self._encode_between(block, split_points).buffers()
        offsets, starts = np.frombuffer(offsets, np.int64), np.searchsorted(
            split_points, block.bounds
        )
        # Drop each text's last segment, which is the newline separator appended by TextBlock.
        return [
            ids[a:b].to_pybytes()
            for a, b in zip(
                offsets[starts[:-1]].tolist(), offsets[starts[1:] - 1].tolist()
            )
        ]

    def _encode_between(
        self, block: TextBlock, split_points: np.ndarray
    ) -> pa.LargeBinaryArray:
        if len(self._ids) > REMEMBERED_WORDS:
            self._forget_latest()
        word_codes, hashes = pd.factorize(
            block.hash_spans(split_points[:-1], split_points[1:]), sort=True
        )
        positions = np.searchsorted(self._hashes, hashes)
        cache_misses = np.flatnonzero(
            positions == np.searchsorted(self._hashes, hashes, "right")
        )
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[word_codes] = np.arange(len(word_codes))
        words = pa.LargeStringArray.from_buffers(
            len(word_codes), pa.py_buffer(split_points), pa.py_buffer(block.raw)
        )
        self._hashes = np.insert(
            self._hashes, positions[cache_misses], hashes[cache_misses]
        )
        self._rows = np.insert(
            self._rows,
            positions[cache_misses],
            len(self._ids) + np.arange(len(cache_misses)),
        )
        self._ids = pa.concat_arrays(
            [self._ids, *self._encode_words(words.take(word_indices[cache_misses]))]
        )
        return self._ids.take(self._rows[np.searchsorted(self._hashes, hashes)]).take(
            word_codes
        )

    def _encode_words(self, words: pa.Array) -> Iterator[pa.LargeBinaryArray]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = TOKEN_ID_DTYPE.itemsize * sizes_to_offsets(
                np.bincount(encoding.word_ids, minlength=len(batch))
            )
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(np.array(encoding.ids, TOKEN_ID_DTYPE)),
            ]
            yield pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)

    def _forget_latest(self) -> None:
        """Evict the newest cache entries down to half capacity, since frequent words tend to be cached first."""
        keep_mask = self._rows < REMEMBERED_WORDS // 2
        self._ids, self._hashes, self._rows = (
            self._ids[: REMEMBERED_WORDS // 2],
            self._hashes[keep_mask],
            self._rows[keep_mask],
        )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _find_safe_split_points(block: TextBlock) -> np.ndarray:
    """Return byte offsets that no token spans: text, word-space and letter-to-punctuation boundaries."""
    is_visible = block.mask(_VISIBLE_ASCII)
    is_split_point = np.zeros(len(block.data) + 1, bool)
    is_split_point[block.bounds] = is_split_point[block.bounds[1:] - 1] = True
    is_split_point[1:-1] |= is_visible[:-1] & block.mask(SPACES)[1:]
    is_split_point[:-2] |= (block.data[:-1] == ord(" ")) & is_visible[1:]
    is_split_point[1:-1] |= block.mask(_LETTERS)[:-1] & block.mask(_PUNCTUATION)[1:]
    return np.flatnonzero(is_split_point)
