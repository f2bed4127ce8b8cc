"""Per-document character, word, line and repetition counts."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsmith.llm.arrays import make_struct_array
from oddsmith.llm.words import (
    WHITE_SPACE,
    TextBlock,
    Words,
    byte_class,
    map_text_blocks,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_non_letters",
)
REPEAT_WINDOW = 3

_CONTINUATION_BYTES = range(0x80, 0xC0)
_WORD_CHARACTERS = byte_class(
    set(range(256)) - set(WHITE_SPACE) - set(_CONTINUATION_BYTES)
)
_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_NON_LETTERS = byte_class((string.digits + string.punctuation).encode())


def text_statistics() -> Column:
    """Return a struct of counts over the full ``text``, all 0 if it is null. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text. ``n_capitals`` and
    ``n_non_letters`` (digits and punctuation) count ASCII characters only.
    """
    return map_text_blocks(_measure, ", ".join(f"{name} bigint" for name in STATISTICS))


def ratio(numerator: str, denominator: str) -> Column:
    """Divide one count column by another, treating a zero denominator as 1."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
    """Apply the variance-stabilising arcsine square root transform to a proportion."""
    return F.asin(F.sqrt(ratio(numerator, denominator)))


def vocabulary_richness() -> Column:
    """Return Herdan's C (log type-token ratio), which is largely independent of text length."""
    return F.log(F.col("n_distinct_words") + 2) / F.log(F.col("n_words") + 2)


def _measure(texts: pa.Array) -> pa.Array:
    block = TextBlock(texts)
    words = block.words()
    line_hashes, line_text_indices = _hash_nonblank_lines(words)

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    return make_struct_array(
        n_words=words.counts,
        word_chars=block.count(_WORD_CHARACTERS),
        n_symbols=block.count(_SYMBOLS),
        n_dup_lines=count_per_text(
            line_text_indices[_flag_duplicates(line_hashes, line_text_indices)]
        ),
        n_repeat_words=count_per_text(words.text_no[_in_repeated_window(words)]),
        n_lines=count_per_text(line_text_indices),
        n_distinct_words=words.counts
        - count_per_text(words.text_no[_flag_duplicates(words.hashes, words.text_no)]),
        n_capitals=block.count(_CAPITALS),
        n_non_letters=block.count(_NON_LETTERS),
    )


def _hash_nonblank_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.block.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    first_words = np.searchsorted(words.starts, starts)
    is_nonblank = first_words < np.searchsorted(words.starts, ends)
    return (
        words.block.hash_spans(starts[is_nonblank], ends[is_nonblank]),
        words.text_no[first_words[is_nonblank]],
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    window_hashes, window_starts = words.grams(REPEAT_WINDOW)
    repeated_starts = window_starts[
        _flag_duplicates(window_hashes, words.text_no[window_starts], first_too=True)
    ]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[np.add.outer(repeated_starts, np.arange(REPEAT_WINDOW))] = True
    return is_covered


def _flag_duplicates(
    hashes: np.ndarray, text_indices: np.ndarray, first_too: bool = False
) -> np.ndarray:
    return (
        pd.Series(hashes + text_indices.astype(np.uint64))
        .duplicated(False if first_too else "first")
        .to_numpy()
    )
