"""Synthetic text generation for tests."""

import random
import re
from itertools import accumulate

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


class ZipfTextGenerator:
    """Generate synthetic text with word frequencies that follow Zipf's law."""

    def __init__(self, seed: int, vocabulary: int = 20_000):
        self.random = random.Random(seed)
        syllables = [
            consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
        ]
        self._words = [
            "".join(self.random.choices(syllables, k=2 + i % 2))
            for i in range(vocabulary)
        ]
        self._weights = list(accumulate(1 / rank for rank in range(3, vocabulary + 3)))

    def words(self, count: int) -> list[str]:
        return self.random.choices(self._words, cum_weights=self._weights, k=count)

    def text(self, word_count: int) -> str:
        """Generate text with ten words per sentence and four sentences per line."""
        words = self.words(word_count)
        sentences = [
            " ".join(words[start : start + 10]).capitalize() + "."
            for start in range(0, word_count, 10)
        ]
        return "\n".join(
            " ".join(sentences[start : start + 4])
            for start in range(0, len(sentences), 4)
        )

    def edited(self, text: str, edit_count: int) -> str:
        """Return the text with `edit_count` randomly chosen words replaced."""
        words = text.split(" ")
        for index, word in zip(
            self.random.sample(range(len(words)), edit_count), self.words(edit_count)
        ):
            words[index] = word
        return " ".join(words)

    def junk(self, kind: int, word_count: int) -> str:
        """Generate low-quality text using one of four corruption patterns."""
        words = self.words(word_count)
        variants = (
            "### ".join(words),
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(w * 4 for w in words),
        )
        return variants[kind % 4]
