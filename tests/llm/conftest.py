"""Fixtures providing small synthetic text corpora."""

import pytest

from oddsmith.llm.jobs import TOKENIZER_FILENAME
from oddsmith.llm.tokenizing import resolve_tokenizer_path
from tests.llm.prose import DOCUMENT_SCHEMA, ZipfTextGenerator

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row own counts x kept distance populations n_words leader score start ids text_hash place".split()


@pytest.fixture
def writer():
    return ZipfTextGenerator(7)


@pytest.fixture(scope="session")
def tokenizer_path():
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds a document DataFrame from texts, with IDs starting at 0."""
    return lambda texts: table(
        DOCUMENT_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


@pytest.fixture(scope="session")
def odd_rows():
    """Return edge cases: nulls in each column; empty, blank and very long texts; a duplicate row and a duplicate ID."""
    generator = ZipfTextGenerator(11)
    duplicate_row = (7, generator.text(90), "en", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\n ", "en", None),
        (None, generator.text(70), None, "web"),
        (5, generator.text(200_000), "en", "web"),
        (6, "é" * 3_000, "fr", "web"),
        duplicate_row,
        duplicate_row,
        (8, "a " + generator.text(60), "en", "web"),
        (8, "b " + generator.text(60), "en", "web"),
    ]


@pytest.fixture(scope="session")
def odd_docs(table, odd_rows):
    """Return the edge-case rows as a DataFrame with extra columns that collide with internal column names."""
    return table(DOCUMENT_SCHEMA, odd_rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )
