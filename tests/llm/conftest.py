"""Small made-up documents with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, size long, bucket long"

PROSE = (
    "The harbour was quiet when the boats came back and the nets were full of silver fish that "
    "morning, so everybody on the quay stopped to look at what the crew had brought home from the "
    "deep water beyond the old lighthouse on the eastern side of the bay."
)


def edited(text: str, at: int, word: str) -> str:
    words = text.split(" ")
    words[at] = word
    return " ".join(words)


# Made up for the tests: copies, near copies, ties, NULLs, an empty and a long text.
ROWS = [
    (1, PROSE, "en", "a"),
    (2, edited(PROSE, 20, "herring"), "en", "a"),
    (3, PROSE, "en", "b"),
    (4, None, "en", "b"),
    (5, "", None, None),
    (6, " \n\t ", "en", None),
    (7, "Two words", "en", "a"),
    (8, "two WORDS", "en", "b"),
    (9, PROSE.upper(), "en", "c"),
    (10, "été 你好 🙂 <|endoftext|>  a   b\n\n c", "fr", "c"),
    (11, "word " * 30_000, "en", "c"),
    (None, "A row without an id, which is a document like the others.", "en", "a"),
    (3, PROSE, "en", "b"),
    (3, "Another text under an id that is taken.", "en", "b"),
]


def frame(spark, rows):
    return spark.createDataFrame([(*row, 0, 7, 7, 7) for row in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return frame(spark, ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return frame(spark, [])


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from rows of (doc_id, text) or (doc_id, text, lang, source)."""
    return lambda rows: frame(spark, [(*row, "en", "a")[:4] if len(row) == 2 else row for row in rows])
