"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, bucket int"


def made_up_text(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}x" for _ in range(n)]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, repeated rows, and columns named like inner ones."""
    long_text = " ".join(made_up_text(1, 30_000))
    rows = [(1, None, "en", "a"), (2, "", None, None), (3, " \t\n", "en", "a"), (None, "some text here", None, "a"),
            (5, "Ünï!", None, "b"), (6, long_text, "en", "a"), (7, long_text + " more", "en", "a"),
            (8, "one", "en", "a"), (8, "one", "en", "a"), (9, "12 34 !!", "de", "b")]
    return [(*r, None if r[1] is None else len(r[1]), "x", 0) for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
