"""Small documents for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, words string"

ODD_TEXTS = [None, "", " \n\t ", "a", "one two", "...", "same text here, again", "same text here, again", "é🙂 中文\x00x", "x" * 30_000, "word " * 20_000]


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table, with extra columns that clash with names inside the operators."""

    def make(texts, first=0, langs=None):
        rows = [(first + i, t, langs[i] if langs else None, None, len(t or ""), 0.5, "w") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(ODD_TEXTS)
