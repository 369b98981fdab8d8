"""Small document tables made up by the tests, with the odd rows every corpus operator must bear."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up rows: null and empty texts, ties, a repeated row, a null id, blanks only and a long text.
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, "the same words here"),
    (4, "the same words here"),
    (4, "the same words here"),
    (None, "a row without an id"),
    (6, "  \t\n "),
    (7, "1234 5678"),
    (8, "long text " * 20_000),
]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with columns whose names operators might use themselves."""

    def make(rows, lang="en", source="web"):
        full = [(i, t, lang, source, None if t is None else len(t)) for i, t in rows]
        df = spark.createDataFrame(full, DOCUMENTS)
        return df.selectExpr("*", "'x' as size", "'y' as shard", "'z' as owner", "1 as row")

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD_ROWS)


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
