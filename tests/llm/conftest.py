"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, digest string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) pairs, with extra columns named like the operators' own."""

    def build(rows, lang="en", source="a"):
        full = [(i, t, lang, source, None if t is None else len(t), 0.5, "x") for i, t in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, equal texts, a repeated row and a row without an id."""
    long = " ".join(f"word{i % 977}" for i in range(20_000))
    return [(1, None), (2, ""), (3, " \n\t"), (4, long), (5, "Same text here."), (6, "same TEXT here."),
            (7, "é ü ß 中文"), (7, "é ü ß 中文"), (None, "no id"), (8, "a" * 50_000)]
