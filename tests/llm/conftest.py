"""Rows that several corpus tests share; all texts are made up for the tests."""

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""

    def build(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows], DOCUMENTS)

    return build
