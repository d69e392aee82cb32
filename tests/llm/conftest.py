"""Small document tables that the tests build; the odd rows appear in every operator's tests."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "en", f"src{n % 3}", None if t is None else len(t)) for n, (i, t) in enumerate(zip(ids, texts))]
        return spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    return make
