"""Small document tables built by the tests, and the test-data folders."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark):
    """Builds a documents table from texts or (doc_id, text, lang, source) rows."""
    def build(rows, partitions=3):
        full = [r if isinstance(r, tuple) else (i, r, "en", "s") for i, r in enumerate(rows)]
        full = [(*r, None if r[1] is None else len(r[1])) for r in full]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)
    return build
