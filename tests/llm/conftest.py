from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source) rows, with a column whose names invite clashes."""
    def make(rows):
        rows = [(*r, "s0")[:3] + (1,) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, position int")
    return make
