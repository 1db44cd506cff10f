"""Small tables for the corpus operators, odd rows included."""

import pytest


@pytest.fixture
def table(spark):
    """Builds documents ``(doc_id, text, source, row, size, node)``; the last three clash with names used inside."""

    def build(texts, source="web", first=1):
        rows = [(None if t is None else i, t, source, "kept", 1.5, i) for i, t in enumerate(texts, first)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, size double, node long")

    return build
