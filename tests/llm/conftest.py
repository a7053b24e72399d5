"""Shared helpers of the corpus tests: small document tables built in the test itself."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (text, source) pairs; ids count from 0."""

    def build(texts, first_id=0, partitions=3):
        rows = []
        for i, t in enumerate(texts, first_id):
            text, source = t if isinstance(t, tuple) else (t, "web")
            rows.append((i, text, "en", source, len(text or "")))
        return spark.createDataFrame(rows, DOCUMENT).repartition(partitions)

    return build
