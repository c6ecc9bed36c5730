"""Small tables for the tests of the corpus operators; all texts are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, size string, row string, at int"


@pytest.fixture
def documents(spark):
    """Build ``documents`` from texts, with extra columns whose names operators might use themselves."""

    def build(texts, sources=None):
        rows = [
            (i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), "k", "z", "r", 1) for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, DOCS)

    return build


@pytest.fixture
def prose():
    """Seeded nonsense of ``n`` words."""

    def build(n, seed, vocabulary=400):
        draw = random.Random(seed)
        return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))

    return build
