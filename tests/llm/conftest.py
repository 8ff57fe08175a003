"""Small corpora written as files; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, row string, spans int, items string, tokens int, secrets string, toxicity string, n_tokens string"


@pytest.fixture
def corpus(spark, tmp_path):
    """Write (doc_id, text) rows, with extra columns named as operators name theirs, and read them back."""
    made = []

    def write(rows):
        path = str(tmp_path / f"docs-{len(made)}")
        made.append(path)
        spark.createDataFrame([(i, t, "x", 1, "y", 2, "z", "w", "v") for i, t in rows], SCHEMA).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return write


@pytest.fixture
def prose():
    """Texts of random words, the same in every run."""
    random_ = random.Random(7)
    words = ["".join(random_.choices("abcdefghijklmnopqrstuvwxyz", k=random_.randint(2, 9))) for _ in range(3000)]
    return lambda n: " ".join(random_.choices(words, k=n))
