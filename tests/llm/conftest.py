"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("l", "m", "nt", "rs", "th")]
    return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="session")
def documents_of(spark):
    """Build a documents table, with extra columns whose names operators might use themselves."""

    def build(texts):
        rows = [(i, t, "en", "s", len(t or ""), "own", "own") for i, t in texts]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """NULL ids and texts, empty, very long and repeated ones."""
    return [(None, "no id"), (1, None), (2, ""), (3, " \n "), (4, "x" * 300_000), (5, prose(5, 40)), (5, prose(5, 40))]
