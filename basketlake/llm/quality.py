"""Document quality: boosted trees over statistics of the text alone."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from basketlake.llm import boosting
from basketlake.llm.common import fold, labelled_texts

#: Labelled documents used to fit the model; a bounded number whatever the size of the corpus.
MAX_TRAINING_ROWS = 30_000
ACCEPT_FROM = 0.7

_BYTE_GROUPS = [
    bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b" ", b"\n", b".", b",", b"!?", b"|", b"#$%&*+=~^@",
    b"<>{}[]()_/\\", b"'\":;-", bytes(range(128, 256)), bytes(range(0, 9)) + bytes(range(14, 32)),
]
_GROUP_OF_BYTE = np.zeros((256, len(_BYTE_GROUPS)))
for _i, _group in enumerate(_BYTE_GROUPS):
    _GROUP_OF_BYTE[list(_group), _i] = 1.0


def text_statistics(text: str | None) -> list[float]:
    """Shares of character groups, word and line lengths, and how much repeats; all 0 for an empty text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * (len(_BYTE_GROUPS) + 12)
    groups = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _GROUP_OF_BYTE / len(raw)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n = len(words)
    return [
        *groups.tolist(), float(np.log1p(n)), float(lengths.mean()), float(lengths.std()), float(lengths.max()),
        float((lengths <= 3).mean()), len(counts) / n, max(counts.values()) / n, pairs / max(n - 1, 1),
        float(np.log1p(len(lines))), n / len(lines), len(set(lines)) / len(lines),
        sum(word.isupper() for word in words) / n,
    ]


def _statistics_column(text: Column) -> Column:
    @F.pandas_udf(ArrayType(DoubleType()))
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return statistics(text)


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> boosting.BoostedTrees:
    """Fit the model on labelled documents outside fold 2 of 4.

    At most ``max_rows`` rows are used, each of them a few dozen numbers.
    Without usable labels every text gets the same score.
    """
    sample = labelled_texts(documents, labels, "quality", max_rows, folds=4, held_out=2)
    rows = sample.select("text_id", _statistics_column(F.col("text")).alias("x"), "label")
    rows = rows.orderBy(F.xxhash64("text_id"), "x", "label").limit(max_rows).toPandas()
    width = len(text_statistics(""))
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), width)
    return boosting.fit(x, rows["label"].to_numpy(dtype=float))


def quality_score(model: boosting.BoostedTrees) -> Callable[[Column], Column]:
    """A column function giving the probability that a text is good; NULL counts as empty text."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([text_statistics(text) for text in texts], dtype=float)
        return pd.Series(model.probability(x) if len(x) else [], dtype=float)

    return score


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Repeated rows are scored each on its own; empty tables give an empty result.
    Documents of fold 2 of 4 never teach the model (``held_out``).
    """
    score = quality_score(fit_quality(documents, labels))
    scored = documents.select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), score(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents the model accepts, with all their columns."""
    score = quality_score(fit_quality(documents, labels))
    return documents.where(score(F.col("text")) >= ACCEPT_FROM)
