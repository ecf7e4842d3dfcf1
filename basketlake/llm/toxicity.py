"""Toxicity: an ordinal regression that grades how severe a text is.

A document's labels only say whether it is toxic.  Toxic training documents
are graded by how many different terms tied to that label they hold, and one
weight per term is then shared by all thresholds between the grades.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from basketlake.llm.common import labelled_texts

#: Labelled documents used to fit the model; a bounded number whatever the size of the corpus.
MAX_TRAINING_ROWS = 15_000
#: Different toxic terms from which a toxic document counts as grade 2 and as grade 3.
GRADE_FROM_TERMS = (3, 6)
GRADES = 1 + len(GRADE_FROM_TERMS)
_WORD = re.compile(r"[^\W\d_]+")


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the different lower-case words of a text."""
    words = set(_WORD.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.int64, len(words)))


@dataclass(frozen=True)
class OrdinalModel:
    """``P(grade > j) = sigmoid(sum of term weights - threshold j)``."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, documents: list[np.ndarray]) -> np.ndarray:
        """``P(grade > j)`` per document (rows) and threshold (columns)."""
        lengths = np.fromiter(map(len, documents), np.int64, len(documents))
        total = np.zeros(len(documents))
        if len(self.terms) and lengths.sum():
            flat = np.concatenate(documents)
            at = np.minimum(np.searchsorted(self.terms, flat), len(self.terms) - 1)
            found = np.where(self.terms[at] == flat, self.weights[at], 0.0)
            total = np.bincount(np.repeat(np.arange(len(documents)), lengths), found, len(documents))
        return _sigmoid(total[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(
    documents: list[np.ndarray], toxic: np.ndarray, min_documents: int = 5, steps: int = 500, ridge: float = 2e-4
) -> OrdinalModel:
    """Fit term weights and ordered thresholds by gradient steps on the cumulative-link likelihood.

    Terms in fewer than ``min_documents`` documents take no part.  Without rows
    of both labels the weights stay zero and the thresholds hold the shares.
    """
    n = len(documents)
    row = np.repeat(np.arange(n), [len(d) for d in documents])
    flat = np.concatenate(documents) if n else np.zeros(0, np.int64)
    terms, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    kept = count >= min_documents
    row, column = row[kept[column]], (np.cumsum(kept) - 1)[column[kept[column]]]
    terms = terms[kept]

    # Terms whose share among toxic documents is far above their share elsewhere.
    in_toxic = np.bincount(column, toxic[row], len(terms))
    in_other = np.bincount(column, 1 - toxic[row], len(terms))
    odds = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((in_other + 0.5) / (n - toxic.sum() + 1))
    marked = (odds > 3.0) & (in_toxic >= min_documents)
    different = np.bincount(row, marked[column].astype(float), n) if n else np.zeros(0)
    grade = np.where(toxic > 0, 1 + sum((different >= least).astype(int) for least in GRADE_FROM_TERMS), 0)

    above = np.array([(grade > j).mean() if n else 0.0 for j in range(GRADES)])
    above = (above * n + 1.0 / (np.arange(GRADES) + 1)) / (n + 2.0)
    base, gaps = -np.log(above[0] / (1 - above[0])), np.full(GRADES - 1, 1.0)
    weights = np.zeros(len(terms))
    if n == 0 or toxic.min() == toxic.max():
        return OrdinalModel(terms, weights, base + np.r_[0.0, np.cumsum(gaps)])

    # Adam steps; gaps are kept positive so the thresholds stay ordered.
    value = np.r_[weights, base, np.log(gaps)]
    mean, square = np.zeros_like(value), np.zeros_like(value)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        weights, cut = value[: len(terms)], value[len(terms)] + np.r_[0.0, np.cumsum(np.exp(value[len(terms) + 1 :]))]
        total = np.bincount(row, weights[column], n)
        over = np.c_[np.ones(n), _sigmoid(total[:, None] - cut), np.zeros(n)]
        slope = over * (1 - over)
        chance = np.maximum(over[rows, grade] - over[rows, grade + 1], 1e-12)
        upper, lower = slope[rows, grade] / chance, slope[rows, grade + 1] / chance
        by_row = upper - lower
        by_cut = np.array([lower[grade == j].sum() - upper[grade == j + 1].sum() for j in range(GRADES)]) / n
        by_gap = np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(value[len(terms) + 1 :])
        gradient = np.r_[np.bincount(column, by_row[row], len(terms)) / n - ridge * weights, by_cut.sum(), by_gap]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        value = value + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.where(np.abs(value[: len(terms)]) > 1e-3, value[: len(terms)], 0.0)
    cut = value[len(terms)] + np.r_[0.0, np.cumsum(np.exp(value[len(terms) + 1 :]))]
    return OrdinalModel(terms[weights != 0], weights[weights != 0], cut)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> OrdinalModel:
    """Fit the model on at most ``max_rows`` labelled documents, each sent as the hashes of its words."""

    @F.pandas_udf("binary")
    def hashes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: term_hashes(text).astype("<u4").tobytes())

    sample = labelled_texts(documents, labels, "toxic", max_rows)
    rows = sample.select("text_id", hashes("text").alias("terms"), "label")
    rows = rows.orderBy(F.xxhash64("text_id"), "label").limit(max_rows).toPandas()
    return fit_ordinal([np.frombuffer(t, "<u4").astype(np.int64) for t in rows["terms"]], rows["label"].to_numpy(dtype=float))


def severity(model: OrdinalModel) -> Callable[[Column], Column]:
    """A column function giving ``P(grade > 0), P(grade > 1), ...`` of a text; NULL counts as empty text."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def exceeds(texts: pd.Series) -> pd.Series:
        found = model.exceeds([term_hashes(text) for text in texts])
        return pd.Series(list(found), dtype=object)

    return exceeds


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, toxic, expected_severity, toxic_probability, grade`` for every document.

    ``expected_severity`` is the mean grade (0 to 3) under the model, ``grade``
    the highest grade reached with at least even chance, and ``toxic`` whether
    that is above 0.  Repeated rows are scored each on its own.
    """
    exceeds = severity(fit_toxicity(documents, labels))
    scored = documents.select("doc_id", exceeds(F.col("text")).alias("over"))
    grade = F.aggregate("over", F.lit(0), lambda n, p: n + (p >= 0.5).cast("int"))
    return scored.select(
        "doc_id",
        (F.col("over")[0] >= 0.5).cast("int").alias("toxic"),
        F.aggregate("over", F.lit(0.0), lambda total, p: total + p).alias("expected_severity"),
        F.col("over")[0].alias("toxic_probability"),
        grade.alias("grade"),
    )
