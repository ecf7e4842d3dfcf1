"""Whitening of embeddings: principal components scaled to variance one.

Vectors become whole numbers, and sums over them are exact.  The bits of each
dimension are packed across rows into machine words, one bit plane per binary
digit; the product of two dimensions is then a weighted sum of the ones that
their planes share.  So the covariance carries no rounding into the
eigenvectors, however many rows there are and however far they lie from zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import staged

SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Rows whose bits are counted together, and the share of the variance under which a component is noise.
BLOCK_ROWS, NOISE = 16_384, 1e-12


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """``floor(1024 c) + 100000`` for every entry; an entry too large for 64 bits is an error."""
    scaled = np.floor(np.stack(vectors.to_list()).astype(np.float64) * SCALE)
    if np.abs(scaled).max(initial=0.0) >= 2.0**62:
        raise ValueError("an embedding holds an entry too large to be a 64-bit whole number")
    return scaled.astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """Exact sums of ``x[:, i] * x[:, j]``, with a column of ones put first, as Python integers.

    So place (0, 0) holds the number of rows, and row 0 the sum of every column.
    """
    x = np.column_stack([np.ones(len(x), np.int64), x])
    low = x.min(axis=0)
    low[0] = 0
    above = (x - low).view(np.uint64)
    digits = max(int(above.max()).bit_length(), 1)
    words = -(-len(x) // 64)
    planes = np.zeros((digits, x.shape[1], words * 8), np.uint8)
    for digit in range(digits):
        packed = np.packbits((above >> np.uint64(digit)).astype(np.uint8) & 1, axis=0)
        planes[digit, :, : len(packed)] = packed.T
    planes = planes.view(np.uint64)
    # Sums of 2^digit * ones stay below 2^63 for up to 40 digits; beyond, Python's integers are used.
    kind = np.int64 if digits <= 40 else object
    value = np.array([1 << digit for digit in range(digits)], dtype=kind)
    products = np.zeros((x.shape[1], x.shape[1]), dtype=object)
    for digit in range(digits):
        for i in np.flatnonzero(planes[digit].any(axis=1)):
            ones = np.bitwise_count(planes & planes[digit, i]).sum(axis=2, dtype=np.int64).astype(kind)
            products[i] += (1 << digit) * (value @ ones).astype(object)
    low, sums = low.astype(object), products[0].copy()
    sums[0] = 0
    products += np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)
    products[0, 1:] = products[1:, 0] = sums[1:] + len(x) * low[1:]
    return products


def _usable(vector: Column) -> Column:
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~unusable


def _sums(vectors: DataFrame) -> np.ndarray:
    """Cross products over all rows ``vector``; the driver gets one number per pair of dimensions."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for i in range(0, len(batch), BLOCK_ROWS):
                part = cross_products(whole_numbers(batch["vector"].iloc[i : i + BLOCK_ROWS]))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "total": [Decimal(t) for t in total[i, j]]})

    parts = vectors.mapInPandas(add_up, "i int, j int, total decimal(38,0)")
    rows = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((row.j for row in rows), default=-1) + 1
    products = np.zeros((size, size), dtype=object)
    for row in rows:
        products[row.i, row.j] = products[row.j, row.i] = int(row.total)
    return products


def principal_axes(products: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Variances, unit directions (columns) and shares of all variance, largest first, from cross products."""
    n, sums = products[0, 0], products[0, 1:]
    centred = n * products[1:, 1:] - np.outer(sums, sums)  # n^2 times the covariance, still exact
    covariance = np.array([[value / (n * n) for value in row] for row in centred], dtype=np.float64)
    variance, axes = np.linalg.eigh(covariance)
    variance, axes = variance[::-1], axes[:, ::-1]
    total = float(np.trace(covariance))
    real = variance > NOISE * total
    variance, axes = variance[real][:COMPONENTS], axes[:, real][:, :COMPONENTS]
    return variance, axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]), variance / (total or 1.0)


def _placed(n: int, sums: np.ndarray, variance: np.ndarray, axes: np.ndarray) -> Column:
    """Each vector's exact squared distance from the mean (times ``n`` squared) and its whitened coordinates."""
    scaled = axes / np.sqrt(variance) / n

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = whole_numbers(vectors)
        rough = np.abs(n * x.astype(np.float64) - sums.astype(np.float64))
        small = n * float(np.abs(x).max()) < 2.0**62 and (rough**2).sum(axis=1).max() < 2.0**62
        x = x if small else x.astype(object)
        from_mean = n * x - sums.astype(x.dtype)
        deviation = [int(d) for d in (from_mean**2).sum(axis=1)]
        if max(deviation) >= 2**63:
            raise OverflowError("a squared deviation does not fit a 64-bit number; whiten fewer vectors at once")
        return pd.DataFrame({"deviation": deviation, "whitened": list(from_mean.astype(np.float64) @ scaled)})

    return place(F.col("vector"))


def whiten(embeddings: DataFrame) -> DataFrame:
    """Whitened coordinates of every vector on up to eight principal components, one row each.

    Columns: ``vec_id, component`` (from 1), ``n`` (vectors fitted), ``deviation``,
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest entry by which the covariance of ``whitened``
    over all rows misses the identity matrix.

    Vectors that are NULL, empty or hold a NULL or non-finite entry take no part,
    nor do those whose length is not the commonest.  Repeated rows count each.
    Components along which nothing varies are left out, as nothing scales them to
    variance one; a table of equal vectors, or an empty one, so gives no rows.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector")).where(_usable(F.col("vector")))
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = vectors.where(F.size("vector") == (lengths["size"] if lengths else 0))
    products = _sums(vectors) if lengths else np.array([[1, 0], [0, 0]], dtype=object)
    variance, axes, explained = principal_axes(products)
    n = products[0, 0]
    placed = staged(vectors.select("vec_id", _placed(n, products[0, 1:], variance, axes).alias("at")), "whitened")
    found = range(len(variance))
    pairs = [(i, j) for i in found for j in found if i <= j]
    at = F.col("at.whitened")
    spread = placed.agg(F.count("*"), *[F.covar_pop(at[i], at[j]) for i, j in pairs]).first()[1:]
    error = max((abs(value - (i == j)) for value, (i, j) in zip(spread, pairs) if value is not None), default=math.nan)
    rows = placed.select("vec_id", F.col("at.deviation").alias("deviation"), F.posexplode("at.whitened").alias("k", "whitened"))
    share = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("k")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
