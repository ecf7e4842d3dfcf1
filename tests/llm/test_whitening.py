"""Whitened embeddings against exact fractions and a plain eigendecomposition."""

from __future__ import annotations

import math

import numpy as np
import pytest

from basketlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, component string, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "own", "own") for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("spread", [3, 2_000, 1 << 45])
def test_cross_products_are_exact(spread):
    x = np.random.default_rng(1).integers(-spread, spread, (130, 5)) + 100_000
    wide = [[1, *map(int, row)] for row in x]
    expected = [[sum(row[i] * row[j] for row in wide) for j in range(6)] for i in range(6)]
    assert whitening.cross_products(x).tolist() == expected


def test_coordinates_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(0.05, 0.6, 12) + 0.3).astype(np.float32)
    odd = [(900, None), (901, [None] + [0.1] * 11), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, []), (905, [0.5])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), *odd]
    found = whitening.whiten(table(spark, rows)).toPandas()
    x = np.floor(1024 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 301 * 8 and set(found["n"]) == {301} and found["identity_error"].max() < 1e-9
    exact = {i: sum((301 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0))) for i in range(300)}
    assert all(exact[i] == d for i, d in zip(found["vec_id"], found["deviation"]))
    for component, rows in found.groupby("component"):
        rows = rows.drop_duplicates("vec_id").sort_values("vec_id")
        expected = centred[:300] @ axes[:, -component] / math.sqrt(values[-component])
        assert np.abs(np.abs(rows["whitened"]) - np.abs(expected)).max() < 1e-9
        assert rows["explained"].iloc[0] == pytest.approx(values[-component] / values.sum())


def test_nothing_to_whiten(spark):
    assert whitening.whiten(table(spark, [])).collect() == []
    assert whitening.whiten(table(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])])).collect() == []
    flat = whitening.whiten(table(spark, [(i, [i / 8, 0.5]) for i in range(9)])).collect()
    assert len(flat) == 9 and {r.component for r in flat} == {1}


def test_a_deviation_beyond_64_bits_is_an_error(spark):
    far = table(spark, [(i, [float(i) * 1e9, 0.0]) for i in range(9)])
    with pytest.raises(Exception, match="does not fit"):
        whitening.whiten(far).collect()
