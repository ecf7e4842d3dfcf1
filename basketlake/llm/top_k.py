"""Exact search for the vectors with the highest inner product, in three phases.

Vectors are cut into slices of their components.  First, every block of
candidates lists its best partial scores, and the scores of those candidates
give each query a cutoff no true result lies below.  A sum that reaches the
cutoff has a slice reaching its even share, so the second phase collects the
entries that do, and the third completes their scores exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlake.llm.common import staged

BLOCK_VECTORS = 4096
QUERY_BLOCK_VECTORS = 8192
BLOCKS_PER_GROUP = 4
SLICES = 2
_BLOCK_BITS = 13
_NONE = np.iinfo(np.int64).min


def _usable(vector: Column) -> Column:
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return vector.isNotNull() & F.forall(vector, finite)


def _blocks(vectors: DataFrame, scale: float) -> DataFrame:
    """Vectors as blocks ``size, block, ids, data`` of whole numbers ``floor(scale * x)``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 24
        for batch in batches:
            for size, same in batch.groupby(batch["vector"].map(len)):
                for i in range(0, len(same), BLOCK_VECTORS):
                    part = same.iloc[i : i + BLOCK_VECTORS]
                    numbers = np.floor(scale * np.stack(part["vector"].to_list()).astype(float))
                    if np.abs(numbers).max(initial=0.0) >= 2.0**63:
                        raise OverflowError("a vector has a component too large to be a 64-bit whole number")
                    numbers = numbers.astype("<i8")
                    ids = part["vec_id"].to_numpy("<i8").tobytes()
                    yield pd.DataFrame({"size": [size], "block": [block], "ids": [ids], "data": [numbers.tobytes()]})
                    block += 1

    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = usable.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")) & (F.size("vector") > 0))
    return usable.mapInPandas(pack, "size int, block long, ids binary, data binary")


def _query_blocks(blocks: DataFrame, every: int) -> DataFrame:
    """The vectors whose id is divisible by ``every``, dealt evenly over blocks of bounded size."""

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, block, ids, data in zip(batch["size"], batch["block"], batch["ids"], batch["data"]):
                ids = np.frombuffer(ids, "<i8")
                at = np.flatnonzero(ids % every == 0)
                rows = np.frombuffer(data, "<i8").reshape(len(ids), size)[at]
                yield pd.DataFrame(
                    {"size": size, "row": (block << _BLOCK_BITS) + at, "id": ids[at], "data": [r.tobytes() for r in rows]}
                )

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        return pd.DataFrame(
            {
                "query_size": group["size"].iloc[:1], "query_block": group["query_block"].iloc[:1],
                "rows": [group["row"].to_numpy("<i8").tobytes()], "query_ids": [group["id"].to_numpy("<i8").tobytes()],
                "queries": [b"".join(group["data"])],
            }
        )

    queries = staged(blocks.mapInPandas(chosen, "size int, row long, id long, data binary"), "queries")
    parts = max(1, -(-queries.count() // QUERY_BLOCK_VECTORS))
    dealt = queries.withColumn("query_block", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
    schema = "query_size int, query_block int, rows binary, query_ids binary, queries binary"
    return dealt.groupBy("size", "query_block").applyInPandas(join, schema)


def _matrix(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, "<i8").reshape(-1, size)


def _partial_scores(queries: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    """Inner products per slice of components, in the fastest type that holds them exactly.

    That is Python's integers for very large components; a score beyond 64 bits is an error further on.
    """
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * data.shape[1]
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object
    cuts = np.linspace(0, data.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ data[:, a:b].T.astype(kind) for a, b in zip(cuts, cuts[1:])]


def _own(scores: np.ndarray, rows: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where queries meet their own row in a block of candidates."""
    at = rows - (block << _BLOCK_BITS)
    query = np.flatnonzero((at >= 0) & (at < scores.shape[1]))
    return query, at[query]


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` highest of each row, unsorted, filled up with the lowest number."""
    if scores.shape[1] > k:
        return np.partition(scores, scores.shape[1] - k, axis=1)[:, -k:]
    return np.pad(scores, ((0, 0), (0, k - scores.shape[1])), constant_values=_NONE)


def local_scores(queries: np.ndarray, rows: np.ndarray, block: int, data: np.ndarray, k: int) -> np.ndarray:
    """Full scores of the candidates that lead a block's list for some slice: ``k`` per query."""
    found = []
    for i in range(0, len(queries), 1024):
        partial = _partial_scores(queries[i : i + 1024], data)
        full = sum(partial).astype(np.int64)
        if full.shape[1] > k + 1:
            listed = np.zeros(full.shape, dtype=bool)
            for scores in partial:
                np.put_along_axis(listed, np.argpartition(scores, -(k + 1), axis=1)[:, -(k + 1) :], True, axis=1)
            full[~listed] = _NONE
        full[_own(full, rows[i : i + 1024], block)] = _NONE
        found.append(_highest(full, k))
    return np.concatenate(found)


def sufficient_entries(
    queries: np.ndarray, rows: np.ndarray, cutoff: np.ndarray, block: int, ids: np.ndarray, data: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, candidate id, score)`` of entries reaching the cutoff, the first ``k`` of a block per query."""
    out = []
    for i in range(0, len(queries), 1024):
        partial = _partial_scores(queries[i : i + 1024], data)
        share = (cutoff[i : i + 1024] / SLICES)[:, None]
        reached = partial[0] >= share
        for scores in partial[1:]:
            reached |= scores >= share
        reached[_own(reached, rows[i : i + 1024], block)] = False
        query, at = np.nonzero(reached)
        score = sum(scores[query, at] for scores in partial).astype(np.int64)
        kept = score >= cutoff[i + query]
        query, at, score = query[kept], at[kept], score[kept]
        order = np.lexsort((ids[at], -score, query))
        query, at, score = query[order], at[order], score[order]
        first = np.searchsorted(query, query)
        kept = np.arange(len(query)) - first < k
        out.append((i + query[kept], ids[at[kept]], score[kept]))
    return tuple(np.concatenate(column) for column in zip(*out))


def nearest(vectors: DataFrame, k: int = 20, every: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Components become ``floor(scale * x)``; queries are the rows whose ``vec_id``
    is divisible by ``every`` and candidates all rows but the query's own.  Ties
    go to the smaller ``vec_id``.  Vectors that are NULL, empty or hold a NULL
    or non-finite component take no part, and only vectors of equal length meet.
    Components and scores that do not fit 64 bits are errors.  A repeated row is a query and a candidate of its own.
    """
    blocks = staged(_blocks(vectors, scale), "vector_blocks")
    queries = staged(_query_blocks(blocks, every), "query_blocks")
    query_blocks = queries.agg(F.max("query_block")).first()[0]
    candidate_blocks = blocks.count()
    merge_width = max(1, int(candidate_blocks**0.5))
    groups = max(1, candidate_blocks // BLOCKS_PER_GROUP)

    def pairs(query_side: DataFrame) -> DataFrame:
        # Each query block goes to every group of candidate blocks, so one task never gets all candidates.
        candidates = blocks.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))
        candidates = candidates.withColumn("for_queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks or 0))))
        query_side = query_side.withColumn("for_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        same = (F.col("size") == F.col("query_size")) & (F.col("for_queries") == F.col("query_block"))
        # Spark judges either side by its size before it is copied, so it must not choose to broadcast one.
        return candidates.join(query_side.hint("merge"), same & (F.col("group") == F.col("for_group")))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                rows = np.frombuffer(r.rows, "<i8")
                scores = local_scores(_matrix(r.queries, r.size), rows, r.block, _matrix(r.data, r.size), k)
                yield pd.DataFrame(
                    {"size": [r.size], "query_block": [r.query_block], "part": [r.block % merge_width],
                     "scores": [scores.astype("<i8").tobytes()]}
                )

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        lists = [np.frombuffer(s, "<i8").reshape(-1, k) for s in group["scores"]]
        best = lists[0]
        for other in lists[1:]:
            best = _highest(np.concatenate([best, other], axis=1), k)
        return group.iloc[:1].assign(part=0, scores=[best.tobytes()])

    schema = "size int, query_block int, part long, scores binary"
    lists = pairs(queries).mapInPandas(listed, schema)
    lists = lists.groupBy("size", "query_block", "part").applyInPandas(merged, schema)
    lists = lists.groupBy("size", "query_block").applyInPandas(merged, schema)
    cutoffs = lists.select(F.col("size").alias("query_size"), "query_block", "scores")
    ready = staged(queries.join(cutoffs.hint("merge"), ["query_size", "query_block"]), "cutoffs")

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                rows, names = np.frombuffer(r.rows, "<i8"), np.frombuffer(r.query_ids, "<i8")
                cutoff = np.frombuffer(r.scores, "<i8").reshape(-1, k).min(axis=1)
                ids = np.frombuffer(r.ids, "<i8")
                query, vec_id, score = sufficient_entries(
                    _matrix(r.queries, r.size), rows, cutoff, r.block, ids, _matrix(r.data, r.size), k
                )
                yield pd.DataFrame({"row": rows[query], "query_id": names[query], "vec_id": vec_id, "score": score})

    found = pairs(ready).mapInPandas(entries, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
