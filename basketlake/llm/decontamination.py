"""Benchmark passages in documents, also where their wording was changed.

Passages become TF-IDF vectors over the benchmark's words.  A randomised
singular value decomposition, summed up over the whole corpus, gives a small
latent space in which every stretch of a document is compared with every
benchmark passage.  Close ones are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import staged

#: Benchmark items searched for in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 200
#: Longest benchmark passage compared as one; longer items are cut evenly.
PASSAGE_WORDS = 48
STEP = 8
#: Words of all texts that are compared at once; their latent vectors take a few hundred bytes a word.
PORTION_WORDS = 100_000
#: Words of a document compared at once, for benchmark passages of at most so many words.
WINDOWS = ((4 * STEP, 3 * STEP), (8 * STEP, PASSAGE_WORDS))
DIMENSIONS = 256
MIN_COSINE = 0.3
#: Share of a passage's words found in order: enough by itself, and where one of its rarest words is there.
#: Unrelated texts reach 0.47 by their common words alone.
SAME, REWORDED = 0.75, 0.5
RAREST = 3
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().translate(None, _PUNCTUATION).split()


@dataclass
class Passages:
    """Passages of the benchmark, their words as numbers, and the latent space."""

    item_ids: list
    words: list[np.ndarray]
    terms: dict[bytes, int]
    #: Per term: its latent vector, and whether any passage's vector uses it.
    basis: np.ndarray | None = None
    used: np.ndarray | None = None
    telling: np.ndarray | None = None

    def numbers(self, text: str | None) -> np.ndarray:
        """A text's words as term numbers; words the benchmark lacks are the number of terms."""
        words = words_of(text)
        return np.fromiter(map(self.terms.get, words, repeat(len(self.terms))), np.int32, len(words))


def cut_passages(items: list[tuple]) -> Passages:
    """Items ``(item_id, text)`` as passages of similar length; items without words give none."""
    terms: dict[bytes, int] = {}
    ids, passages = [], []
    for item_id, text in items:
        numbers = np.array([terms.setdefault(w, len(terms)) for w in words_of(text)], dtype=np.int32)
        for part in np.array_split(numbers, max(1, -(-len(numbers) // PASSAGE_WORDS))):
            if len(part):
                ids.append(item_id)
                passages.append(part)
    return Passages(ids, passages, terms)


def _in_steps(passages: Passages, texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts, given by their term numbers, as rows of ``STEP`` words, a few megabytes at a time.

    Gives the number of the first text, the rows, and each row's text.  Unused
    places hold the number for other words, and every text ends in enough empty
    rows for a window to start on its last words.
    """
    blank, parts, size, first = len(passages.terms), [], 0, 0
    for i, text in enumerate(texts):
        numbers = np.frombuffer(text, np.int32)
        parts.append(np.pad(numbers, (0, -len(numbers) % STEP + WINDOWS[-1][0] - STEP), constant_values=blank))
        size += len(numbers)
        if size > PORTION_WORDS or i == len(texts) - 1:
            rows = np.concatenate(parts).reshape(-1, STEP)
            yield first, rows, np.repeat(np.arange(len(parts)), [len(p) // STEP for p in parts])
            parts, size, first = [], 0, i + 1


def _sum_runs(table: np.ndarray, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the terms' vectors over short runs that start at ``first``, one place of all runs at a time."""
    lengths = np.diff(np.r_[first, len(terms)])
    out = table[terms[first]]
    for k in range(1, int(lengths.max(initial=0))):
        longer = np.flatnonzero(lengths > k)
        out[longer] += table[terms[first[longer] + k]]
    return out


def _latent(table: np.ndarray, rows: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Sum of the vectors of the used terms in each row of words."""
    out = np.zeros((len(rows), table.shape[1]), np.float32)
    row, place = np.nonzero(used[rows])
    if len(row):
        filled, first = np.unique(row, return_index=True)
        out[filled] = _sum_runs(table, rows[row, place], first)
    return out


def _summed(updates: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of the arrays that tasks return, added up on the executors first."""
    arrays = updates.rdd.map(lambda row: np.frombuffer(row[0], np.float64))
    return arrays.treeAggregate(np.zeros(int(np.prod(shape))), np.add, np.add, depth=3).reshape(shape)


def fit_latent_space(numbered: DataFrame, passages: Passages) -> Passages:
    """Weigh terms by how rare they are in the corpus, and find its leading latent directions.

    ``numbered`` holds the term numbers of every document as ``words``.  One pass
    counts the terms.  Vectors keep the rarer half of each passage's words.
    Another pass multiplies the TF-IDF matrix of all runs of eight words, and its
    transpose, with a random matrix.  The benchmark's passages are rows
    of that matrix too, as often as makes them weigh more than the corpus:
    otherwise words found in few places would be lost.  Both sums have a size
    set by the benchmark alone.
    """
    size = len(passages.terms)

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 1)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                words = np.frombuffer(b"".join(batch["words"].iloc[i : i + 1000]), np.int32)
                total += np.bincount(words, minlength=size + 1)
        yield pd.DataFrame({"sum": [total.tobytes()]})

    texts = numbered.select("words")
    counts = _summed(texts.mapInPandas(frequencies, "sum binary"), (size + 1,))
    weight = np.log((counts.sum() + 1.0) / (counts + 0.5)).clip(0.0).astype(np.float32)
    weight[size] = 0.0
    rarest_first = [np.unique(p) for p in passages.words]
    rarest_first = [terms[np.argsort(-weight[terms], kind="stable")] for terms in rarest_first]
    used = np.zeros(size + 1, dtype=bool)
    for terms in rarest_first:
        used[terms[: -(-len(terms) // 2)]] = True
    telling = np.array([np.resize(terms[:RAREST], RAREST) for terms in rarest_first], dtype=np.int32)

    dimensions = min(DIMENSIONS, size)
    random = np.random.default_rng(7).standard_normal((size + 1, dimensions)).astype(np.float32) * weight[:, None]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, dimensions))
        for batch in batches:
            for _, rows, _ in _in_steps(passages, batch["words"]):
                row, place = np.nonzero(used[rows])
                if not len(row):
                    continue
                term = rows[row, place]
                first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                norm = np.add.reduceat(weight[term] ** 2, first)
                latent = _sum_runs(random, term, first) / np.maximum(norm, 1e-6)[:, None]
                run = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(row)]))
                order = np.argsort(term, kind="stable")
                terms, first = np.unique(term[order], return_index=True)
                total[terms] += weight[terms][:, None] * np.add.reduceat(latent[run[order]], first, axis=0)
        yield pd.DataFrame({"sum": [total.tobytes()]})

    sketch = _summed(texts.mapInPandas(products, "sum binary"), (size + 1, dimensions))
    for terms in passages.words:
        terms = terms[used[terms]]
        row = random[terms].sum(axis=0) / max(float((weight[terms] ** 2).sum()), 1e-6)
        np.add.at(sketch, terms, (1.0 + counts.sum() / len(passages.words)) * weight[terms][:, None] * row)
    basis = (np.linalg.qr(sketch)[0] * weight[:, None] * used[:, None]).astype(np.float32)
    return Passages(passages.item_ids, passages.words, passages.terms, basis, used, telling)


def common_subsequence(first: list[int], second: list[int]) -> int:
    """Length of the longest common subsequence, a whole column of the table at a time in the bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(first):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(first)) - 1
    column = full
    for word in second:
        match = column & places.get(word, 0)
        column = ((column + match) | (column - match)) & full
    return len(first) - column.bit_count()


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _finder(passages: Passages) -> Callable[[pd.Series], pd.Series]:
    lengths = np.fromiter(map(len, passages.words), np.int64, len(passages.words))
    latent = _unit(np.stack([passages.basis[p].sum(axis=0) for p in passages.words]))
    # One bit per passage and term: whether the passage has the term.
    has = np.zeros((len(lengths), len(passages.terms) // 8 + 1), np.uint8)
    for p, terms in enumerate(passages.words):
        np.bitwise_or.at(has[p], terms >> 3, (1 << (terms & 7)).astype(np.uint8))

    def matches(rows: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """``(text, passage, share)`` of every window close to a passage and holding its words in order."""
        marks = np.r_[0, np.cumsum(passages.used[rows].any(axis=1))]
        shortest = 1
        for window, longest in WINDOWS:
            wanted = np.flatnonzero((lengths >= shortest) & (lengths <= longest))
            shortest, width = longest + 1, window // STEP
            # A window without any used term has no latent vector.
            starts = np.flatnonzero(marks[width:] > marks[:-width])
            starts = starts[text[starts] == text[starts + width - 1]]
            for i in range(0, len(starts) if len(wanted) else 0, 8192):
                at = starts[i : i + 8192]
                steps, place = np.unique(at[:, None] + np.arange(width), return_inverse=True)
                steps = _latent(passages.basis, rows[steps], passages.used)
                vectors = _unit(sum(steps[place.reshape(len(at), width)[:, k]] for k in range(width)))
                near, which = np.nonzero(vectors @ latent[wanted].T >= MIN_COSINE)
                near, which = at[near], wanted[which]
                for j in range(0, len(near), 20_000):
                    a, p = near[j : j + 20_000], which[j : j + 20_000]
                    here = rows[a[:, None] + np.arange(width)].reshape(len(a), window)
                    found = [(here == passages.telling[p, k][:, None]).any(axis=1) for k in range(RAREST)]
                    wanted_share = np.where(np.any(found, axis=0), REWORDED, SAME)
                    # No more words can be in order than the window has of the passage's.
                    shared = (has[p[:, None], here >> 3] >> (here & 7).astype(np.uint8) & 1).sum(axis=1)
                    for c in np.flatnonzero(shared >= wanted_share * lengths[p]):
                        share = common_subsequence(passages.words[p[c]].tolist(), here[c].tolist()) / lengths[p[c]]
                        if share >= wanted_share[c]:
                            yield text[a[c]], p[c], float(share)

    def find(texts: pd.Series) -> pd.Series:
        best: list[dict] = [{} for _ in range(len(texts))]
        for first, rows, text in _in_steps(passages, texts):
            for at, passage, share in matches(rows, text):
                found, item = best[first + at], passages.item_ids[passage]
                found[item] = max(found.get(item, 0.0), share)
        return pd.Series([[{"item_id": i, "share": s} for i, s in found.items()] for found in best], dtype=object)

    return find


@dataclass(frozen=True)
class Search:
    """A search for some of the benchmark's items, fitted on all documents."""

    #: ``doc_id, words``: every document's words as term numbers.
    numbered: DataFrame
    #: Column functions: a text's term numbers, and the items in them as ``array<item_id, share>``.
    numbers: Callable[[str], Column]
    find: Callable[[str | Column], Column]


def _numbering(passages: Passages) -> Callable[[str], Column]:
    def numbers(texts: pd.Series) -> pd.Series:
        return pd.Series([passages.numbers(text).tobytes() for text in texts], dtype=object)

    return F.pandas_udf(numbers, "binary")


def leak_searches(documents: DataFrame, benchmark: DataFrame) -> list[Search]:
    """One search for every ``ITEMS_PER_PASS`` items.

    Texts are split into words once for each, as all later steps read the numbers.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    parts = -(-items.count() // ITEMS_PER_PASS)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    searches = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct()
        passages = cut_passages([tuple(row) for row in chosen.orderBy("item_id", "text").collect()])
        if passages.words:
            numbers = _numbering(passages)
            numbered = staged(documents.select("doc_id", numbers("text").alias("words")), "words")
            find = _finder(fit_latent_space(numbered, passages))
            searches.append(Search(numbered, numbers, F.pandas_udf(find, f"array<struct<item_id:{kind},share:double>>")))
    return searches


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share`` for every benchmark item found in a document.

    ``share`` is the part of the item's words found in order in one place.
    Documents without benchmark text, NULL and empty ones among them, give no rows.
    """
    found = [s.numbered.select("doc_id", F.inline(s.find("words"))) for s in leak_searches(documents, benchmark)]
    if not found:
        none = documents.sparkSession.createDataFrame([], "share double")
        return documents.select("doc_id").limit(0).join(benchmark.select("item_id").limit(0)).join(none)
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; NULL and empty texts stay."""
    for search in leak_searches(documents, benchmark):
        documents = documents.where(F.size(search.find(search.numbers("text"))) == 0)
    return documents
