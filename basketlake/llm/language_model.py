"""Language model: how probable is each text, given the words of the corpus?

Counts of all words, and of all pairs of neighbours, come from the whole training
part of the corpus.  A maximum-entropy model predicts the class of the next word,
and for frequent words the word within its class, from hashed features: the pair it
forms with the word before, and the pair that skips one word.  Tasks train on
their own documents and their updates are averaged.  Each prediction is then
weighed against how often the word did follow the one before it, so every word
has a context of its own, however rare it is.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.bag_minhash import mix
from basketlake.llm.common import fold, keep_batches_small, staged, working_tables

#: Frequent words with a symbol of their own, in classes of equal size.
CLASS_WORDS, WORD_CLASSES = 64, 16
FREQUENT = CLASS_WORDS * WORD_CLASSES
#: Classes of the other words, by their last two bytes.
ENDINGS = 32
CLASSES = WORD_CLASSES + ENDINGS
UNKNOWN, START = FREQUENT + ENDINGS, FREQUENT + ENDINGS + 1
SYMBOLS = START + 1
#: Words are counted in groups by their ending and the first bits of their hash, pairs by the first bits of theirs.
WORD_BITS, PAIR_BITS = 3, 10
WORD_GROUPS = ENDINGS << WORD_BITS
#: Bits of a pair's hash after those of its group.
REST_BITS = 40
#: The model's prediction weighs as much as this many words seen after the one before.
MODEL_WEIGHT = 200.0
#: Rows of hashed features in each of the two weight tables.
ROWS = 1 << 14
ROUNDS = 3
#: Text encoded together: bounds a task's memory whatever the size of its partition.
BLOCK_CHARS = 8_000_000
#: Symbols whose features are held at once.
PORTION = 300_000
_BATCH = 4096
_END = b""  # no word is empty, so this stands for the end of a text

_BLOCK = (
    "block long, docs array<struct<id: {id}, held: boolean>>, lengths binary, codes binary, "
    "keys binary, counts binary, endings binary"
)
_CODED = (
    "docs array<struct<id: {id}, held: boolean>>, lengths binary, known binary, base binary, "
    "codes binary, symbols binary, totals binary, fixed binary, pairs binary"
)
_SCORES = "doc_id {id}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _packed(values: np.ndarray) -> bytes:
    """Numbers in few bytes: first the lowest byte of each, then the next; highest bytes that are 0 throughout are left out."""
    planes = values.view(np.uint8).reshape(len(values), -1).T
    used = max((i + 1 for i, plane in enumerate(planes) if plane.any()), default=0)
    return len(values).to_bytes(8) + bytes([used]) + pa.compress(planes[:used].tobytes(), "zstd", asbytes=True)


def _unpacked(blob: bytes, dtype: type) -> np.ndarray:
    size, used = int.from_bytes(blob[:8]), blob[8]
    values = np.zeros((size, np.dtype(dtype).itemsize), np.uint8)
    if used:
        raw = pa.decompress(blob[9:], size * used, "zstd", asbytes=True)
        values[:, :used] = np.frombuffer(raw, np.uint8).reshape(used, size).T
    return values.view(dtype).ravel()


def _numbers() -> defaultdict[bytes, int]:
    """A dictionary that numbers words in the order it first meets them."""
    return defaultdict(count().__next__)


def _group(keys: np.ndarray, endings: np.ndarray) -> np.ndarray:
    return (endings.astype(np.int64) << WORD_BITS) + (keys >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents as numbers into a block's own list of words, with the words' counts in training documents.

    The words are in the order of their groups.
    """
    block = TaskContext.get().partitionId() << 24
    index, docs, codes, chars = _numbers(), [], [], 0

    def flush() -> pd.DataFrame:
        lengths = np.fromiter(map(len, codes), np.int64, len(codes))
        keys = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index))
        endings = np.fromiter((zlib.crc32(w[-2:]) % ENDINGS for w in index), np.uint8, len(index))
        order = np.argsort(_group(keys, endings), kind="stable")
        number = np.empty(len(order), np.int32)
        number[order] = np.arange(len(order), dtype=np.int32)
        flat = number[np.concatenate(codes)]
        taught = np.repeat(np.array([not held for _, held in docs]), lengths)
        counts = np.bincount(flat[taught], minlength=len(index)).astype(np.int64)
        row = (block, docs, *map(_packed, (lengths, flat, keys[order], counts, endings[order])))
        return pd.DataFrame([row], columns="block docs lengths codes keys counts endings".split())

    for batch in batches:
        for doc_id, out, text in zip(batch["doc_id"].astype(object), batch["held_out"], batch["text"]):
            words = text.encode("utf-8", "replace").lower().split() if text else []
            words.append(_END)
            codes.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
            docs.append((None if pd.isna(doc_id) else doc_id, bool(out)))
            chars += len(text or "")
            if chars >= BLOCK_CHARS:
                yield flush()
                block += 1
                index, docs, codes, chars = _numbers(), [], [], 0
    if codes:
        yield flush()


def _leading_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words that are frequent within a block."""
    for batch in batches:
        for keys, counts in zip(batch["keys"], batch["counts"]):
            words = pd.DataFrame({"key": _unpacked(keys, np.int64), "n": _unpacked(counts, np.int64)})
            yield words[words["n"] > 0].nlargest(4 * FREQUENT, "n")


def _before(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The word before each one; a text follows the end of another."""
    before = np.r_[codes[-1], codes[:-1]]
    before[np.cumsum(lengths) - lengths] = codes[-1]
    return before


def _pairs(keys: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's different pairs of neighbours, in order, and the place of each word's pair among them."""
    pair = mix(keys[_before(codes, lengths)] * np.uint64(0x9E3779B97F4A7C15) + keys[codes])
    return np.unique(pair >> np.uint64(64 - PAIR_BITS - REST_BITS), return_inverse=True)


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words and pairs of each block with their counts in training documents, a row for each group."""
    for row in (row for batch in batches for row in batch.itertuples()):
        keys, codes, lengths = _unpacked(row.keys, np.uint64), _unpacked(row.codes, np.int32), _unpacked(row.lengths, np.int64)
        pairs, at = _pairs(keys, codes, lengths)
        taught = np.repeat(np.array([not doc["held"] for doc in row.docs]), lengths)
        pair_group = WORD_GROUPS + (pairs >> np.uint64(REST_BITS)).astype(np.int64)
        words = _group(keys, _unpacked(row.endings, np.uint8)), keys, _unpacked(row.counts, np.int64)
        rest = pairs & np.uint64((1 << REST_BITS) - 1)
        for group, key, n in (words, (pair_group, rest, np.bincount(at[taught], minlength=len(pairs)))):
            ends = np.cumsum(np.bincount(group))
            parts = [(g, row.block, _packed(key[a:b]), _packed(n[a:b])) for g, (a, b) in enumerate(zip([0, *ends[:-1]], ends)) if b > a]
            yield pd.DataFrame(parts, columns=["group", "block", "keys", "counts"])


def _counter(frequent: np.ndarray):
    """Add up the counts of a group's words or pairs over all blocks."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = ([_unpacked(blob, kind) for blob in rows[c]] for c, kind in (("keys", np.uint64), ("counts", np.int64)))
        terms, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        rare = (total > 0) & ~np.isin(terms.view(np.int64), frequent)
        ends = np.cumsum([*map(len, keys)])
        return pd.DataFrame(
            {
                "group": rows["group"], "block": rows["block"], "totals": [_packed(total[a]) for a in np.split(at, ends[:-1])],
                "tokens": total.sum(), "words": np.count_nonzero(total), "mass": (total[rare] + 0.5).sum(),
            }
        )

    return add


@dataclass(frozen=True)
class Vocabulary:
    """What scoring needs to know of all words together; its size doesn't grow with the corpus."""

    tokens: int
    words: int
    frequent_keys: np.ndarray
    frequent_counts: np.ndarray
    ending_mass: np.ndarray

    @property
    def total(self) -> float:
        return self.tokens + 0.5 * (self.words + 1)

    def priors(self) -> tuple[np.ndarray, np.ndarray]:
        """Log shares of the classes, and of the words within each class of frequent words."""
        mass = np.full(FREQUENT, 1e-9)
        mass[: len(self.frequent_counts)] = self.frequent_counts + 0.5
        mass = mass.reshape(WORD_CLASSES, CLASS_WORDS)
        classes = np.r_[mass.sum(axis=1), np.maximum(self.ending_mass, 1e-9)]
        within = np.log(mass / mass.sum(axis=1, keepdims=True))
        return np.log(classes / classes.sum()).astype(np.float32), within.astype(np.float32)


def _frequent_words(blocks: DataFrame) -> pd.DataFrame:
    """``key, total`` of the words that the model predicts one by one; the others it predicts by their ending."""
    words = blocks.select("keys", "counts").mapInPandas(_leading_words, "key long, n long")
    words = words.groupBy("key").agg(F.sum("n").alias("total")).where("total > 1")
    return words.orderBy(F.desc("total"), "key").limit(FREQUENT).toPandas()


def _vocabulary(dictionary: DataFrame, frequent: pd.DataFrame) -> Vocabulary:
    sums = dictionary.where(F.col("group") < WORD_GROUPS).groupBy("group")
    sums = sums.agg(*(F.max(c).alias(c) for c in ("tokens", "words", "mass"))).toPandas()
    mass = np.bincount(sums["group"].to_numpy(int) >> WORD_BITS, sums["mass"], minlength=ENDINGS)
    return Vocabulary(
        int(sums["tokens"].sum()), int(sums["words"].sum()), frequent["key"].to_numpy(np.int64),
        frequent["total"].to_numpy(np.int64), mass,
    )


def _coder(vocabulary: Vocabulary):
    """Give a block's words their symbols, its pairs their counts, and its documents their unigram scores."""
    order = np.argsort(vocabulary.frequent_keys)
    sorted_keys = vocabulary.frequent_keys[order]

    def code(terms: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        block, terms = blocks.iloc[0], terms.sort_values("group")
        total, pair_total = (
            np.concatenate([_unpacked(blob, np.int64) for blob in terms["totals"][own]]) for own in (terms["group"] < WORD_GROUPS, terms["group"] >= WORD_GROUPS)
        )
        key, ending = _unpacked(block["keys"], np.int64), _unpacked(block["endings"], np.uint8).astype(np.int64)
        symbol = np.where(total > 0, FREQUENT + ending, UNKNOWN)
        if len(sorted_keys):
            place = np.minimum(np.searchsorted(sorted_keys, key), len(sorted_keys) - 1)
            found = sorted_keys[place] == key
            symbol[found] = order[place[found]]
        fixed = np.log(np.where(total > 0, 1.0 - 0.5 / vocabulary.total, 0.5 / vocabulary.total))
        rare = (symbol >= FREQUENT) & (symbol < UNKNOWN)
        fixed[rare] += np.log((total[rare] + 0.5) / vocabulary.ending_mass[ending[rare]])
        base = np.log10((total + 0.5) / vocabulary.total)

        codes, lengths = _unpacked(block["codes"], np.int32), _unpacked(block["lengths"], np.int64)
        starts = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(a[codes], starts).tobytes() for a in ((total > 0).astype(np.int64), base)]
        pairs = pair_total[_pairs(key.view(np.uint64), codes, lengths)[1]].astype(np.int32)
        words = map(_packed, (symbol.astype(np.uint16), total, fixed.astype(np.float32), pairs))
        row = block["docs"], block["lengths"], *sums, block["codes"], *words
        return pd.DataFrame([row], columns="docs lengths known base codes symbols totals fixed pairs".split())

    return code


@dataclass
class Weights:
    """Weights of hashed features for the class of the next word and for the word within its class."""

    classes: np.ndarray
    words: np.ndarray

    @staticmethod
    def zeros() -> Weights:
        return Weights(np.zeros((ROWS, CLASSES), np.float32), np.zeros((ROWS, CLASS_WORDS), np.float32))


@dataclass
class Portion:
    """Some whole documents of a block."""

    lengths: np.ndarray
    #: The symbol of each word, and two features: the word before, and the one before that, skipping a word.
    symbols: np.ndarray
    features: np.ndarray
    #: Log share of each word in its symbol, how often it follows the word before, and how often that occurs.
    fixed: np.ndarray
    pairs: np.ndarray
    before: np.ndarray


def _portions(coded: pd.DataFrame, part: int | None = None) -> Iterator[Portion]:
    """Whole documents, about ``PORTION`` words at a time; with ``part``, only training documents of that part."""
    for row in coded.itertuples():
        lengths, codes, pairs = _unpacked(row.lengths, np.int64), _unpacked(row.codes, np.int32), _unpacked(row.pairs, np.int32)
        symbols, totals, fixed = _unpacked(row.symbols, np.uint16), _unpacked(row.totals, np.int64), _unpacked(row.fixed, np.float32)
        ends = np.cumsum(lengths)
        cuts = np.unique(np.r_[np.searchsorted(ends, np.arange(0, ends[-1], PORTION), side="right"), len(lengths)])
        for first, last in zip(cuts, cuts[1:]):
            size, words = lengths[first:last], slice(ends[first] - lengths[first], ends[last - 1])
            own, together = codes[words], pairs[words]
            if part is not None:
                chosen = np.array([not doc["held"] for doc in row.docs[first:last]]) & (np.arange(first, last) % ROUNDS == part)
                kept = np.repeat(chosen, size)
                own, together, size = own[kept], together[kept], size[chosen]
            if len(own):
                symbol = symbols[own].astype(np.int64)
                yield Portion(size, symbol, _features(symbol, size), fixed[own], together, totals[_before(own, size)])


def _features(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    starts = np.cumsum(lengths) - lengths
    one = np.r_[START, symbols[:-1]]
    one[starts] = START
    two = np.r_[START, one[:-1]]
    two[starts] = START
    return np.stack([one, SYMBOLS + two])


def _within(features: np.ndarray, word_class: np.ndarray) -> np.ndarray:
    return ((features * WORD_CLASSES + word_class) * 0x85EBCA6B >> 9) % ROWS


def _exponents(table: np.ndarray, features: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Unscaled log probabilities; the limits only keep sums of their exponentials finite."""
    logit = table.take(features[0], axis=0)
    for feature in features[1:]:
        logit += table.take(feature, axis=0)
    logit += prior
    return np.clip(logit, -80.0, 80.0, out=logit)


def _log_chance(table: np.ndarray, features: np.ndarray, prior: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log probability of each example's target."""
    logit = _exponents(table, features, prior)
    wanted = logit[np.arange(len(target)), target].astype(float)
    return wanted - np.log(np.exp(logit, out=logit) @ np.ones(logit.shape[1], np.float32))


def _step(
    table: np.ndarray, seen: np.ndarray, squares: np.ndarray, features: np.ndarray, prior: np.ndarray, target, rate: float
) -> None:
    """One gradient step on the rows of ``table`` the examples use, each with its own falling rate."""
    gradient = _exponents(table, features, prior)
    np.exp(gradient, out=gradient)
    gradient /= (gradient @ np.ones(gradient.shape[1], np.float32))[:, None]
    gradient[np.arange(len(target)), target] -= 1.0
    for feature in features:
        order = np.argsort(feature, kind="stable")
        ordered = feature[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        rows = ordered[first]
        step = np.add.reduceat(gradient.take(order, axis=0), first, axis=0)
        seen[rows] += np.diff(np.r_[first, len(order)])
        squares[rows] += np.einsum("ij,ij->i", step, step)
        step *= (rate / np.sqrt(squares[rows] + 1.0))[:, None]
        table[rows] -= step


def _trainer(start: Weights, priors: tuple[np.ndarray, np.ndarray], part: int, rate: float = 0.5):
    class_prior, word_prior = priors

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now = Weights(start.classes.copy(), start.words.copy())
        seen = [np.zeros(ROWS) for _ in range(2)]
        squares = [np.zeros(ROWS, np.float32) for _ in range(2)]
        for portion in (portion for batch in batches for portion in _portions(batch, part)):
            known = portion.symbols < UNKNOWN
            flat, features = portion.symbols[known], portion.features[:, known]
            for i in range(0, len(flat), _BATCH):
                symbol, near = flat[i : i + _BATCH], features[:, i : i + _BATCH]
                frequent = symbol < FREQUENT
                target = np.where(frequent, symbol // CLASS_WORDS, symbol - FREQUENT + WORD_CLASSES)
                _step(now.classes, seen[0], squares[0], near, class_prior, target, rate)
                if frequent.any():
                    inner = _within(near[:, frequent], target[frequent])
                    prior = word_prior[target[frequent]]
                    _step(now.words, seen[1], squares[1], inner, prior, symbol[frequent] % CLASS_WORDS, rate)
        if seen[0].any():
            moved = [(now.classes - start.classes) * seen[0][:, None], (now.words - start.words) * seen[1][:, None]]
            blobs = [a.astype(np.float32).tobytes() for a in (*moved, *seen)]
            yield pd.DataFrame([blobs], columns=["classes", "words", "class_seen", "word_seen"])

    return train


def _add(first: tuple, second: tuple) -> tuple:
    return tuple(a + b for a, b in zip(first, second))


def _fit(coded: DataFrame, priors: tuple[np.ndarray, np.ndarray]) -> Weights:
    """Pass once over the training documents in ``ROUNDS`` parts, averaging the tasks' updates after each.

    A row of weights moves by the mean update of the tasks that used it, by use.
    """
    weights = Weights.zeros()
    for part in range(ROUNDS):
        updates = coded.mapInPandas(
            _trainer(weights, priors, part), "classes binary, words binary, class_seen binary, word_seen binary"
        )
        arrays = updates.rdd.map(lambda row: tuple(np.frombuffer(blob, np.float32) for blob in row))
        none = tuple(np.zeros(n, np.float32) for n in (ROWS * CLASSES, ROWS * CLASS_WORDS, ROWS, ROWS))
        classes, words, class_seen, word_seen = arrays.treeAggregate(none, _add, _add, depth=3)
        weights = Weights(
            weights.classes + classes.reshape(ROWS, -1) / np.maximum(class_seen, 1.0)[:, None],
            weights.words + words.reshape(ROWS, -1) / np.maximum(word_seen, 1.0)[:, None],
        )
    return weights


def _scorer(weights: Weights, priors: tuple[np.ndarray, np.ndarray], tokens: int):
    class_prior, word_prior = priors

    def score(portion: Portion) -> np.ndarray:
        """Log10 probability of each text."""
        value = portion.fixed.astype(float)
        known = np.flatnonzero(portion.symbols < UNKNOWN)
        for i in range(0, len(known), _BATCH):
            at = known[i : i + _BATCH]
            symbol, near = portion.symbols[at], portion.features[:, at]
            frequent = symbol < FREQUENT
            target = np.where(frequent, symbol // CLASS_WORDS, symbol - FREQUENT + WORD_CLASSES)
            log_p = _log_chance(weights.classes, near, class_prior, target)
            if frequent.any():
                inner = _within(near[:, frequent], target[frequent])
                prior = word_prior[target[frequent]]
                log_p[frequent] += _log_chance(weights.words, inner, prior, symbol[frequent] % CLASS_WORDS)
            value[at] += log_p
        value = np.log10((portion.pairs + MODEL_WEIGHT * np.exp(value)) / (portion.before + MODEL_WEIGHT))
        return np.add.reduceat(value, np.cumsum(portion.lengths) - portion.lengths)

    def score_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, row in enumerate(batch.itertuples()):
                yield pd.DataFrame(
                    {
                        "doc_id": pd.Series([doc["id"] for doc in row.docs], dtype=object),
                        "held_out": [doc["held"] for doc in row.docs], "n_tokens": _unpacked(row.lengths, np.int64),
                        "n_known": np.frombuffer(row.known, np.int64), "train_tokens": tokens,
                        "base_score": np.frombuffer(row.base, float),
                        "score": np.concatenate([*map(score, _portions(batch[i : i + 1]))]),
                    }
                )

    return score_all


def score_language(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of every document under word counts alone and under the model.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Documents of fold 1 of 5 are held out from counting and training.
    A text's end counts as a token, so NULL and empty texts have one.  Repeated
    rows each count and are each scored.  Words are compared by a 64-bit hash,
    pairs by one of 50 bits.
    """
    keep_batches_small(documents.sparkSession)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", (fold(F.col("doc_id"), 5) == 1).alias("held_out"), "text")
    with working_tables(documents.sparkSession):
        blocks = staged(texts.mapInPandas(_encode, _BLOCK.format(id=id_type)), "blocks")
        frequent = _frequent_words(blocks)
        terms = blocks.mapInPandas(_terms, "group int, block long, keys binary, counts binary")
        counted = terms.groupBy("group").applyInPandas(
            _counter(frequent["key"].to_numpy(np.int64)),
            "group int, block long, totals binary, tokens long, words long, mass double",
        )
        dictionary = staged(counted, "dictionary")
        vocabulary = _vocabulary(dictionary, frequent)
        found = dictionary.select("group", "block", "totals").groupBy("block")
        coded = found.cogroup(blocks.drop("counts").groupBy("block")).applyInPandas(_coder(vocabulary), _CODED.format(id=id_type))
        coded = staged(coded, "coded", lasting=True)
    priors = vocabulary.priors()
    return coded.mapInPandas(_scorer(_fit(coded, priors), priors, vocabulary.tokens), _SCORES.format(id=id_type))
