"""Words that stand together more often than apart, found by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, over and over.  Single
words are counted from the start.  A longer phrase starts being counted as soon
as the two phrases one word shorter that make it up have reached the threshold,
in the middle of a cycle if need be, and is done after one full cycle.  So
phrases of all lengths are counted side by side, each over the whole corpus.

Most phrases are rare, so these scans read words as numbers and count phrases by
64-bit hashes.  Where a phrase's count starts follows from a table of the steps at
which its parts reached the threshold, which has a fixed number of slots, found by
hash.  Phrases that share a slot are at worst counted in vain: a last scan counts
the phrases that were found by their text.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlake.llm.bag_minhash import mix
from basketlake.llm.common import filled_slots, small_batches, staged

MIN_COUNT, LONGEST, BEST = 30, 4, 2000
SHARDS = 2
SLOTS = 1 << 24
#: Low bits of a key that its second slot leaves out.
OTHER_BITS = 40
#: A phrase that contains this one at least so often (in percent) replaces it.
REPLACED_PERCENT = 80
#: Parts in which the phrases with one hot word, or of one language, are met.
PARTS = 16
NEVER = 255
#: Bytes of text counted together; longer texts are cut between pieces.
CHUNK = 1 << 22
#: Characters that wait in a task for more of their language.
MOST_HELD = 4 * CHUNK
#: No UTF-8 text holds this byte, so it can stand for the end of a piece.
_END = b"\xff"
_CLEANED = bytes(
    0xFF if b in b".,;:!?\n\v\f\r" else 0x20 if b in b" \t" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def _chunks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """Words of the texts, lower-cased, with a mark after each piece, in bounded portions."""
    pending, size = [], 0
    for text in texts:
        clean = (text or "").encode("utf-8", "replace").translate(_CLEANED)
        at = 0
        while at < len(clean):
            end = clean.find(_END, at + CHUNK)
            end = len(clean) if end < 0 else end
            pending.append(clean[at:end])
            size, at = size + end - at, end
            if size >= CHUNK:
                yield [_END, *_END.join(pending).replace(_END, b" \xff ").split(), _END]
                pending, size = [], 0
    if pending:
        yield [_END, *_END.join(pending).replace(_END, b" \xff ").split(), _END]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language at a time, about ``CHUNK`` of them together, from batches of any size."""
    texts, sizes, held = defaultdict(list), Counter(), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts[lang].append(text)
            sizes[lang] += len(text)
            held += len(text)
            if sizes[lang] >= CHUNK or held >= MOST_HELD:
                fullest = max(sizes, key=sizes.get)
                held -= sizes.pop(fullest)
                yield fullest, texts.pop(fullest)
    yield from texts.items()


def _numbered(lang: str, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each different token as it appears, and its 32-bit hash, which is 0 for the end of a piece."""
    gram, names = pd.factorize(np.array(tokens, dtype=object))
    hashes = mix(pd.util.hash_array(names, categorize=False) ^ np.uint64(zlib.crc32(lang.encode()))) >> np.uint64(32)
    hashes[hashes == 0] = 1
    hashes[0] = 0  # the mark comes first
    return gram, hashes.astype(np.uint32)[gram]


def active_phrases(word: np.ndarray, active: np.ndarray, step: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``words, place, key, start`` of all phrases whose count started by ``step``, one length after the other.

    ``active`` holds for every slot the step from which its phrases may be part of a longer one.
    """
    mask = np.uint64(len(active) - 1)
    at = np.flatnonzero(word)
    key, start = mix(word[at].astype(np.uint64)), np.zeros(len(at), np.int64)
    for words in range(1, LONGEST + 1):
        yield words, at, key, start
        keys, since = np.zeros(len(word), np.uint64), np.full(len(word), NEVER)
        keys[at], since[at] = key, np.maximum(active[key & mask], start)
        since = np.maximum(since[:-1], since[1:])
        at = np.flatnonzero(since <= step)
        if not len(at):
            return
        key, start = mix(keys[at] * np.uint64(0x100000001B3) + word[at + words]), since[at]


def _numbered_shards(documents: DataFrame) -> DataFrame:
    """All texts as word hashes, ``shard, tokens``, in portions of one language."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for (shard, lang), same in rows.groupby(["shard", "lang"]):
                for tokens in _chunks(same["text"].tolist()):
                    data = _numbered(lang, tokens)[1].tobytes()
                    yield pa.record_batch([pa.array([shard], pa.int64()), pa.array([data])], ["shard", "tokens"])

    shard = F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).alias("shard")
    return staged(documents.select("lang", "text", shard).mapInArrow(number, "shard long, tokens binary"), "shards", "shard")


def _scan(shard: DataFrame, active: np.ndarray, step: int) -> DataFrame:
    """``key, start, found`` for every phrase being counted, from one shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens in batch["tokens"]:
                for _, _, key, start in active_phrases(np.frombuffer(tokens.as_buffer(), np.uint32), active, step):
                    running = start + SHARDS > step
                    code, key = pd.factorize(key[running])
                    begin = np.zeros(len(key), np.int32)
                    begin[code] = start[running]
                    columns = [key.view(np.int64), begin, np.bincount(code, minlength=len(key))]
                    yield pa.record_batch([pa.array(c) for c in columns], ["key", "start", "found"])

    return shard.mapInArrow(count, "key long, start int, found long")


def _frequent_slots(counts: DataFrame, shift: int = 0) -> np.ndarray:
    """Which slots hold a phrase that reached the threshold; at most two megabytes reach the driver.

    ``shift`` leaves out so many low bits of the key, which gives other slots.
    """
    slot = F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(SLOTS - 1).cast("long"))
    return filled_slots(counts.where(F.col("found") >= MIN_COUNT).select(slot.alias("slot")), SLOTS)


def _find_frequent(shards: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For every slot, the step after which one of its phrases had reached the threshold, and which other slots hold one."""
    every = []
    active = np.full(SLOTS, NEVER, dtype=np.uint8)
    running, step, last = None, 0, SHARDS - 1
    while step <= last:
        counts = _scan(shards.where(F.col("shard") == step % SHARDS).select("tokens"), active, step)
        counts = counts if running is None else counts.unionByName(running)
        counts = counts.groupBy("key", "start").agg(F.sum("found").alias("found"))
        unfinished = F.col("start") + SHARDS - 1 > step
        counts = staged(counts.where(unfinished | (F.col("found") >= MIN_COUNT)), "counts")
        every.append(counts.select("key", "found"))
        running = counts.where(unfinished)
        new = _frequent_slots(counts) & (active == NEVER)
        if new.any():
            active[new] = step + 1
            last = step + SHARDS
        step += 1
    return active, _frequent_slots(reduce(DataFrame.unionAll, every), OTHER_BITS)


def _phrase_counts(
    lang: str, tokens: list[bytes], active: np.ndarray, frequent: np.ndarray
) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Length, texts and occurrences of the phrases in frequent slots, told apart by their words."""
    gram, word = _numbered(lang, tokens)
    yield 0, [""], np.array([np.count_nonzero(word)])
    code = np.zeros(len(tokens), np.int64)
    for words, at, key, _ in active_phrases(word, active, NEVER - 1):
        mask = np.uint64(len(active) - 1)
        known = (active[key & mask] != NEVER) & frequent[(key >> np.uint64(OTHER_BITS)) & mask]
        at = at[known & (code[at] >= 0)]  # the phrase without its last word was frequent, too
        number = pd.factorize(code[at] * len(tokens) + gram[at + words - 1])[0]
        code = np.full(len(tokens), -1)
        code[at] = number
        first = at[np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))] if len(at) else at
        yield words, [b" ".join(tokens[i : i + words]).decode() for i in first], np.bincount(number)


def count_phrases(documents: DataFrame) -> DataFrame:
    """``lang, phrase, words, found``: every phrase of up to four words found 30 times or more, per language.

    The empty phrase (``words`` 0) has the number of all words.
    """
    texts = documents.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text") != "")
    active, frequent = _find_frequent(_numbered_shards(texts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, same in _by_language(batches):
            for tokens in _chunks(same):
                for words, phrases, found in _phrase_counts(lang, tokens, active, frequent):
                    n = len(phrases)
                    columns = [pa.array([lang] * n, pa.string()), pa.array(phrases, pa.string()), pa.array(np.full(n, words, np.int32)), pa.array(found)]
                    yield pa.record_batch(columns, ["lang", "phrase", "words", "found"])

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, words int, found long")
    counts = counts.groupBy("lang", "phrase", "words").agg(F.sum("found").alias("found"))
    with small_batches(documents.sparkSession):
        return staged(counts.where((F.col("found") >= MIN_COUNT) | (F.col("words") == 0)), "phrases")


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _not_replaced(candidates: DataFrame) -> DataFrame:
    """The candidates that no longer phrase replaces, though that may be replaced itself."""
    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: _joined(words, i, n)),
    ))
    longer = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("found").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    wide = "decimal(38,0)"
    replaced = F.col("longer").cast(wide) * 100 >= F.col("found").cast(wide) * REPLACED_PERCENT
    return candidates.join(longer.hint("merge"), ["lang", "phrase"], "left").where(~F.coalesce(replaced, F.lit(False))).drop("longer")


def score_phrases(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of every phrase of two words or more that no longer one replaces.

    ``score`` compares the phrase's count ``a`` with those of its two parts, ``l``
    and ``r``, at the cut where it is lowest; 1,000,000 means they never stand apart.
    """
    candidates = _not_replaced(counts.where("words > 1"))
    # One word may begin a large share of all phrases: its phrases are dealt over several parts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS)).alias("part")
    cuts = candidates.select("lang", "phrase", "words", "found", part, F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    words = F.split("phrase", " ")
    cuts = cuts.withColumn("left", _joined(words, F.lit(1), F.col("k"))).withColumn("right", _joined(words, F.col("k") + 1, F.col("words")))
    parts = counts.where(F.col("words").between(1, LONGEST - 1)).withColumn("part", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")))
    # Spark judges these by their size before they are copied, so it must not choose to broadcast them.
    for side, count in (("left", "l"), ("right", "r")):
        known = parts.select("lang", F.col("phrase").alias(side), "part", F.col("found").alias(count))
        cuts = cuts.join(known.hint("merge"), ["lang", side, "part"])
    score = F.expr("(cast(found as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", F.col("found").alias("a")).agg(lowest)
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_phrases(documents: DataFrame) -> DataFrame:
    """The 2,000 phrases of each language with the highest scores: ``lang, rank, phrase, a, l, r, n, score``.

    ``n`` is the number of words in the language.  Ties go to the more frequent
    phrase, then to the smaller text by bytes.  A NULL language is ``und``; NULL and
    empty texts hold no words, and each repeated row counts.
    """
    counts = count_phrases(documents)
    scored = staged(score_phrases(counts), "scored")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    best = best.where(F.col("rank") <= BEST).drop("rank")
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = counts.where("words = 0").select("lang", F.col("found").alias("n"))
    return best.where(F.col("rank") <= BEST).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
