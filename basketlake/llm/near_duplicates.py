"""Near-duplicate documents by the weighted Jaccard similarity of their five-word shingles.

Signatures are cut into bands, and texts sharing a band are candidates.  First
the most central text of every band is compared with the others.  Linked texts
form classes, and the texts of a band that are still in different classes are
then compared with each other in blocks, by their whole shingles.  So a large
family never becomes a table of pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.bag_minhash import mix, signatures
from basketlake.llm.common import filled_slots, portions, small_batches, staged, working_tables
from basketlake.llm.components import connected_components
from basketlake.llm.spans import text_key

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 4: a pair at the threshold shares none with a chance of 3 in a million.
BANDS, BAND_ROWS = 24, 4
#: Estimated similarity below which a pair is not compared in full: over five standard errors under the threshold.
SCREEN = 0.57
#: A text's copies are met in this many parts, so that none is too large for a task.
PARTS = 64
#: Slots of the table that tells which texts may have to be compared.
SLOTS = 1 << 24
#: Texts, and characters, whose signatures are made together.
SIGNED_TOGETHER = (500, 1_000_000)
#: Texts of a bucket whose signatures are compared in one block, and bytes of shingles in one.
BLOCK_TEXTS, BLOCK_BYTES = 2048, 4 << 20


def _shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, shingle hash)`` for every five consecutive words, or all words of a shorter text."""
    numbers, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for i, text in enumerate(texts):
        words = (text or "").lower().encode("utf-8", "replace").split()
        if not words:
            continue
        word = mix(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
        count = max(len(word) - SHINGLE_WORDS + 1, 1)
        shingle = np.zeros(count, np.uint64)
        for k in range(min(SHINGLE_WORDS, len(word))):
            shingle = shingle * np.uint64(0x100000001B3) + word[k : k + count]
        numbers.append(np.full(count, i))
        hashes.append(mix(shingle))
    return np.concatenate(numbers), np.concatenate(hashes)


def _bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text with their counts."""
    number, shingle = _shingles(texts)
    order = np.lexsort((shingle, number))
    number, shingle = number[order], shingle[order]
    first = np.ones(len(number), dtype=bool)
    first[1:] = (number[1:] != number[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(first)
    return number[at], shingle[at], np.diff(np.r_[at, len(number)])


def _sign(texts: pd.Series) -> pd.DataFrame:
    """Band keys of each text, and one byte of every number of its signature to estimate similarities."""
    bands, sketches = [], []
    for part in portions(texts.tolist(), *SIGNED_TOGETHER):
        number, shingle, count = _bags(part)
        signature = signatures(number, shingle, count, len(part), BANDS * BAND_ROWS).reshape(len(part), BANDS, BAND_ROWS)
        key = np.arange(BANDS, dtype=np.uint64)[None, :]
        for k in range(BAND_ROWS):
            key = mix(key ^ signature[:, :, k])
        filled = np.isin(np.arange(len(part)), number)
        bands += [row if any_words else [] for row, any_words in zip(key.view(np.int64), filled)]
        sketches += [row.tobytes() for row in signature.reshape(len(part), -1).astype(np.uint8)]
    return pd.DataFrame({"bands": bands, "sketch": sketches})


def _estimate(first: pd.Series, second: pd.Series) -> pd.Series:
    """Similarity of two texts as their sketches show it; one byte in 256 agrees by chance."""
    if not len(first):
        return pd.Series([], dtype=float)
    a, b = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (first, second))
    return pd.Series(((a == b).mean(axis=1) - 1 / 256) / (255 / 256))


def _shingle_sets(texts: pd.Series) -> pd.Series:
    """Sorted hashes of a text's shingles, the second occurrence of one counting as another, and so on.

    With 32 bits, two texts of a thousand words share a shingle by chance once in four thousand pairs.
    """
    out = []
    for text in texts:
        _, shingle, count = _bags([text])
        again = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        out.append(np.unique(mix(np.repeat(shingle, count) + again.astype(np.uint64)).astype(np.uint32)).tobytes())
    return pd.Series(out, dtype=object)


def _overlap(first: pd.Series, second: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of two shingle sets."""
    out = []
    for a, b in zip(first, second):
        a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(both / max(len(a) + len(b) - both, 1))
    return pd.Series(out, dtype=float)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """The bucket of each block, and the columns of its members; binary ones as arrays of bytes."""
    for batch in batches:
        members = batch.column("members")
        rows = members.flatten()
        columns = {}
        for field, values in zip(rows.type, rows.flatten()):
            if pa.types.is_list(values.type):
                columns[field.name] = values.flatten().to_numpy().reshape(len(values), -1)
            else:
                columns[field.name] = values.to_numpy(zero_copy_only=False)
        ends = np.cumsum(members.value_lengths().to_numpy())
        for bucket, begin, end in zip(batch.column("bucket").to_pylist(), np.r_[0, ends[:-1]], ends):
            yield bucket, {name: values[begin:end] for name, values in columns.items()}


def _record(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in columns.items()})


def _close_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of a block whose signatures allow a link to a text of another class.

    Of the buckets that two texts share, only the first one counts for them.
    """
    buckets, texts, roots = [], [], []
    for bucket, block in _members(batches):
        root, bands = block["root"], block["bands"]
        sketch = np.frombuffer(b"".join(block["sketch"]), np.uint8).reshape(len(root), -1)
        close = np.zeros(len(root), dtype=bool)
        rows = max(1, 80_000 // len(root))
        for i in range(0, len(root), rows):
            agree = (sketch[i : i + rows, None] == sketch).mean(axis=2)
            a, b = np.nonzero((agree >= SCREEN) & (root[i : i + rows, None] != root))
            shared = (bands[i + a] == bands[b]).argmax(axis=1)
            close[i + a[bands[b, shared] == bucket]] = True
        buckets.append(np.full(close.sum(), bucket))
        texts.append(block["text"][close])
        roots.append(root[close])
        if len(texts) == 1000:
            yield _record(bucket=np.concatenate(buckets), text=np.concatenate(texts), root=np.concatenate(roots))
            buckets, texts, roots = [], [], []
    if texts:
        yield _record(bucket=np.concatenate(buckets), text=np.concatenate(texts), root=np.concatenate(roots))


def links_between(root: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Positions of similar texts that join the classes ``root``, from the texts' shingle sets.

    Classes that a link has joined count as one from then on, so there are fewer links than texts.
    """
    root = root.copy()
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(lengths) - lengths
    shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(shingles), dtype=bool)
    _, kind, size = np.unique(root, return_inverse=True, return_counts=True)
    # Each text outside the largest class meets all others, so that one's texts need not meet each other.
    for a in np.flatnonzero(kind != size.argmax()):
        if (root == root[a]).all():
            return
        own = place[starts[a] : starts[a] + lengths[a]]
        marked[own] = True
        both = np.add.reduceat(marked[place], starts, dtype=np.int64)
        marked[own] = False
        for b in np.flatnonzero(both >= SIMILARITY * (lengths + lengths[a] - both)):
            if root[a] != root[b]:
                yield a, b
                root[root == root[b]] = root[a]


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Similar texts of different classes in each block."""
    for _, block in _members(batches):
        order = np.argsort(block["text"])
        text, sets = block["text"][order], [np.frombuffer(block["shingles"][i], np.uint32) for i in order]
        found = np.array(list(links_between(block["root"][order], sets)), dtype=np.int64).reshape(-1, 2)
        if len(found):
            yield _record(a=text[found].min(axis=1), b=text[found].max(axis=1))


def in_blocks(rows: DataFrame, parts: DataFrame, *columns: str) -> DataFrame:
    """``bucket, members`` for every two parts of a bucket, so that any two of its texts meet in a block.

    ``parts`` holds the number of ``parts`` of each bucket to cut, most of them
    one; buckets it lacks are left out.  ``members`` are the rows' ``columns``.
    """
    own = F.pmod(F.xxhash64("text"), F.col("parts"))
    rows = rows.join(parts, "bucket").withColumn("own", own)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    block = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    return rows.groupBy("bucket", *block).agg(F.collect_list(F.struct(*columns)).alias("members")).select("bucket", "members")


def _parts(amount: Column, most: int) -> Column:
    return F.ceil(amount / most).cast("long").alias("parts")


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """``bucket, text, head`` for the buckets of several texts, from rows ``bucket, text``.

    The head of a bucket is its text with the largest buckets in all.  Copies
    changed in different places share more buckets with their original than with
    each other, so the original leads most of them.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(buckets.join(sizes, "bucket"), "shared")
    weights = shared.groupBy("text").agg(F.sum("size").alias("weight"))
    weighed = shared.join(weights, "text").groupBy("bucket").agg(F.max(F.struct("weight", "text")).alias("top"))
    return staged(shared.join(weighed, "bucket").select("bucket", "text", F.col("top.text").alias("head")), "buckets")


def screened_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs whose signatures do not rule out the similarity, from sketches ``text, sketch``."""
    first = sketches.select(F.col("text").alias("a"), F.col("sketch").alias("first"))
    second = sketches.select(F.col("text").alias("b"), F.col("sketch").alias("second"))
    estimate = F.pandas_udf(_estimate, "double")("first", "second")
    return pairs.join(first, "a").join(second, "b").where(estimate >= SCREEN).select("a", "b")


def shingle_sets(documents: DataFrame, numbers: DataFrame, wanted: DataFrame) -> DataFrame:
    """``text, shingles`` for the ``wanted`` texts; ``numbers`` holds the ``key`` of each number ``text``."""
    wanted = staged(wanted.join(numbers, "text").select(F.col("key").alias("wanted"), "text"), "wanted")
    # A text may have very many copies: they are met in several parts, and copies dropped in each.
    texts = documents.select(
        text_key(F.col("text")).alias("key"), F.col("text").alias("words"),
        F.pmod(F.spark_partition_id(), F.lit(PARTS)).alias("part"),
    )
    # A table of fixed size rules out most other texts before any text is moved.
    slot = F.pmod(F.xxhash64("key"), F.lit(SLOTS)).alias("slot")
    filled = np.packbits(filled_slots(wanted.select(F.col("wanted").alias("key")).select(slot), SLOTS))

    @F.pandas_udf("boolean")
    def possible(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy(np.int64)
        return pd.Series(filled[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1, dtype=bool)

    texts = texts.where(possible(slot))
    parts = wanted.select("wanted", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("met"))
    met = (F.col("key") == F.col("wanted")) & (F.col("part") == F.col("met"))
    texts = texts.join(parts, met, "left_semi").dropDuplicates(["key"])
    sets = staged(texts.select("key", F.pandas_udf(_shingle_sets, "binary")("words").alias("shingles")), "shingles")
    return sets.join(wanted, F.col("key") == F.col("wanted")).select("text", "shingles")


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts reach the similarity, from their shingle sets."""
    first = sets.select(F.col("text").alias("a"), F.col("shingles").alias("first"))
    second = sets.select(F.col("text").alias("b"), F.col("shingles").alias("second"))
    overlap = F.pandas_udf(_overlap, "double")("first", "second")
    return pairs.join(first, "a").join(second, "b").where(overlap >= SIMILARITY).select("a", "b")


def _links(documents: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Similar pairs ``a, b`` and the classes ``vertex, root`` they form, from rows ``text, key, bands, sketch``.

    Afterwards every two texts that share a band were compared or are in one class.
    """
    numbers = texts.select("text", "key")
    buckets = shared_buckets(texts.select(F.explode("bands").alias("bucket"), "text")).where("text <> head")
    pairs = buckets.select(F.least("text", "head").alias("a"), F.greatest("text", "head").alias("b")).distinct()
    pairs = staged(screened_pairs(pairs, texts.select("text", "sketch")), "pairs")
    sets = shingle_sets(documents, numbers, pairs.select(F.explode(F.array("a", "b")).alias("text")).distinct())
    links = staged(similar_pairs(pairs, sets), "links")
    classes = connected_components(links)

    roots = classes.withColumnRenamed("vertex", "text")
    rest = buckets.select("bucket", "text").join(roots, "text", "left").withColumn("root", F.coalesce("root", "text"))
    rest = staged(rest.select("bucket", "text", "root"), "rest")
    mixed = rest.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = mixed.where("low < high").select("bucket", _parts(F.col("n"), BLOCK_TEXTS))
    signed = rest.join(texts.select("text", "bands", "sketch"), "text")
    close = in_blocks(signed, mixed, "text", "root", "bands", "sketch")
    close = staged(close.mapInArrow(_close_members, "bucket long, text long, root long").distinct(), "close")

    sets = staged(shingle_sets(documents, numbers, close.select("text").distinct()), "close_shingles")
    sizes = close.join(sets.select("text", F.length("shingles").alias("bytes")), "text")
    sizes = sizes.groupBy("bucket").agg(_parts(F.sum("bytes"), BLOCK_BYTES))
    blocks = in_blocks(close.join(sets, "text"), sizes, "text", "root", "shingles")
    more = staged(blocks.mapInArrow(_block_links, "a long, b long").distinct(), "more_links")
    if not more.isEmpty():
        classes = connected_components(more.union(classes.select("vertex", "root")))
    return links.union(more), classes


def _classes(documents: DataFrame, keyed: DataFrame) -> DataFrame:
    """``key, root, links`` for each text linked to another, from rows ``key, bands, sketch``."""
    different = keyed.where(F.size("bands") > 0).dropDuplicates(["key"])
    # Numbers stand for the texts in the many rows that follow; written down, they stay.
    texts = staged(different.select(F.monotonically_increasing_id().alias("text"), "key", "bands", "sketch"), "numbered")
    numbers = texts.select("text", "key")
    links, classes = _links(documents, texts)
    links = links.distinct()
    ends = links.select(F.explode(F.array("a", "b")).alias("vertex")).groupBy("vertex").agg(F.count("*").alias("links"))
    linked = classes.join(ends, "vertex")
    linked = linked.join(numbers.withColumnRenamed("text", "vertex"), "vertex")
    roots = numbers.select(F.col("text").alias("root"), F.col("key").alias("root_key"))
    return linked.join(roots, "root").select("key", F.col("root_key").alias("root"), "links")


def _keyed(documents: DataFrame, *columns: str, lasting: bool = False) -> DataFrame:
    signed = F.pandas_udf(_sign, "bands array<long>, sketch binary")("text")
    keyed = documents.select(*columns, text_key(F.col("text")).alias("key"), signed.alias("signed"))
    return staged(keyed.select(*columns, "key", "signed.*"), "signatures", lasting=lasting)


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id, links`` for every document.

    ``class_id`` is the smallest ``doc_id`` of the documents it is a near copy of,
    directly or through others, and its own if there are none; ``links`` counts
    the different texts it was found similar to.  Identical texts, empty ones
    included, share a class; NULL text counts as empty.
    """
    spark = documents.sparkSession
    with working_tables(spark):
        with small_batches(spark, broadcasts=False):
            keyed = _keyed(documents, "doc_id", lasting=True)
            classes = staged(_classes(documents, keyed), "classes")
        # One row per different text, so that a text with many copies is joined only once more.
        texts = keyed.groupBy("key").agg(F.min("doc_id").alias("first_id")).join(classes, "key", "left")
        texts = texts.withColumn("root", F.coalesce("root", "key"))
        smallest = staged(texts.groupBy("root").agg(F.min("first_id").alias("class_id")), "class_ids")
        named = staged(texts.select("key", "root", F.coalesce("links", F.lit(0)).alias("links")), "texts")
        named = staged(named.join(smallest, "root").select("key", "class_id", "links"), "named", lasting=True)
    return keyed.select("doc_id", "key").join(named, "key").select("doc_id", "class_id", "links")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, with all its columns: a text of the class root.

    Of several copies, the one with the lowest hash stays, so reading the result again gives the same.
    """
    spark = documents.sparkSession
    with working_tables(spark), small_batches(spark, broadcasts=False):
        copies = _classes(documents, _keyed(documents)).where("key <> root").select(F.col("key").alias("copy_key"))
        copies = staged(copies, "copies", lasting=True)
    others = documents.withColumn("own_text_key", text_key(F.col("text")))
    others = others.join(copies, F.col("own_text_key") == F.col("copy_key"), "left_anti")
    row = F.struct(*documents.columns)
    chosen = others.groupBy("own_text_key").agg(F.min_by(row, F.xxhash64(*documents.columns)).alias("row"))
    return chosen.select("row.*")
