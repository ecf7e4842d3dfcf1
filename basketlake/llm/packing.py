"""Packing: documents become token sequences of one length with next to no padding.

Documents are spread over random groups, and each group is packed on its own:
first fit, longest piece first, with a tournament tree over the room left in
the sequences.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Text packed together: bounds a task's memory whatever the size of its partition.
GROUP_CHARS = 16_000_000
#: Sequences left with more room than this are filled again, cutting documents.
MAX_ROOM = 32

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Long runs of the characters that Unicode counts as white space.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
_PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` file as a fast encoder giving the same ids.

    Such files write each byte as a printable character: those that print stand
    for themselves, the others follow from code point 256 on.  Added tokens, such
    as ``<|endoftext|>``, are found in a text before it is split.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    added = tokenizer.get("added_tokens", [])
    if any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
    special = {token["content"]: token["id"] for token in added}
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def document_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of a text and the end of the document.

    The encoder's pattern fails on very long runs of white space.  Such a run is one
    piece, less its last character if a word follows, and is encoded as that.
    """
    ids, done, text = [], 0, text or ""
    for run in _LONG_BLANK.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += encoding.encode(text[done : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start() : end])
        done = end
    ids += encoding.encode(text[done:], allowed_special="all")
    return np.array([*ids, END_OF_DOCUMENT], dtype="<u4")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each piece, placing the longest first, each into the first bin with room.

    Inner nodes of the tree hold the larger of the rooms below them, so the first
    bin with room is found by walking down from the root.
    """
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)
    bins = np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i] = node - leaves
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack(doc_tokens: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` holding every token once.

    Whole sequences are cut from long documents first and the rests packed by
    first fit decreasing.  Sequences with much room left are then poured together,
    and what remains at the end is cut at powers of two, which need no padding.
    """
    pieces, sequences, poured = [], 0, []
    for document, total in enumerate(doc_tokens):
        for start in range(0, int(total) - capacity + 1, capacity):
            pieces.append((document, start, capacity, sequences, 0))
            sequences += 1
    rests = np.flatnonzero(doc_tokens % capacity)
    lengths = doc_tokens[rests] % capacity
    bins = first_fit_decreasing(lengths, capacity)
    used = np.bincount(bins, lengths, minlength=1)
    sequence_of, filled = {}, {}
    for document, length, b in zip(rests.tolist(), lengths.tolist(), bins.tolist()):
        start = int(doc_tokens[document]) - length
        if used[b] < capacity - MAX_ROOM:
            poured.append((document, start, length))
            continue
        if b not in sequence_of:
            sequence_of[b], filled[b] = sequences, 0
            sequences += 1
        pieces.append((document, start, length, sequence_of[b], filled[b]))
        filled[b] += length

    left = sum(length for *_, length in poured)
    size = offset = 0
    for document, start, length in poured:
        while length:
            if offset == size:
                size, offset = min(capacity, 1 << (left.bit_length() - 1)), 0
                sequences += 1
            take = min(length, size - offset)
            pieces.append((document, start, take, sequences - 1, offset))
            start, length, offset, left = start + take, length - take, offset + take, left - take
    return pieces


def pack_documents(documents: DataFrame, tokenizer: str | None = None, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Pieces of all documents: ``columns``, where the piece lies, and its token ids.

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all of
    them with the end id; ``offset`` is the place in ``sequence_id``; ``ids``
    holds little-endian unsigned 32-bit numbers.  NULL text counts as empty, so
    it gives one end id.  Repeated rows are packed each on their own.
    ``tokenizer`` is a file every executor can read.
    """
    path = tokenizer or default_tokenizer()

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(path)
        first = TaskContext.get().partitionId() << 33
        rows, ids, chars = [], [], 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal first, rows, ids, chars
            pieces = pack(np.fromiter(map(len, ids), np.int64, len(ids)))
            for i in range(0, len(pieces), 5000):
                part = pieces[i : i + 5000]
                out = pd.DataFrame([rows[p[0]] for p in part], columns=list(columns), dtype=object)
                out["start"], out["length"] = [p[1] for p in part], [p[2] for p in part]
                out["doc_tokens"] = [len(ids[p[0]]) for p in part]
                out["sequence_id"], out["offset"] = [first + p[3] for p in part], [p[4] for p in part]
                out["ids"] = [ids[p[0]][p[1] : p[1] + p[2]].tobytes() for p in part]
                yield out
            first += max((p[3] for p in pieces), default=-1) + 1
            rows, ids, chars = [], [], 0

        for batch in batches:
            keys = zip(*(batch[name].astype(object).where(batch[name].notna(), None) for name in columns))
            for key, text in zip(keys, batch["text"]):
                rows.append(key)
                ids.append(document_ids(encoding, text))
                chars += len(text or "")
                if chars >= GROUP_CHARS:
                    yield from flush()
        if rows:
            yield from flush()

    # Hashing the text as well keeps rows that share an id, or have none, apart.
    shuffled = documents.select(*columns, "text").repartition(F.xxhash64(*columns, "text"))
    keys = ", ".join(f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in columns)
    return shuffled.mapInPandas(packed, f"{keys}, {_PIECES}")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
