"""Secrets in text: fixed patterns, and credentials whose parts lie close together.

A short password, a random-looking string, an account name or an address of a
server alone proves nothing.  They are reported only where the parts that
complete a credential stand close by or in the same block of lines.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import staged
from basketlake.llm.spans import SPANS, count_kind, merge, span_text, text_key

KINDS = ["assign", "access", "hex", "identifier", "credential", "endpoint"]
ASSIGN, ACCESS, HEX, IDENTIFIER, CREDENTIAL, ENDPOINT = range(6)
#: Parts of one credential start at most this many characters apart, or stand in one block of lines.
SCOPE = 400

_ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_IDENTIFIER = re.compile(
    r"(?:access_?key_?id|client_?id|account_?id|user_?name|login)[\"']? *[:=] *[\"']?([A-Za-z0-9@._-]{4,})",
    re.IGNORECASE | re.ASCII,
)
#: Values after other names of keys; a name that ends in "id" is no secret's.
_NAMED = re.compile(
    r"(pass|pwd|secret|credential|key|token|auth)[A-Za-z0-9_-]{0,40}(?<!id)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=!@#$%^&*~-]{6,})",
    re.IGNORECASE | re.ASCII,
)
_BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}")
_ENDPOINT = re.compile(
    r"(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"
    r"|(?:host|endpoint|server)[\"']? *[:=] *[\"']?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?",
    re.IGNORECASE | re.ASCII,
)


def _looks_random(value: str) -> bool:
    """Whether a long string mixes cases and digits and repeats few characters."""
    kinds = (str.islower, str.isupper, str.isdigit)
    return all(any(map(kind, value)) for kind in kinds) and len(set(value)) >= 0.6 * min(len(value), 40)


def _unnamed_credentials(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Possible secrets under other names or none, outside the spans already known."""
    found = []
    for pattern in (_NAMED, _BARE):
        known = sorted(known + found)
        starts, ends = [s for s, _, _ in known], list(accumulate((e for _, _, e in known), max))
        for m in pattern.finditer(text):
            before = bisect_left(starts, m.end())
            if before and ends[before - 1] > m.start():
                continue
            if pattern is _BARE:
                likely = _looks_random(m.group())
            else:
                # Words often follow "key:" in prose, so such values need a digit.
                likely = m.group(1).lower() not in ("key", "token", "auth") or any(map(str.isdigit, m.group(2)))
            if likely:
                found.append((m.start(), CREDENTIAL, m.end()))
    return found


def completed_in_blocks(text: str, certain: list[tuple], parts: list[tuple]) -> list[tuple[int, int, int]]:
    """The parts that others in their block complete: lines in a row without an empty one.

    Lines longer than a scope are running text and stand in no block.
    """
    if not parts or "\n" not in text:
        return []
    starts, blocks, at, block = [], [], 0, 0
    for line in text.split("\n"):
        running = len(line) > SCOPE
        block += running or not line.strip()
        starts.append(at)
        blocks.append(None if running else block)
        at += len(line) + 1
    roles = defaultdict(set)
    for start, kind, _ in certain + parts:
        roles[blocks[bisect_right(starts, start) - 1]].add(kind in (ASSIGN, HEX, CREDENTIAL))
    roles[None] = set()
    return [p for p in parts if len(roles[blocks[bisect_right(starts, p[0]) - 1]]) == 2]


def scan_text(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Certain spans and possible parts of a credential, both as sorted ``(start, kind, end)``."""
    certain, parts = [], []
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if len(m.group(2)) >= 12:
                certain.append((m.start(), ASSIGN, m.end()))
            elif len(m.group(2)) >= 6:
                parts.append((m.start(), CREDENTIAL, m.end()))
        parts += [(m.start(), IDENTIFIER, m.end()) for m in _IDENTIFIER.finditer(text)]
        parts += [(m.start(), ENDPOINT, m.end()) for m in _ENDPOINT.finditer(text)]
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= 18:
            certain.append((m.start(), ACCESS, m.end()))
        elif m.end() - m.start() >= 12:
            parts.append((m.start(), IDENTIFIER, m.end()))
    certain += [(m.start(), HEX, m.end()) for m in _HEX.finditer(text)]
    parts += _unnamed_credentials(text, certain + parts)
    return sorted(certain), sorted(parts)


def _scan(texts: pd.Series) -> pd.DataFrame:
    found = []
    for text in texts:
        certain, parts = scan_text(text or "")
        found.append((certain, parts, completed_in_blocks(text or "", certain, parts)))
    return pd.DataFrame(
        {
            name: [[{"start": s, "kind": k, "end": e} for s, k, e in pair[i]] for pair in found]
            for i, name in enumerate(("certain", "parts", "completed"))
        }
    )


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak parts that others complete, from rows ``key, start, role, kind, end``.

    ``role`` is IDENTIFIER, CREDENTIAL or ENDPOINT; ``kind`` below IDENTIFIER
    marks parts that are certain secrets already.  An identifier needs a
    credential within ``scope`` characters, a credential an identifier or an
    endpoint, an endpoint a credential.  Positions are cut into tiles of one
    scope, so each part meets only its own and the two neighbouring tiles, and
    semi-joins keep one row per part however many others stand nearby.
    """
    tile = F.floor(F.col("start") / F.lit(scope))
    near = parts.select(
        F.col("key").alias("near_key"), F.col("start").alias("near_start"), F.col("role").alias("near_role"),
        F.explode(F.array(tile - 1, tile, tile + 1)).alias("near_tile"),
    )
    weak = parts.where(F.col("kind") >= IDENTIFIER).withColumn("tile", tile)
    completes = (
        (F.col("role") == CREDENTIAL) & (F.col("near_role") != CREDENTIAL)
    ) | ((F.col("role") != CREDENTIAL) & (F.col("near_role") == CREDENTIAL))
    same_place = (F.col("key") == F.col("near_key")) & (F.col("tile") == F.col("near_tile"))
    close = F.abs(F.col("start") - F.col("near_start")) <= scope
    return weak.join(near, same_place & close & completes, "left_semi").drop("tile")


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, certain, spans`` for every document: certain spans, and those with the linked parts.

    NULL text counts as empty; texts without secrets have empty lists.
    Repeated rows are kept, each with its own result.
    """
    scan_column = F.pandas_udf(_scan, f"certain {SPANS}, parts {SPANS}, completed {SPANS}")("text")
    scan = documents.select("doc_id", text_key(F.col("text")).alias("key"), scan_column.alias("scan"))
    scanned = staged(scan.select("doc_id", "key", "scan.*"), "secrets")
    # Copies of a text hold the same parts, so each different text is linked once.
    texts = scanned.where(F.size("parts") > 0).groupBy("key").agg(F.first(F.concat("certain", "parts")).alias("parts"))
    role = F.when(F.col("kind") == ACCESS, IDENTIFIER).when(F.col("kind") < IDENTIFIER, CREDENTIAL)
    parts = texts.select("key", F.explode("parts").alias("p")).select("key", "p.*")
    parts = parts.withColumn("role", F.coalesce(role, F.col("kind")))
    linked = linked_parts(parts).groupBy("key").agg(
        F.collect_list(F.struct("start", "kind", "end")).cast(SPANS).alias("linked")
    )
    joined = scanned.join(staged(linked, "linked"), "key", "left")
    spans = merge(merge(F.col("certain"), F.col("completed")), F.col("linked"))
    return joined.select("doc_id", "certain", spans.alias("spans"))


def summarise(found: DataFrame) -> DataFrame:
    """Counts per certain kind, a digest of the certain spans, and all spans as text."""
    counts = [count_kind(F.col("certain"), kind).alias(f"n_{KINDS[kind]}") for kind in (ASSIGN, ACCESS, HEX)]
    certain = span_text(F.col("certain"), KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(certain, 256).alias("base_sha256"), span_text(F.col("spans"), KINDS).alias("spans")
    )
