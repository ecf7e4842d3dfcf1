"""Personal data: fixed patterns first, then identifiers found by the words around them.

E-mail addresses, IP addresses, card and phone numbers that match the fixed
patterns are certain.  The words that precede them become patterns of context,
scored together with the values they introduce; a context that keeps
introducing certain values then also marks identifiers of unusual form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import staged
from basketlake.llm.spans import SPANS, count_kind, merge, span_text, text_key

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Groups of digits joined by spaces or punctuation.
_NUMBER = re.compile(r"(?<![\w@])[(+]?[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+(?![\w@])")
_MIXED = re.compile(r"[A-Za-z0-9]++(?:[./-][A-Za-z0-9]++)*+")
_LIKE_IDENTIFIER = re.compile(r"[0-9@]+")
_WORD = re.compile(r"[^\W\d_]+")
_EDGE = "\"'()[]{}<>.,;:!?*"

MENTIONS = "array<struct<start:int,end:int,kind:int,certain:boolean,context:string,value:string>>"
_SCAN = f"certain {SPANS}, mentions {MENTIONS}"


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int, int]]:
    # An address starts where the run of local-part characters before its "@" starts.
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, EMAIL, done
        at = text.find("@", done)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every match of the fixed patterns, leftmost and non-overlapping per kind."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.group().split(".")):
            spans.append((m.start(), IP, m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), CARD, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m.group())) <= 15:
                spans.append((m.start(), PHONE, m.end()))
    return sorted(spans)


def _context(text: str, start: int) -> str:
    """The two words before a position, or as many as there are."""
    return " ".join(_WORD.findall(text[max(0, start - 100) : start].lower())[-2:])


def _shape(value: str) -> int | None:
    """The kind an unusual identifier could be of, judged by its characters alone."""
    if "@" in value:
        return EMAIL if re.fullmatch(r"[\w.%+-]+@[\w.-]+", value) else None
    size, digits = sum(map(str.isalnum, value)), len(_digits(value))
    if size > digits and (digits < 4 or not _MIXED.fullmatch(value)):
        return None
    if size < 7 or re.search(r"[^A-Za-z0-9 ()+./-]", value):
        return None
    return CARD if size >= 12 else PHONE


def _blanked(text: str, spans: list[tuple[int, int]]) -> str:
    """The text with line breaks in place of the spans, so that nothing is found in or across them."""
    parts, done = [], 0
    for start, end in sorted(spans):
        if end > done:
            start = max(start, done)
            parts += [text[done:start], "\n" * (end - start)]
            done = end
    return "".join(parts) + text[done:]


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """Certain spans, whole numbers and identifier-like tokens, each with its context."""
    found = []
    for start, kind, end in spans:
        found.append((start, end, kind, True, _context(text, start), text[start:end].lower()))
    rest = _blanked(text, [(start, end) for start, _, end in spans])
    numbers = [(m.start(), m.end(), _shape(m.group())) for m in _NUMBER.finditer(rest)]
    numbers = [n for n in numbers if n[2] is not None]
    for start, end, kind in numbers:
        found.append((start, end, kind, False, _context(text, start), text[start:end]))
    rest = _blanked(rest, [n[:2] for n in numbers])
    done = 0
    for run in _LIKE_IDENTIFIER.finditer(rest):
        if run.start() < done:
            continue
        left = re.search(r"\S*\Z", rest[max(0, run.start() - 80) : run.start()]).group()
        right = re.match(r"\S*", rest[run.end() : run.end() + 80]).group()
        start, end = run.start() - len(left), run.end() + len(right)
        done = end
        token = rest[start:end]
        value = token.strip(_EDGE)
        start += len(token) - len(token.lstrip(_EDGE))
        end = start + len(value)
        kind = _shape(value)
        if kind is not None:
            found.append((start, end, kind, False, _context(text, start), value.lower()))
    return found


def _scan(texts: pd.Series) -> pd.DataFrame:
    names = ("start", "end", "kind", "certain", "context", "value")
    certain, around = [], []
    for text in texts:
        text = text or ""
        spans = certain_spans(text)
        certain.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
        around.append([dict(zip(names, m)) for m in mentions(text, spans)])
    return pd.DataFrame({"certain": certain, "mentions": around})


def trusted_contexts(found: DataFrame, rounds: int = 3, confidence: float = 0.7, min_values: int = 3) -> DataFrame:
    """Contexts that reliably introduce one kind of personal data: ``context, kind``.

    ``found`` has one row per mention.  Contexts and values form a graph: a
    context is as good as the mean of the values it introduces, an uncertain
    value as good as its contexts together.  Certain values keep a score of 1,
    and a context needs at least ``min_values`` different ones.
    """
    edges = found.groupBy("context", "kind", "value").agg(F.max("certain").alias("certain"))
    scored = edges.withColumn("score", F.col("certain").cast("double"))
    contexts = None
    for step in range(rounds):
        contexts = scored.groupBy("context", "kind").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count_if("certain").alias("certain_values")
        )
        if step < rounds - 1:
            doubt = F.sum(F.log(1.0 - F.col("trust")))
            values = edges.join(contexts, ["context", "kind"]).groupBy("value", "kind").agg(doubt.alias("doubt"))
            score = F.when(F.col("certain"), 1.0).otherwise(1.0 - F.exp("doubt"))
            scored = edges.join(values, ["value", "kind"]).withColumn("score", score)
    good = (F.col("trust") >= confidence) & (F.col("certain_values") >= min_values)
    return contexts.where(good).select("context", "kind")


def _scanned(documents: DataFrame) -> DataFrame:
    scan = documents.select("doc_id", text_key(F.col("text")).alias("key"), F.pandas_udf(_scan, _SCAN)("text").alias("scan"))
    return staged(scan.select("doc_id", "key", "scan.certain", "scan.mentions"), "personal_data")


def _discovered(scanned: DataFrame) -> DataFrame:
    """Spans found by context only: one row ``key, discovered`` per different text that has any."""
    texts = scanned.where(F.size("mentions") > 0).select("key", F.explode("mentions").alias("m"))
    texts = texts.select("key", "m.*")
    new = texts.where(~F.col("certain")).join(trusted_contexts(texts), ["context", "kind"])
    spans = F.collect_set(F.struct("start", "kind", "end")).cast(SPANS)
    return staged(new.groupBy("key").agg(spans.alias("discovered")), "discovered")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, certain, spans`` for every document: certain spans, and those with the discovered ones.

    NULL text counts as empty; such rows and texts without personal data have
    empty lists.  Repeated rows are kept, each with its own result.
    """
    scanned = _scanned(documents)
    joined = scanned.join(_discovered(scanned), "key", "left")
    return joined.select("doc_id", "certain", merge(F.col("certain"), F.col("discovered")).alias("spans"))


def summarise(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the certain spans, and all spans as text."""
    counts = [count_kind(F.col("certain"), kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    certain = span_text(F.col("certain"), KINDS)
    return found.select(
        "doc_id", *counts, F.sha2(certain, 256).alias("base_sha256"), span_text(F.col("spans"), KINDS).alias("spans")
    )


def _masked(texts: pd.Series, discovered: pd.Series) -> pd.Series:
    out = []
    for text, extra in zip(texts, discovered):
        if text is None:
            out.append(None)
            continue
        spans = certain_spans(text) + [(s["start"], s["kind"], s["end"]) for s in (extra if extra is not None else [])]
        parts, done = [], 0
        for start, kind, end in sorted(spans):
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
            done = max(done, end)
        out.append("".join(parts) + text[done:])
    return pd.Series(out, dtype=object)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, such as ``<EMAIL>``.

    All columns stay; ``n_chars``, if there, becomes the new length of the text.
    """
    discovered = _discovered(_scanned(documents)).select(F.col("key").alias("masked_text_key"), F.col("discovered").alias("masked_too"))
    keyed = documents.join(discovered, text_key(documents["text"]) == discovered["masked_text_key"], "left")
    masked = keyed.withColumn("text", F.pandas_udf(_masked, "string")(documents["text"], "masked_too"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.length("text").cast(kind))
    return masked.select(*documents.columns)
