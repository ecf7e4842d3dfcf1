"""Phrase counts and scores against plain counting of everything."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from basketlake.llm import phrases
from tests.llm.conftest import SCHEMA


def plain_phrases(rows):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= 30}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(4)) for q, b in frequent.items()):
                continue
            score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:2000], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


def made_up_rows():
    """Invented sentences in which some words tend to follow each other."""
    rng = random.Random(4)
    follows = {"big": "red", "red": "bus", "bus": "Stop", "é": "ü", "one": "one"}
    rows = []
    for i in range(400):
        words = []
        for _ in range(40):
            words.append(follows[words[-1]] if words and words[-1] in follows and rng.random() < 0.7 else rng.choice(["big", "é", "one", "x#", "THE", "b\x1cc", "red", "y"]))
            words.append(rng.choice(["", "", "", "", ".", "\n", ",\t", "  "])) if rng.random() < 0.2 else None
        rows.append((" ".join(words), rng.choice(["en", "en", "de", None])))
    return rows + [(None, "en"), ("", None), ("z" * 200_000, "en"), ("only here", "fr"), (rows[0])]


def test_phrases_match_plain_counting(spark, monkeypatch):
    rows = made_up_rows()
    documents = spark.createDataFrame([(i, t, lang, "s", 0, "own", "own") for i, (t, lang) in enumerate(rows)], SCHEMA)
    expected = plain_phrases(rows)
    assert len(expected) > 40 and sorted(map(tuple, phrases.best_phrases(documents).collect())) == expected
    monkeypatch.setattr(phrases, "BEST", 5)
    assert sorted(map(tuple, phrases.best_phrases(documents).collect())) == [r for r in expected if r[1] <= 5]


def test_a_phrase_in_a_shared_slot_changes_no_count(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(phrases, "SLOTS", 1 << 15)
    monkeypatch.setattr(phrases, "_frequent_slots", lambda counts, shift=0: np.ones(1 << 15, dtype=bool))
    documents = spark.createDataFrame([(i, t, lang, "s", 0, "own", "own") for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, phrases.best_phrases(documents).collect())) == plain_phrases(rows)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    text = "Ab c.  d\te;" * 50
    whole = [t for t in next(phrases._chunks([text])) if t != b"\xff"]
    monkeypatch.setattr(phrases, "CHUNK", 20)
    portions = list(phrases._chunks([text, None, ""]))
    assert len(portions) > 20 and [t for p in portions for t in p if t != b"\xff"] == whole == [b"ab", b"c", b"d", b"e"] * 50


def test_scoring_broadcasts_no_copied_counts(spark, capsys):
    counts = spark.createDataFrame([("en", "a", 1, 50), ("en", "b", 1, 40), ("en", "a b", 2, 30)], "lang string, phrase string, words int, found long")
    phrases.score_phrases(counts).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_text(spark):
    assert phrases.best_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_portions_do_not_depend_on_batches(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 20)
    monkeypatch.setattr(phrases, "MOST_HELD", 50)
    rows = [(lang, f"text {i:02d}") for i in range(30) for lang in ("de", "en", f"l{i}")]
    table = pa.table({"lang": [lang for lang, _ in rows], "text": [text for _, text in rows]})
    whole, small = (list(phrases._by_language(iter(table.to_batches(size)))) for size in (len(rows), 4))
    assert whole == small and sorted((lang, t) for lang, texts in whole for t in texts) == sorted(rows)
    assert len(whole) < len(rows) and all(sum(map(len, texts)) < 30 for _, texts in whole)
