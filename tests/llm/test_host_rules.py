"""Quality rules per host against plain counting, and the pull towards the rate of all hosts."""

from __future__ import annotations

import re

import pytest

from basketlake.llm import host_rules
from tests.llm.conftest import SCHEMA, prose


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0, "own", "own") for i, t, s in rows], SCHEMA)


def test_counts_match_plain_ones(spark, documents_of, odd_texts):
    texts = [t for _, t in odd_texts] + [
        "a b c a b c a b", "a a a a", "x\ny\nx\n \n \nx", "é ü # * $ % & | < >\r\nb\x0bc\x0cd\x1ce", "a b c d a b", prose(1, 80),
    ]
    rows = host_rules.judge_documents(documents_of(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert found == plain_counts(texts[r.doc_id] or "")
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_rare_failures_are_forgiven_and_habitual_ones_are_not(spark):
    marked = "|| " * 20
    rows = [(i, prose(i, 60) + marked * (i == 0), "sound") for i in range(400)]
    rows += [(1000 + i, prose(i, 60) + marked * (i % 2), "spoilt") for i in range(200)]
    rows += [(2000, prose(1, 60), None), (2001, None, None)]
    kept = {r.doc_id: r.kept for r in host_rules.judge_documents(documents(spark, rows)).collect()}
    assert all(kept[i] for i in range(400))
    assert all(kept[1000 + i] == (i % 2 == 0) for i in range(200))
    assert kept[2000] and not kept[2001]


def test_hosts_that_do_not_differ_are_drawn_to_the_common_rate(spark):
    hosts = spark.createDataFrame([(100, 5)] * 20, "documents long, symbols long")
    failed, weight = host_rules._prior(hosts, "symbols")
    assert failed / weight == pytest.approx(0.05) and weight == 2000
    hosts = spark.createDataFrame([(100, 0)] * 10 + [(100, 50)] * 10, "documents long, symbols long")
    failed, weight = host_rules._prior(hosts, "symbols")
    assert failed / weight == pytest.approx(0.25) and weight < 10


def test_empty_table(documents_of):
    assert host_rules.judge_documents(documents_of([])).collect() == []
