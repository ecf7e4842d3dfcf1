"""Quality rules whose strictness depends on the host a document comes from.

Every document is held against simple rules.  Their failures are added up per
host, and each host's failure rates are drawn towards the rate of all hosts, the
more so the fewer documents it has.  Where a rule fails habitually, its failures
count against the document; a rare failure on a sound host is forgiven.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.llm.common import staged

MIN_WORDS = 50
#: Shrunk failure rate from which a host's failures of a rule count.
TOLERATED = 0.02
#: Documents of one host are joined with its verdict in so many parts.
PARTS = 16
_BLANKS, _SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated_words(words: list[bytes]) -> int:
    """Words inside any three consecutive words that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    word = pd.factorize(np.array(words, dtype=object))[0]
    pair = pd.factorize(word[:-1] * len(words) + word[1:])[0]
    triple = pd.factorize(pair[:-1] * len(words) + word[2:])[0]
    again = np.bincount(triple)[triple] > 1
    inside = np.zeros(len(words), dtype=bool)
    for k in range(3):
        inside[k : k + len(again)] |= again
    return int(inside.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, lines with a word, repeated ones among them, and repeated words."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return (
        len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, _SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), _repeated_words(words),
    )


def _counted(text: Column) -> Column:
    @F.pandas_udf(", ".join(f"{name} long" for name in _COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(text) for text in texts], columns=_COUNTS, dtype="int64")

    return counts(text)


def _failures() -> dict[str, Column]:
    """The rules that depend on the host, true where a document fails one."""
    words = F.col("n_words")
    return {
        "symbols": F.col("n_symbols") * 10 > words,
        "word_length": (F.col("word_chars") < words * 3) | (F.col("word_chars") > words * 10),
        "repeated_lines": F.col("n_dup_lines") * 10 > F.col("n_lines") * 3,
    }


def _prior(hosts: DataFrame, rule: str) -> tuple[float, float]:
    """Beta prior of a rule's failure rate over all hosts, as failures and documents to add to each host's own.

    Fitted by moments: the spread of the hosts' rates beyond what chance gives
    hosts of their size.  Hosts that do not differ get a prior as heavy as all documents.
    """
    n, k = F.col("documents").cast("double"), F.col(rule).cast("double")
    total, failed, squares, count, sizes = hosts.agg(F.sum(n), F.sum(k), F.sum(k * k / n), F.count("*"), F.sum(n * n)).first()
    if not total or failed in (0.0, total):
        return (failed or 0.0), (total or 1.0)
    mean = failed / total
    by_chance = mean * (1 - mean) * (count - 1)
    between = (squares - failed * mean - by_chance) / max(total - sizes / total - (count - 1), 1.0)
    weight = min(max(mean * (1 - mean) / between - 1, 1.0), total) if between > 0 else total
    return mean * weight, weight


def host_verdicts(counted: DataFrame) -> DataFrame:
    """``host, enforced``: the rules whose failures count on each host, from rows ``host`` and the counts of a text."""
    rules = _failures()
    sums = [F.count_if(failed).alias(rule) for rule, failed in rules.items()]
    hosts = staged(counted.where("n_words > 0").groupBy("host").agg(F.count("*").alias("documents"), *sums), "hosts")
    enforced = []
    for rule in rules:
        failed, weight = _prior(hosts, rule)
        rate = (F.col(rule) + F.lit(failed)) / (F.col("documents") + F.lit(weight))
        enforced.append(F.when(rate >= TOLERATED, F.lit(rule)))
    return staged(hosts.select("host", F.array_compact(F.array(*enforced)).alias("enforced")), "verdicts")


def judge_documents(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document: ``doc_id``, the counts, ``base_failed``, ``reasons`` and ``kept``.

    A document fails in any case (``base_failed``) with fewer than 50 words, or
    with more than half of them in repeated runs of three.  ``reasons`` lists the
    rules that it fails and that its host fails habitually; it is kept if there
    are none.  NULL texts count as empty, documents without a source as one host,
    and repeated rows each as a document.  An empty table gives no rows.
    """
    host, part = F.coalesce("source", F.lit("")), F.pmod(F.xxhash64("doc_id", "text"), F.lit(PARTS))
    counted = documents.select("doc_id", host.alias("host"), part.alias("part"), _counted(F.col("text")).alias("counts"))
    counted = staged(counted.select("doc_id", "host", "part", "counts.*"), "counts")
    verdicts = host_verdicts(counted).withColumn("part", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")))
    failed = F.array_compact(F.array(*[F.when(failed, F.lit(rule)) for rule, failed in _failures().items()]))
    reasons = F.array_intersect(failed, F.coalesce("enforced", F.array().cast("array<string>")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    judged = counted.join(verdicts, ["host", "part"], "left")
    judged = judged.select("doc_id", *_COUNTS, base_failed.alias("base_failed"), reasons.alias("reasons"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
