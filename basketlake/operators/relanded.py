"""Audit of data that landed more than once.

The pipeline keeps every landing (nothing is deduplicated), so repeated
documents and repeated batches inflate line counts.  These reports find
them without deduplicating anything:

- a document is *re-landed* when another payload has an identical body;
- a raw batch is *re-landed* when another batch holds exactly the same set
  of distinct lines (``batch_id`` aside).  Lines repeated inside one batch
  are a separate defect and do not count against the match, so a re-landed
  copy whose in-batch repeats differ is still found.

Both work from per-item digests computed by aggregation, then join each item
back to its group's summary on the digest.  No group is ever collected into
one row, so a body or batch repeated very many times stays spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.schemas import BATCH_ID, LINE_FIELDS


def relanded_documents(payloads: DataFrame) -> DataFrame:
    """Documents whose identical body also landed under another payload.

    One row per such document: ``payload_id``, ``file_name``, ``copies`` (how
    many payloads carry this body) and ``first_payload_id`` (the lowest id
    among them).
    """
    docs = payloads.select("payload_id", "file_name", F.sha2(F.col("body"), 256).alias("digest"))
    groups = docs.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("payload_id").alias("first_payload_id")
    ).filter(F.col("copies") > 1)
    return docs.join(groups, "digest").select("payload_id", "file_name", "copies", "first_payload_id")


def _line_digest() -> list:
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in LINE_FIELDS]
    return [F.xxhash64(*cells), F.hash(*cells).cast("bigint")]


def batch_fingerprints(lines: DataFrame) -> DataFrame:
    """Per batch: its distinct-line count and two order-independent sums of line hashes."""
    h64, h32 = _line_digest()
    with_hash = lines.select(BATCH_ID, h64.alias("h64"), h32.alias("h32")).distinct()
    return with_hash.groupBy(BATCH_ID).agg(
        F.count(F.lit(1)).alias("lines"),
        # Equal multisets of lines give equal sums; decimal sums never overflow.
        F.sum(F.col("h64").cast("decimal(38,0)")).alias("sum64"),
        F.sum("h32").alias("sum32"),
    )


def relanded_batches(lines: DataFrame) -> DataFrame:
    """Batches whose distinct lines repeat those of another batch exactly.

    One row per such batch: ``batch_id``, ``lines`` (distinct lines),
    ``copies`` (batches with the same lines) and ``first_batch_id`` (the
    earliest stamp among them).
    """
    prints = batch_fingerprints(lines.filter(F.col(BATCH_ID).isNotNull()))
    key = ["lines", "sum64", "sum32"]
    groups = prints.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.min(BATCH_ID).alias("first_batch_id")
    ).filter(F.col("copies") > 1)
    return prints.join(groups, key).select(BATCH_ID, "lines", "copies", "first_batch_id")


# DuckDB statements stating the same reports exactly (bodies and sorted line
# lists compared in full, not by digest), used by the tests.
RELANDED_DOCUMENTS_SQL = """
WITH g AS (SELECT body, count(*) AS copies, min(payload_id) AS first_payload_id
           FROM order_payloads GROUP BY body HAVING count(*) > 1)
SELECT p.payload_id, p.file_name, CAST(g.copies AS BIGINT) AS copies, g.first_payload_id
FROM order_payloads p JOIN g ON p.body = g.body
"""

RELANDED_BATCHES_SQL = """
WITH rows AS (
  SELECT DISTINCT batch_id, concat_ws('|', {cells}) AS line FROM order_lines WHERE batch_id IS NOT NULL),
b AS (SELECT batch_id, count(*) AS lines, string_agg(line, chr(10) ORDER BY line) AS content
      FROM rows GROUP BY batch_id),
g AS (SELECT content, count(*) AS copies, min(batch_id) AS first_batch_id FROM b GROUP BY content HAVING count(*) > 1)
SELECT b.batch_id, CAST(b.lines AS BIGINT) AS lines, CAST(g.copies AS BIGINT) AS copies, g.first_batch_id
FROM b JOIN g ON b.content = g.content
""".format(cells=", ".join(f"coalesce(CAST({c} AS VARCHAR), '<null>')" for c in LINE_FIELDS))
