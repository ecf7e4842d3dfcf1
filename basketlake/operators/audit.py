"""Landing audits: rejected share per raw batch and late-landing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.stats import safe_ratio
from basketlake.operators.quality import VALID, validate
from basketlake.schemas import BATCH_ID
from basketlake.sources.payloads import batch_stamp

STAMP_FORMAT = "yyyyMMdd_HHmmss"


def batch_quality(raw: DataFrame, keep_missing_department: bool = False) -> DataFrame:
    """Per landed batch: lines, clean and rejected lines, and the rejected share.

    One aggregation over the validated lines (partial per task before the
    shuffle), so a batch holding most of the lines is never gathered in one
    task.  Sorted by rejected share, highest first, then batch.
    """
    validated = validate(raw, keep_missing_department, keep=[BATCH_ID])
    per_batch = validated.groupBy(BATCH_ID).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(VALID)).alias("clean_lines"),
        F.count_if(~F.col(VALID)).alias("rejected_lines"),
    )
    out = per_batch.withColumn("rejected_rate", safe_ratio(F.col("rejected_lines"), F.col("lines")))
    return out.orderBy(F.col("rejected_rate").desc(), F.col(BATCH_ID).asc_nulls_last())


def late_documents(payloads: DataFrame, min_delay_hours: float = 24.0) -> DataFrame:
    """Documents that landed at least ``min_delay_hours`` after the stamp in their file name.

    One row per such document with its stamp time, landing time and delay in
    hours, latest first.  Documents whose name carries no stamp are skipped.
    """
    stamp = F.try_to_timestamp(batch_stamp(F.col("file_name")), F.lit(STAMP_FORMAT)).cast("timestamp_ntz")
    docs = payloads.select("payload_id", "file_name", stamp.alias("stamped_at"), "landed_at")
    # Wall-clock difference of two zone-less stamps, unaffected by the session time zone.
    delay = F.timestamp_diff("MICROSECOND", F.col("stamped_at"), F.col("landed_at")) / F.lit(3.6e9)
    late = docs.withColumn("delay_hours", delay).filter(F.col("delay_hours") >= min_delay_hours)
    return late.orderBy(F.col("delay_hours").desc(), F.col("payload_id").asc())


# DuckDB statements stating the same reports, used by the tests.

def _batch_quality_sql() -> str:
    from basketlake.operators.quality import VALID_LINE_SQL, prepared_sql

    return f"""
SELECT batch_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE {VALID_LINE_SQL}) AS BIGINT) AS clean_lines,
       CAST(count(*) FILTER (WHERE NOT {VALID_LINE_SQL}) AS BIGINT) AS rejected_lines,
       count(*) FILTER (WHERE NOT {VALID_LINE_SQL}) / count(*) AS rejected_rate
FROM ({prepared_sql(["batch_id"])}) GROUP BY batch_id ORDER BY rejected_rate DESC, batch_id ASC NULLS LAST
"""


BATCH_QUALITY_SQL = _batch_quality_sql()

LATE_DOCUMENTS_SQL = """
SELECT payload_id, file_name, stamped_at, landed_at, delay_hours FROM (
  SELECT payload_id, file_name,
         try_strptime(regexp_extract(file_name, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S') AS stamped_at, landed_at,
         (epoch_us(landed_at) - epoch_us(try_strptime(regexp_extract(file_name, '(\\d{8}_\\d{6})', 1), '%Y%m%d_%H%M%S')))
           / 3.6e9 AS delay_hours
  FROM order_payloads)
WHERE delay_hours >= 24 ORDER BY delay_hours DESC, payload_id
"""
