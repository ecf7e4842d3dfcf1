"""Audit archive of landed documents, kept verbatim and grouped by batch stamp.

Documents are stored as Parquet partitioned by ``batch_id``, the
``yyyyMMdd_HHmmss`` stamp of their file name; the body is one string field,
so the text (white space, indentation, non-ASCII, unknown fields, invalid
JSON) reads back character for character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlake.sources.payloads import batch_stamp

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("batch_id", T.StringType(), True),
    ]
)
ARCHIVE_COLUMNS = ["payload_id", "batch_id", "file_name", "body"]


def archive_records(payloads: DataFrame) -> DataFrame:
    """Archive rows: the document as landed plus its batch stamp."""
    return payloads.select(
        "payload_id", batch_stamp(F.col("file_name")).alias("batch_id"), "file_name", "body"
    )


def archive_payloads(payloads: DataFrame, archive_dir: str) -> None:
    """Append documents to the archive, one folder per batch stamp.

    Earlier archived batches are left untouched.
    """
    (
        archive_records(payloads)
        .write.mode("append")
        .partitionBy("batch_id")
        .parquet(archive_dir)
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_dir).select(*ARCHIVE_COLUMNS)


# DuckDB statement over a view named ``order_payloads``, used by the tests.
ARCHIVE_PAYLOADS_SQL = """
SELECT payload_id, regexp_extract(file_name, '(\\d{8}_\\d{6})', 1) AS batch_id, file_name, body
FROM order_payloads
"""
