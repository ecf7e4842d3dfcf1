"""Aggregated reports as CSV files with a header row and no index column.

Reports are small (one row per group), so each is coalesced into a single
file.  White space is kept on both write and read, so a department such as
``' produce'`` survives the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Only a field without quotes is NULL; reading would otherwise take empty text for NULL too.
_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0001"}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write one CSV file (in folder ``path``), replacing any earlier one."""
    report.coalesce(1).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a report back with every value as text."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)
