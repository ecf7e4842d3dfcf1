"""Landing folders of JSON order documents, read as document rows.

Documents land as files, one document per file (compact or indented), or
as JSON Lines files with one document per line.  Either way they become
rows of ``(payload_id, file_name, landed_at, body)``, the same shape as a
landing table, so every payload operator applies.  Files are read in
parallel; a whole-text file is one row, so a very large single document is
read by one task (prefer JSON Lines for those).

``payload_id`` is a 64-bit hash of the file path, stable across reruns (for
JSON Lines, of the path and the row's position in the read);
``landed_at`` is the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: File streams skip files much older than the newest one seen; late files must not be lost.
ANY_AGE = "36500d"


def _rows(df: DataFrame, json_lines: bool) -> DataFrame:
    meta = F.col("_metadata")
    path = meta["file_path"]
    if json_lines:
        # The row's position within its file keeps ids unique per line.
        ident = F.xxhash64(path, F.monotonically_increasing_id())
    else:
        ident = F.xxhash64(path)
    return df.select(
        ident.alias("payload_id"),
        meta["file_name"].alias("file_name"),
        meta["file_modification_time"].cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_document_files(spark: SparkSession, path: str, json_lines: bool = False,
                        file_glob: str = "*.json") -> DataFrame:
    """Documents in a landing folder, one row per file (or per line with ``json_lines``)."""
    reader = spark.read.option("pathGlobFilter", file_glob)
    if not json_lines:
        reader = reader.option("wholetext", "true")
    df = reader.text(path)
    if json_lines:
        df = df.filter(F.trim(F.col("value")) != "")
    return _rows(df, json_lines)


def stream_document_files(spark: SparkSession, path: str, file_glob: str = "*.json",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as a file stream, one row per newly landed file."""
    reader = spark.readStream.option("wholetext", "true").option("pathGlobFilter", file_glob)
    reader = reader.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return _rows(reader.text(path), json_lines=False)
