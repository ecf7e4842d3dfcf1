"""The raw zone: an append-only folder of order-line feeds.

Each feed is its own Parquet dataset under the zone root:

- ``history``: lines loaded before incremental ingestion began,
- ``appended``: lines added by batch appends (``append_raw_lines``),
- ``payloads`` and ``batches``: lines written by the resumable streams,
  through Spark's file sink, whose commit log makes them exactly-once.

Every feed has the fixed raw schema, whatever one batch holds, so the feeds
always read back as one table.  Nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.schemas import RAW_SCHEMA
from basketlake.sources.batches import FLATTEN_ORDERS_SQL
from basketlake.sources.payloads import PAYLOAD_LINES_WITH_STAMP_SQL

RAW_FEEDS = ("history", "appended", "payloads", "batches")
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def feed_path(raw_dir: str, feed: str) -> str:
    return f"{raw_dir.rstrip('/')}/{feed}"


def to_raw_schema(lines: DataFrame) -> DataFrame:
    """Project onto the raw columns with the raw types (missing columns NULL)."""
    present = set(lines.columns)
    cols = []
    for f in RAW_SCHEMA.fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return lines.select(*cols)


def read_dataset(spark: SparkSession, path: str, schema=RAW_SCHEMA) -> DataFrame | None:
    """One Parquet dataset with a fixed schema, or None if the path does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def lake_scan(spark: SparkSession, raw_dir: str, history: DataFrame | None = None) -> DataFrame:
    """Every line of every feed of the raw zone as one table, duplicates included.

    ``history`` adds raw lines kept elsewhere as one more feed, read where they lie.
    """
    parts = [read_dataset(spark, feed_path(raw_dir, feed)) for feed in RAW_FEEDS]
    parts.append(None if history is None else to_raw_schema(history))
    parts = [p.select(*RAW_COLUMNS) for p in parts if p is not None]
    if not parts:
        return spark.createDataFrame([], RAW_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """A single raw-lines dataset (for example a landed table) with the raw schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def append_raw_lines(lines: DataFrame, raw_dir: str, feed: str = "appended") -> None:
    """Append lines to one batch-written feed of the raw zone; never overwrites.

    Running twice adds the lines twice: the raw zone keeps what landed.
    """
    if feed in ("payloads", "batches"):
        raise ValueError(f"feed {feed!r} is written only by its stream")
    to_raw_schema(lines).write.mode("append").parquet(feed_path(raw_dir, feed))


# DuckDB statements over views named as the tables, used by the tests.
LAKE_SCAN_SQL = "SELECT * FROM order_lines"
APPEND_RAW_LINES_SQL = f"SELECT * FROM order_lines UNION ALL BY NAME SELECT * FROM ({FLATTEN_ORDERS_SQL})"
LAKE_SCAN_FEEDS_SQL = f"{APPEND_RAW_LINES_SQL} UNION ALL BY NAME SELECT * FROM ({PAYLOAD_LINES_WITH_STAMP_SQL})"
