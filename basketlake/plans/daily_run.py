"""The whole daily run: ingest new documents, then rebuild from all raw history."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators.quality import CLEAN_ROWS_SQL, CONFORM_FACT_SQL, REJECTED_ROWS_SQL
from basketlake.plans.layout import LakeLayout
from basketlake.plans.warehouse_refresh import RefreshResult, refresh_warehouse
from basketlake.sources.lake import feed_path, lake_scan, read_dataset
from basketlake.sources.payloads import INGEST_COUNTS_SQL, PAYLOAD_LINES_WITH_STAMP_SQL
from basketlake.streaming.ingest import ingest_new_payloads

log = logging.getLogger(__name__)


@dataclass
class DailyResult(RefreshResult):
    """Stage counts of the refresh, and what this run's own ingest added to the lake."""

    documents: int = 0
    failed_documents: int = 0
    new_lines: int = 0


def _ingested(spark: SparkSession, layout: LakeLayout) -> list[int]:
    """Documents archived, documents reported as failed, and lines ingested so far (file footers only)."""
    places = (layout.archive, layout.report("payload_failures"), feed_path(layout.raw, "payloads"))
    written = [read_dataset(spark, place) for place in places]
    return [0 if rows is None else rows.count() for rows in written]


def daily_orders_run(spark: SparkSession, landing_dir: str, layout: LakeLayout, file_glob: str | None = None,
                     buckets: int | None = None, history: DataFrame | None = None,
                     document_files: bool = False) -> DailyResult:
    """Archive and ingest newly landed documents, then refresh the warehouse.

    The refresh reads the whole raw zone (every ingested feed, and ``history``
    where it lies), so the fact table reflects all raw lines, repeated ones
    included.  With the same ``layout``, the next run takes up only documents
    that landed since.
    """
    before = _ingested(spark, layout)
    ingest_new_payloads(spark, landing_dir, layout, file_glob=file_glob, document_files=document_files)
    documents, failed, lines = (now - then for now, then in zip(_ingested(spark, layout), before))
    refreshed = refresh_warehouse(lake_scan(spark, layout.raw, history), layout, buckets=buckets)
    result = DailyResult(**refreshed.__dict__, documents=documents, failed_documents=failed, new_lines=lines)
    log.info("daily run: documents=%d failed=%d new lines=%d raw=%d clean=%d rejected=%d loaded=%d", documents, failed,
             lines, result.raw_rows, result.clean_rows, result.rejected_rows, result.loaded_rows)
    return result


# DuckDB statements over views named as the tables, used by the tests.
_RAW_SQL = f"(SELECT * FROM order_lines UNION ALL BY NAME SELECT * FROM ({PAYLOAD_LINES_WITH_STAMP_SQL}))"
DAILY_ORDERS_RUN_SQL = CONFORM_FACT_SQL.replace("FROM order_lines", f"FROM {_RAW_SQL}")
_CLEAN_SQL, _REJECTED_SQL = (s.replace("FROM order_lines", f"FROM {_RAW_SQL}") for s in (CLEAN_ROWS_SQL, REJECTED_ROWS_SQL))
DAILY_RUN_COUNTS_SQL = f"""
SELECT i.documents, i.readable_documents, i.fetched_orders, i.flattened_lines,
       CAST((SELECT count(*) FROM {_RAW_SQL}) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM ({_CLEAN_SQL})) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM ({_REJECTED_SQL})) AS BIGINT) AS rejected_rows,
       CAST((SELECT count(*) FROM ({_CLEAN_SQL})) AS BIGINT) AS loaded_rows
FROM ({INGEST_COUNTS_SQL}) i
"""
