"""basketlake: grocery order analytics as composable Spark DataFrame jobs.

The package turns landed order documents into a raw zone of order lines,
validates them into clean and rejected zones, publishes a fact
table, answers dashboard questions on it and profiles any DataFrame.

Layout:

- ``schemas``: raw, clean, fact and payload schemas.
- ``functions``: column expressions (safe casts, validation rules,
  loyalty segments, half-even rounding).
- ``sources``: readers for landed documents, nested batches and the raw zone.
- ``operators``: DataFrame -> DataFrame transforms (quality, analytics,
  market-basket pairs, profiling).
- ``sinks``: zone, warehouse table, JDBC and CSV writers.
- ``plans``: composite batch jobs (warehouse refresh, profiling run,
  dashboard refresh).
- ``streaming``: resumable incremental ingestion with Structured Streaming.
- ``jobs``: entry points of the form ``job(spark, tables_dir)`` that read a
  folder of Parquet tables and run one query over all of it.
"""

__version__ = "0.1.0"
