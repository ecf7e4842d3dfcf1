"""Streams that land new order documents and nested batches in the raw zone."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from basketlake.operators.quality import validate
from basketlake.plans.layout import LakeLayout
from basketlake.schemas import BATCHES_SCHEMA, PAYLOAD_ROW_SCHEMA, RAW_SCHEMA
from basketlake.sinks.zones import ZONE, zoned
from basketlake.sources.archive import ARCHIVE_SCHEMA, archive_records
from basketlake.sources.batches import batches_without_orders, flatten_orders
from basketlake.sources.lake import feed_path, read_dataset, to_raw_schema
from basketlake.sources.landing import ANY_AGE, stream_document_files
from basketlake.sources.payloads import payload_failures, payload_lines_with_stamp

log = logging.getLogger(__name__)


@dataclass
class StreamRun:
    """Rows each stream of one run read, by stream name."""

    input_rows: dict[str, int] = field(default_factory=dict)


def landing_stream(spark: SparkSession, landing_dir: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a landing folder (or path pattern) of Parquet files.

    ``file_glob`` filters file names inside the folder.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, partition_by: list[str] | None = None,
           options: dict[str, str] | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def _finish(*queries: StreamingQuery) -> list[int]:
    """Wait for every query to stop, then raise the first failure.

    Returns the input rows each query reported in its recent progress (for
    logging; a long backlog may outgrow the progress history).
    """
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as err:
            failures.append(err)
    if failures:
        raise failures[0]
    return [sum(int(p.get("numInputRows", 0)) for p in q.recentProgress) for q in queries]


def _run(df: DataFrame, fmt: str, path: str, checkpoint: str, partition_by: list[str] | None = None,
         options: dict[str, str] | None = None) -> int:
    return _finish(_start(df, fmt, path, checkpoint, partition_by, options))[0]


def _archive_folders(spark: SparkSession, archive_dir: str) -> list[str] | None:
    """How the archive stream divides its files: not at all, unless the archive was begun with a folder per batch.

    Most batches are one document, and a folder for each takes far longer to write and list than the documents.
    """
    return None if read_dataset(spark, f"{archive_dir}/batch_id=*", ARCHIVE_SCHEMA) is None else ["batch_id"]


def ingest_new_payloads(spark: SparkSession, landing_dir: str, layout: LakeLayout, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, document_files: bool = False) -> StreamRun:
    """Archive new documents, then append their lines to the raw zone and report failures.

    The archive stream runs first, and the other two read the archive, so no
    document is parsed before it is kept verbatim.  Lines carry the
    document's landing stamp as ``batch_id``.  Nothing is deduplicated: a
    body landed under two file names contributes its lines twice.

    The landing folder holds Parquet files of document rows, or with
    ``document_files`` one JSON document per file.
    """
    run = StreamRun()

    def source() -> DataFrame:
        if document_files:
            return stream_document_files(spark, landing_dir, file_glob or "*.json", max_files_per_trigger)
        return landing_stream(spark, landing_dir, PAYLOAD_ROW_SCHEMA, file_glob, max_files_per_trigger)

    # A file of documents may be parsed by one task only, so those of one landed file are archived in several.
    records = archive_records(source()).repartition("payload_id", "file_name")
    run.input_rows["archive"] = _run(
        records, "parquet", layout.archive, layout.checkpoint("payload_archive"),
        partition_by=_archive_folders(spark, layout.archive),
    )

    def archived() -> DataFrame:
        return landing_stream(spark, layout.archive, ARCHIVE_SCHEMA, max_files_per_trigger=max_files_per_trigger)

    # Once archived, parsing into lines and reporting failures run side by side.
    lines = _start(
        to_raw_schema(payload_lines_with_stamp(archived())), "parquet", feed_path(layout.raw, "payloads"),
        layout.checkpoint("payload_lines"),
    )
    failures = _start(
        payload_failures(archived()), "parquet", layout.report("payload_failures"),
        layout.checkpoint("payload_failures"),
    )
    run.input_rows["lines"], run.input_rows["failures"] = _finish(lines, failures)
    log.info("payload ingest read %s", run.input_rows)
    return run


def ingest_new_batches(spark: SparkSession, landing_dir: str, layout: LakeLayout, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamRun:
    """Flatten newly delivered nested batches into the raw zone; report NULL-orders batches."""
    run = StreamRun()

    def source() -> DataFrame:
        return landing_stream(spark, landing_dir, BATCHES_SCHEMA, file_glob, max_files_per_trigger)

    lines = _start(
        to_raw_schema(flatten_orders(source())), "parquet", feed_path(layout.raw, "batches"),
        layout.checkpoint("batch_lines"),
    )
    failures = _start(
        batches_without_orders(source()), "parquet", layout.report("batches_without_orders"),
        layout.checkpoint("batch_failures"),
    )
    run.input_rows["lines"], run.input_rows["failures"] = _finish(lines, failures)
    log.info("batch ingest read %s", run.input_rows)
    return run


def incremental_clean_append(spark: SparkSession, landing_dir: str, layout: LakeLayout, file_glob: str | None = None,
                             max_files_per_trigger: int | None = None,
                             keep_missing_department: bool = False) -> StreamRun:
    """Validate raw lines as they land, appending each to the clean or the rejected zone.

    Validation is per line, so lines of one order that land in different
    batches are judged on their own; re-landed batches are processed again.
    Both zones are partitions of one file-sink dataset.
    """
    run = StreamRun()
    source = landing_stream(spark, landing_dir, RAW_SCHEMA, file_glob, max_files_per_trigger)
    run.input_rows["lines"] = _run(
        zoned(validate(source, keep_missing_department)), "parquet", layout.incremental_lines,
        layout.checkpoint("incremental_clean"), partition_by=[ZONE],
    )
    return run
