"""Entry points that run one query over a folder of Parquet tables.

Each function has the form ``job(spark, tables_dir) -> DataFrame``: it
reads the tables it needs from ``tables_dir`` (``<name>.parquet`` each),
runs the library operators over the whole of them and returns the result.
Jobs that write create their zones in a fresh run folder under the session's
lake root (see ``basketlake.session``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from basketlake.operators import analytics, audit, basket, customers, groups, offers, profiling, quality, relanded, trends
from basketlake.plans import daily_run, dashboard, profile_run, repair_run, warehouse_refresh
from basketlake.plans.layout import LakeLayout
from basketlake.schemas import BATCHES_SCHEMA, FACT_SCHEMA, PAYLOAD_ROW_SCHEMA, RAW_SCHEMA
from basketlake.session import new_run_dir, read_table, table_glob, table_path
from basketlake.sinks import reports, warehouse, zones
from basketlake.sources import archive, batches, lake, payloads
from basketlake.streaming import ingest

log = logging.getLogger(__name__)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_fact", FACT_SCHEMA)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines", RAW_SCHEMA)


# Dashboard questions over the fact table.


def avg_days_between_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.avg_days_between_orders(_fact(spark, tables_dir))


def avg_basket_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.avg_basket_size(_fact(spark, tables_dir))


def loyalty_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.loyalty_segments(_fact(spark, tables_dir))


def orders_by_dow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.orders_by_dow(_fact(spark, tables_dir))


def orders_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.orders_by_hour(_fact(spark, tables_dir))


def top_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_departments(_fact(spark, tables_dir))


def aisle_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.aisle_performance(_fact(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_products(_fact(spark, tables_dir))


def product_reorder_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.product_reorder_rate(_fact(spark, tables_dir))


def market_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket.market_basket_pairs(_fact(spark, tables_dir))


def basket_size_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.basket_size_by_segment(_fact(spark, tables_dir))


def fact_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fact_row_count(_fact(spark, tables_dir))


def customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment, basket size, order rhythm and habits of every customer."""
    return customers.customer_profiles(_fact(spark, tables_dir))


def customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in four groups by how they shop, for rewards and offers."""
    return groups.customer_groups(_fact(spark, tables_dir))


def bundle_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together in at least one basket in a hundred, with support, confidence and lift."""
    return customers.bundle_rules(_fact(spark, tables_dir))


# Typing and validation of the raw zone.


def cast_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cast_types(_raw(spark, tables_dir))


def flag_missing_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flag_missing_gap(quality.cast_types(_raw(spark, tables_dir)))


def sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sentinel_to_null(quality.cast_types(_raw(spark, tables_dir)))


def required_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.with_required_valid(quality.prepare_lines(_raw(spark, tables_dir)))


def range_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.with_range_valid(quality.prepare_lines(_raw(spark, tables_dir)))


def clean_rows_keep_missing_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_rows(_raw(spark, tables_dir), keep_missing_department=True)


def conform_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conform_fact(quality.clean_rows(_raw(spark, tables_dir)))


def clean_basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = quality.conform_fact(quality.clean_rows(_raw(spark, tables_dir)))
    return basket.market_basket_pairs(fact)


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejection_reasons(_raw(spark, tables_dir))


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a clean zone with the clean lines and return it as read back."""
    zone = f"{new_run_dir(spark, 'clean_rows')}/clean"
    zones.replace_zone(quality.clean_rows(_raw(spark, tables_dir)), zone)
    return zones.read_zone_dir(spark, zone)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a rejected zone with the rejected lines and return it as read back."""
    zone = f"{new_run_dir(spark, 'rejected_rows')}/rejected"
    zones.replace_zone(quality.rejected_rows(_raw(spark, tables_dir)), zone)
    return zones.read_zone_dir(spark, zone)


# Warehouse refresh and loading.


def _layout(spark: SparkSession, job: str) -> LakeLayout:
    return LakeLayout(new_run_dir(spark, job))


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild zones and the fact table from all raw lines; return the fact table."""
    result = warehouse_refresh.refresh_warehouse(_raw(spark, tables_dir), _layout(spark, "refresh_warehouse"))
    log.info("stage counts raw=%d clean=%d rejected=%d loaded=%d", result.raw_rows, result.clean_rows,
             result.rejected_rows, result.loaded_rows)
    return result.fact


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = warehouse_refresh.refresh_warehouse(_raw(spark, tables_dir), _layout(spark, "stage_counts"))
    return result.counts(spark)


def replace_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = quality.conform_fact(quality.clean_rows(_raw(spark, tables_dir)))
    return warehouse.replace_fact_table(fact, _layout(spark, "replace_fact_table").fact)


def repair_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse, then also load the rejected lines that can be mended; return these."""
    layout = _layout(spark, "repair_rejected_lines")
    warehouse_refresh.refresh_warehouse(_raw(spark, tables_dir), layout)
    return repair_run.load_repaired_lines(spark, layout, read_table(spark, tables_dir, "product_catalog"))


def unusual_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each landed batch strays from all earlier ones, per column."""
    return trends.unusual_batches(_raw(spark, tables_dir))


def days_until_reorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On which day after an order customers of each segment come back."""
    return trends.days_until_reorder(_fact(spark, tables_dir))


def personal_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new products for each customer, learned without their last order."""
    return offers.personal_offers(_fact(spark, tables_dir), hold_out=True)


def write_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the department report as one CSV file and read it back as text."""
    report = analytics.top_departments(_fact(spark, tables_dir))
    path = f"{new_run_dir(spark, 'write_report_csv')}/top_departments"
    reports.write_report_csv(report, path)
    return reports.read_report_csv(spark, path, report.columns)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_refresh(_raw(spark, tables_dir), _layout(spark, "dashboard_refresh"))


# Landed documents and nested batches.


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_payloads", PAYLOAD_ROW_SCHEMA)


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_batches", BATCHES_SCHEMA)


def payload_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document; write the unreadable ones and those without orders to a report."""
    docs = _payloads(spark, tables_dir)
    report = f"{new_run_dir(spark, 'payload_scan')}/payload_failures"
    payloads.payload_failures(docs).write.mode("overwrite").parquet(report)
    log.info("documents that failed to parse or lack orders: %s", report)
    return payloads.payload_scan(docs)


def parse_payload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.parse_payload_lines(_payloads(spark, tables_dir))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.ingest_counts(_payloads(spark, tables_dir))


def archive_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every landed document by batch stamp and return the archive as read back."""
    where = f"{new_run_dir(spark, 'archive_payloads')}/archive"
    archive.archive_payloads(_payloads(spark, tables_dir), where)
    return archive.read_archive(spark, where)


def extract_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of every batch; batches whose orders is NULL are written to a report."""
    rows = _batches(spark, tables_dir)
    report = f"{new_run_dir(spark, 'extract_orders')}/batches_without_orders"
    batches.batches_without_orders(rows).write.mode("overwrite").parquet(report)
    log.info("batches whose orders is NULL: %s", report)
    return batches.extract_orders(rows)


def flatten_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.flatten_orders(_batches(spark, tables_dir))


def relanded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents whose identical body also landed under another payload."""
    return relanded.relanded_documents(_payloads(spark, tables_dir))


def relanded_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw batches whose distinct lines landed again under another stamp."""
    return relanded.relanded_batches(_raw(spark, tables_dir))


def batch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, clean and rejected lines and the rejected share per landed raw batch."""
    return audit.batch_quality(_raw(spark, tables_dir))


def late_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that landed a day or more after the stamp in their file name."""
    return audit.late_documents(_payloads(spark, tables_dir))


def lake_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw lines as one table with the fixed raw schema."""
    return lake.read_raw_table(spark, table_path(tables_dir, "order_lines"))


def ingest_new_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed documents into a fresh raw zone; return the ingested lines."""
    layout = _layout(spark, "ingest_new_payloads")
    ingest.ingest_new_payloads(spark, table_glob(tables_dir, "order_payloads"), layout)
    return lake.lake_scan(spark, layout.raw)


def ingest_new_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivered nested batches into a fresh raw zone; return the lines."""
    layout = _layout(spark, "ingest_new_batches")
    ingest.ingest_new_batches(spark, table_glob(tables_dir, "order_batches"), layout)
    return lake.lake_scan(spark, layout.raw)


def incremental_clean_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate landed raw lines as a stream; return the clean zone."""
    layout = _layout(spark, "incremental_clean_append")
    ingest.incremental_clean_append(spark, table_glob(tables_dir, "order_lines"), layout)
    return zones.read_zone(spark, layout.incremental_lines, zones.CLEAN)


def append_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the lines of every nested batch to a fresh raw zone; return them with the landed history."""
    layout = _layout(spark, "append_raw_lines")
    lake.append_raw_lines(batches.flatten_orders(_batches(spark, tables_dir)), layout.raw)
    return lake.lake_scan(spark, layout.raw, history=_raw(spark, tables_dir))


def lake_scan_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed history, appended batches and streamed documents as one table."""
    layout = _layout(spark, "lake_scan_feeds")
    lake.append_raw_lines(batches.flatten_orders(_batches(spark, tables_dir)), layout.raw)
    ingest.ingest_new_payloads(spark, table_glob(tables_dir, "order_payloads"), layout)
    return lake.lake_scan(spark, layout.raw, history=_raw(spark, tables_dir))


def current_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current version of every clean order line as a table of its own and return it."""
    path = f"{new_run_dir(spark, 'current_order_lines')}/lines"
    lines = customers.current_order_lines(_raw(spark, tables_dir))
    lines.write.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


def daily_orders_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily run on a fresh lake over the landed history; return the fact table."""
    landing, layout = table_glob(tables_dir, "order_payloads"), _layout(spark, "daily_orders_run")
    return daily_run.daily_orders_run(spark, landing, layout, history=_raw(spark, tables_dir)).fact


def daily_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that reconcile one daily run, each taken from what its stage wrote."""
    landing, layout = table_glob(tables_dir, "order_payloads"), _layout(spark, "daily_run_counts")
    run = daily_run.daily_orders_run(spark, landing, layout, history=_raw(spark, tables_dir))
    # Only this count is selected, so that Spark needn't parse the lines again.
    orders = payloads.ingest_counts(archive.read_archive(spark, layout.archive)).select("fetched_orders").first().fetched_orders
    counts = {
        "documents": run.documents, "readable_documents": run.documents - run.failed_documents,
        "fetched_orders": orders, "flattened_lines": run.new_lines, "raw_rows": run.raw_rows,
        "clean_rows": run.clean_rows, "rejected_rows": run.rejected_rows, "loaded_rows": run.loaded_rows,
    }
    return spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} bigint" for name in counts))


# Profiling of the raw lines.


def _as_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines with the schema of their files, so that reports show a changed column."""
    return read_table(spark, tables_dir, "order_lines")


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_schema(_as_stored(spark, tables_dir))


def select_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.select_by_type(_as_stored(spark, tables_dir), "numeric")


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_nulls(_as_stored(spark, tables_dir))


def profile_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_distinct(_as_stored(spark, tables_dir))


def profile_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_numeric_summary(_as_stored(spark, tables_dir))


def profile_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_quantiles(_as_stored(spark, tables_dir))


def profile_quantiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_quantiles_exact(_as_stored(spark, tables_dir))


def profile_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_top_categories(_as_stored(spark, tables_dir))


def null_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_rate_series(_as_stored(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histogram(_as_stored(spark, tables_dir))


def histogram_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histogram_sampled(_as_stored(spark, tables_dir))


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.boxplot_stats(_as_stored(spark, tables_dir))


def low_cardinality_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.low_cardinality_top_values(_as_stored(spark, tables_dir))


def lines_by_dow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.lines_by_dow(_as_stored(spark, tables_dir))


def lines_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.lines_by_hour(_as_stored(spark, tables_dir))


def profile_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every profiling report of the raw lines as CSV; return an index of them."""
    out = f"{new_run_dir(spark, 'profile_dataset')}/reports"
    return profile_run.profile_dataset(_as_stored(spark, tables_dir), out)
