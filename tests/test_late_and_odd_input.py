"""Late files, odd documents and safe replacement of outputs; all input is made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketlake.plans.layout import LakeLayout
from basketlake.schemas import FACT_SCHEMA, PAYLOAD_ROW_SCHEMA
from basketlake.sinks import reports, warehouse
from basketlake.sources import archive, lake
from basketlake.streaming import ingest
from basketlake.streaming.ingest import ingest_new_payloads

LINE = '{"orders": [{"order_id": %d, "products": [{"product_id": 7}]}]}'


def _documents(spark, bodies):
    at = dt.datetime(2026, 5, 1)
    rows = [(i, f"orders_raw_20260501_0000{i:02d}.json", at, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD_ROW_SCHEMA)


def test_late_files_are_ingested_once(spark, scratch_dir):
    landing, layout = f"{scratch_dir}/landing", LakeLayout(f"{scratch_dir}/lake")
    _documents(spark, [LINE % 1]).coalesce(1).write.parquet(landing)
    ingest_new_payloads(spark, landing, layout)
    seen = set(os.listdir(landing))
    _documents(spark, [LINE % 2]).coalesce(1).write.mode("append").parquet(landing)
    old = dt.datetime.now().timestamp() - 10 * 86400
    for name in set(os.listdir(landing)) - seen:
        os.utime(os.path.join(landing, name), (old, old))
    for _ in range(2):
        ingest_new_payloads(spark, landing, layout)
    assert sorted(r.order_id for r in lake.lake_scan(spark, layout.raw).collect()) == [1, 2]
    assert archive.read_archive(spark, layout.archive).count() == 2


@pytest.mark.parametrize("folders", [None, ["batch_id"]])
def test_streamed_archive_goes_on_as_it_was_begun(spark, scratch_dir, monkeypatch, folders):
    landing, layout = f"{scratch_dir}/landing", LakeLayout(f"{scratch_dir}/lake")
    _documents(spark, [LINE % i for i in range(20)]).coalesce(1).write.parquet(landing)
    with monkeypatch.context() as begun:
        if folders:
            begun.setattr(ingest, "_archive_folders", lambda *_: folders)
        ingest_new_payloads(spark, landing, layout)
    _documents(spark, [LINE % i for i in range(20, 25)]).coalesce(1).write.mode("append").parquet(landing)
    ingest_new_payloads(spark, landing, layout)
    assert any(name.startswith("batch_id=") for name in os.listdir(layout.archive)) == bool(folders)
    kept = {(r.batch_id, r.body) for r in archive.read_archive(spark, layout.archive).collect()}
    assert len(kept) == 25 and ("20260501_000003", LINE % 3) in kept
    assert sorted(r.order_id for r in lake.lake_scan(spark, layout.raw).collect()) == list(range(25))


def test_very_long_document_is_archived_unchanged(spark, scratch_dir):
    docs = _documents(spark, ["x"]).withColumn("body", F.repeat(F.lit("0123456789ä\n"), 2_000_000))
    archive.archive_payloads(docs, f"{scratch_dir}/archive")
    back = archive.read_archive(spark, f"{scratch_dir}/archive").select(F.length("body"), F.md5("body")).first()
    assert tuple(back) == tuple(docs.select(F.length("body"), F.md5("body")).first())


def test_report_keeps_every_kind_of_text(spark, scratch_dir):
    texts = ["", None, 'a "b", c', "line\nbreak", "back\\slash", "\\\"", " space ", "ü"]
    report = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    reports.write_report_csv(report, f"{scratch_dir}/report")
    back = reports.read_report_csv(spark, f"{scratch_dir}/report", ["n", "text"]).collect()
    assert {int(r.n): r.text for r in back} == dict(enumerate(texts))


def _facts(spark, orders):
    columns = [F.lit(1).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields if f.name != "order_id"]
    return spark.range(orders).select(F.col("id").cast("int").alias("order_id"), *columns)


def test_fact_files_do_not_overlap(spark, scratch_dir):
    table = warehouse.replace_fact_table(_facts(spark, 5000), f"{scratch_dir}/fact", table="fact_ranges", rows_per_file=1000)
    files = table.groupBy(F.input_file_name()).agg(F.min("order_id").alias("low"), F.max("order_id").alias("high"))
    files = files.orderBy("low").collect()
    assert len(files) == 5 and all(a.high < b.low for a, b in zip(files, files[1:]))


def test_failed_load_keeps_the_old_table(spark, scratch_dir):
    warehouse.replace_fact_table(_facts(spark, 10), f"{scratch_dir}/fact", table="fact_kept")
    broken = _facts(spark, 5).withColumn("order_id", F.raise_error(F.lit("broken on purpose")).cast("int"))
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.replace_fact_table(broken, f"{scratch_dir}/fact", table="fact_kept")
    assert spark.table("warehouse.fact_kept").count() == 10
