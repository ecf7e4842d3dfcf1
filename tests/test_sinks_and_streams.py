"""Round trips of every sink, reruns, empty input and resumable streams."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from basketlake.operators import quality
from basketlake.plans.layout import LakeLayout
from basketlake.plans.warehouse_refresh import refresh_warehouse
from basketlake.schemas import FACT_COLUMNS, FACT_SCHEMA, RAW_SCHEMA
from basketlake.sinks import reports, warehouse
from basketlake.sources import lake
from basketlake.streaming import ingest


def _raw(spark, tables):
    return spark.read.schema(RAW_SCHEMA).parquet(f"{tables}/order_lines.parquet")


def test_fact_table_replaced_not_appended(spark, sf0001, scratch_dir):
    fact = quality.conform_fact(quality.clean_rows(_raw(spark, sf0001)))
    where = f"{scratch_dir}/fact"
    first = warehouse.replace_fact_table(fact, where, table="fact_rerun").count()
    again = warehouse.replace_fact_table(fact, where, table="fact_rerun")
    assert again.count() == first == fact.count()
    assert again.columns == FACT_COLUMNS
    empty = warehouse.replace_fact_table(fact.limit(0), where, table="fact_rerun")
    assert empty.count() == 0 and empty.columns == FACT_COLUMNS
    spark.sql("DROP TABLE warehouse.fact_rerun")
    warehouse.replace_fact_table(fact, where, table="fact_rerun")
    load = spark.table("warehouse.fact_rerun").inputFiles()[0].rsplit("/", 1)[0]
    spark.sql("DROP TABLE warehouse.fact_rerun")
    assert warehouse.register_fact_table(spark, load, table="fact_rerun").count() == first


def _loads_with_rows(spark, where):
    """Rows of each load still stored at a location."""
    places = [f"{where}/{name}" for name in sorted(os.listdir(where)) if name.startswith("load-")]
    return [n for n in (spark.read.schema(FACT_SCHEMA).parquet(place).count() for place in places) if n]


@pytest.mark.parametrize("buckets", [None, 2])
def test_a_later_session_finds_the_current_load_and_can_undo_it(spark, sf0001, scratch_dir, buckets):
    fact, where = quality.conform_fact(quality.clean_rows(_raw(spark, sf0001))), f"{scratch_dir}/fact"
    for rows in (10, 20, 30, 40):
        warehouse.replace_fact_table(fact.limit(rows), where, table="fact_found", buckets=buckets)
    later = spark.newSession()
    assert warehouse.read_fact_table(later, where).count() == 40 and sorted(_loads_with_rows(spark, where)) == [30, 40]
    broken = fact.withColumn("order_id", F.raise_error(F.lit("broken on purpose")).cast("int"))
    with pytest.raises(Exception, match="broken on purpose"):
        warehouse.replace_fact_table(broken, where, table="fact_found", buckets=buckets, rows=1)
    assert warehouse.read_fact_table(later, where).count() == 40
    assert warehouse.undo_fact_load(later, where, table="fact_found").count() == 30
    with pytest.raises(ValueError, match="no earlier load"):
        warehouse.undo_fact_load(later, where, table="fact_found")
    assert warehouse.read_fact_table(later, where).count() == 30 == later.table("warehouse.fact_found").count()
    assert warehouse.replace_fact_table(fact.limit(0), where, table="fact_found", buckets=buckets).count() == 0
    assert warehouse.read_fact_table(later, where).count() == 0
    assert warehouse.undo_fact_load(later, where, table="fact_found").count() == 30


def test_a_location_without_loads(spark, scratch_dir):
    with pytest.raises(ValueError, match="no fact table"):
        warehouse.read_fact_table(spark, f"{scratch_dir}/none")


def test_fact_files_are_sorted_by_order_and_product(spark, sf001, scratch_dir):
    from pyspark.sql import Window

    fact = quality.conform_fact(quality.clean_rows(_raw(spark, sf001)))
    table = warehouse.replace_fact_table(fact, f"{scratch_dir}/fact", table="fact_sorted")
    rows = table.select("order_id", "product_id", F.input_file_name().alias("f"),
                        F.monotonically_increasing_id().alias("pos"))
    prev = Window.partitionBy("f").orderBy("pos")
    out_of_order = rows.select(
        "order_id", "product_id",
        F.lag("order_id").over(prev).alias("po"), F.lag("product_id").over(prev).alias("pp"),
    ).filter((F.col("po") > F.col("order_id")) | ((F.col("po") == F.col("order_id")) & (F.col("pp") > F.col("product_id"))))
    assert out_of_order.count() == 0


def test_lines_in_order_keep_their_own_product_descriptions(spark):
    def line(order, product, name="Kale", aisle_id=1, aisle="greens", department_id=1, department="produce"):
        return order, 1, 1, 0, 0, None, "x", product, name, aisle_id, aisle, department_id, department, 1, 0, 1

    usual = [line(order, order % 3) for order in range(60, 0, -1)] * 2
    odd = [line(7, 1, name="Kale, new"), line(8, 1, name=None), line(9, 2, None, None, None, None, None), line(4, None), line(None, 2)]
    lines = spark.createDataFrame(usual + odd, FACT_SCHEMA)
    for known in (1, 100):
        got = warehouse.in_order(lines, 3, known_products=known)
        assert got.schema.names == FACT_COLUMNS
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, usual + odd))
        keys = [[(r.order_id or 0, r.product_id or 0) for r in part] for part in got.rdd.glom().collect()]
        assert len(keys) == 3 and sum(keys, []) == sorted(sum(keys, []))
    # Only descriptions that are not the usual ones are shuffled into the ranges.
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    always, unusual = plan[plan.index("RepartitionByExpression"):].splitlines()[1].split("CASE WHEN")
    assert "add_to_cart_order" in always and "department" not in always and "department" in unusual


def test_fact_table_is_bucketed_for_order_joins(spark, sf0001, scratch_dir):
    fact = quality.conform_fact(quality.clean_rows(_raw(spark, sf0001)))
    table = warehouse.replace_fact_table(fact, f"{scratch_dir}/fact", table="fact_buckets", buckets=4)
    assert 0 < len(table.inputFiles()) <= 4
    per_order = table.groupBy("order_id").count()
    plan = per_order._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_report_csv_rerun_replaces(spark, scratch_dir):
    report = spark.createDataFrame([(" produce", 3, 4), ("Bäckerei ", 1, 1)], "department string, total_orders long, total_items long")
    path = f"{scratch_dir}/report"
    reports.write_report_csv(report, path)
    reports.write_report_csv(report, path)
    csv_files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(csv_files) == 1
    with open(os.path.join(path, csv_files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "department,total_orders,total_items"
    back = reports.read_report_csv(spark, path, report.columns).collect()
    assert sorted(tuple(r) for r in back) == [(" produce", "3", "4"), ("Bäckerei ", "1", "1")]


def test_raw_zone_appends_and_keeps_types(spark, sf0001, scratch_dir):
    raw_dir = f"{scratch_dir}/raw"
    lines = _raw(spark, sf0001)
    lake.append_raw_lines(lines, raw_dir, feed="history")
    lake.append_raw_lines(lines.limit(10), raw_dir)
    lake.append_raw_lines(lines.limit(10), raw_dir)
    lake.append_raw_lines(lines.limit(0), raw_dir)
    zone = lake.lake_scan(spark, raw_dir)
    assert zone.count() == lines.count() + 20
    assert zone.schema == RAW_SCHEMA


def test_refresh_counts_reconcile_and_empty_input(spark, odd, scratch_dir):
    result = refresh_warehouse(_raw(spark, odd), LakeLayout(f"{scratch_dir}/lake"), table="fact_refresh")
    assert result.raw_rows == result.clean_rows + result.rejected_rows
    assert result.loaded_rows == result.clean_rows == result.fact.count()
    assert result.rejected.count() == result.rejected_rows
    empty = refresh_warehouse(_raw(spark, odd).limit(0), LakeLayout(f"{scratch_dir}/lake"), table="fact_refresh")
    assert (empty.raw_rows, empty.loaded_rows, empty.fact.count()) == (0, 0, 0)


def test_incremental_clean_append_equals_batch_validation(spark, sf0001, scratch_dir):
    layout = LakeLayout(f"{scratch_dir}/lake")
    ingest.incremental_clean_append(spark, sf0001, layout, file_glob="order_lines.parquet")
    ingest.incremental_clean_append(spark, sf0001, layout, file_glob="order_lines.parquet")
    from basketlake.sinks.zones import CLEAN, REJECTED, read_zone
    clean, rejected = read_zone(spark, layout.incremental_lines, CLEAN), read_zone(spark, layout.incremental_lines, REJECTED)
    raw = _raw(spark, sf0001)
    assert clean.exceptAll(quality.clean_rows(raw)).count() == 0
    assert quality.clean_rows(raw).exceptAll(clean).count() == 0
    assert clean.count() + rejected.count() == raw.count()
