"""Offers against the customers' own last orders, and repairs of single broken values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlake.operators import offers, quality, repair
from basketlake.plans.layout import LakeLayout
from basketlake.plans.repair_run import load_repaired_lines
from basketlake.plans.warehouse_refresh import refresh_warehouse
from basketlake.schemas import FACT_SCHEMA, RAW_SCHEMA
from basketlake.sinks.warehouse import read_fact_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_offers_are_new_and_hit_as_often_as_the_best_sellers(spark, request, tables):
    fact = spark.read.parquet(f"{request.getfixturevalue(tables)}/order_fact.parquet")
    found = offers.personal_offers(fact, hold_out=True).toPandas()
    lines = fact.select("user_id", "order_id", "order_number", "product_id").toPandas()
    last = lines.sort_values(["order_number", "order_id"]).groupby("user_id")["order_id"].last()
    held = lines["order_id"] == lines["user_id"].map(last)
    wanted = set(zip(lines[held]["user_id"], lines[held]["product_id"]))
    own = lines[~held].groupby("user_id")["product_id"].agg(set).to_dict()
    sold = lines[~held].drop_duplicates(["order_id", "product_id"])["product_id"].value_counts()
    ranked = sorted(sold.index, key=lambda p: (-sold[p], p))
    assert found.groupby("user_id")["rank"].agg(list).map(sorted).map(lambda r: r == list(range(1, 11))).all()
    assert set(found["user_id"]) == set(own) and not found.duplicated(["user_id", "product_id"]).any()
    assert set(found["product_id"]) <= set(ranked) and not any(p in own[u] for u, p in zip(found["user_id"], found["product_id"]))
    best = sum((u, p) in wanted for u in own for p in [p for p in ranked[: 10 + len(own[u])] if p not in own[u]][:10])
    hits = sum((u, p) in wanted for u, p in zip(found["user_id"], found["product_id"]))
    assert hits >= 0.9 * best


def test_every_customer_gets_what_little_is_left(spark):
    rows = [(1, 1, 1, p, p % 2) for p in (1, 2, 3)] + [(2, 2, 1, 3, 1), (2, 2, 1, 3, 1), (3, 3, 1, 4, 0)]
    fact = spark.createDataFrame(rows, "user_id int, order_id int, order_number int, product_id int, department_id int")
    found = {(r.user_id, r.product_id) for r in offers.personal_offers(fact).collect()}
    assert found == {(1, 4), (2, 1), (2, 2), (2, 4), (3, 1), (3, 2), (3, 3)}
    assert offers.personal_offers(fact, hold_out=True).collect() == offers.personal_offers(fact.limit(0)).collect() == []


GOOD = dict(order_id=1, user_id=7, order_number=2, order_dow=3, order_hour_of_day=4, days_since_prior_order=5.0, eval_set="prior",
            product_id=1, product_name="Milk", aisle_id=1, aisle="dairy", department_id=1, department="fresh",
            add_to_cart_order=1, reordered=0, batch_id="b")


@pytest.mark.parametrize("broken, others, mended", [
    (dict(product_name=None, department=None), [{}], dict(product_name="Milk", department="fresh")),
    (dict(product_id=2, department=None), [{}], None),  # the catalog does not know its department either
    (dict(user_id=None, order_dow=9), [{}, {}], dict(user_id=7, order_dow=3)),
    (dict(order_dow=9), [{}, dict(order_dow=4)], None),
    (dict(days_since_prior_order=31.0), [dict(days_since_prior_order=None)], dict(days_since_prior_order=None)),
    (dict(days_since_prior_order=31.0), [dict(days_since_prior_order=None), {}], None),
    (dict(order_hour_of_day=24), [], None),
    (dict(reordered=2), [{}], None),
])
def test_single_repairs(spark, broken, others, mended):
    rows = [GOOD | broken, *[GOOD | other for other in others]]
    raw = spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)
    catalog = spark.createDataFrame(
        [(1, "Milk", 1, "dairy", 1, "fresh"), (2, "Thing", 1, "dairy", 9, " Missing ")],
        "product_id long, product_name string, aisle_id long, aisle string, department_id long, department string",
    )
    found = repair.repair_rejected_lines(quality.rejected_rows(raw), quality.clean_rows(raw), catalog).collect()
    expected = [] if mended is None else [GOOD | mended]
    assert [r.asDict() for r in found] == [
        {f.name: e.get(f.name, int(e["days_since_prior_order"] is None)) for f in FACT_SCHEMA.fields} for e in expected
    ]


def test_mended_lines_are_loaded_once(spark, sf0001, scratch_dir):
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{sf0001}/order_lines.parquet")
    catalog = spark.read.parquet(f"{sf0001}/product_catalog.parquet")
    layout = LakeLayout(scratch_dir)
    run = refresh_warehouse(raw, layout)
    rejected, clean = run.rejected_rows, run.clean_rows
    for _ in range(2):
        mended = load_repaired_lines(spark, layout, catalog).count()
        assert 0 < mended < rejected and read_fact_table(spark, layout.fact).count() == clean + mended
    assert spark.read.parquet(layout.lines).where(F.col("zone") == "rejected").count() == rejected
