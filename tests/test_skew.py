"""Skewed inputs: one hot order, one hot user, and random baskets against brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlake.operators import analytics, basket
from basketlake.schemas import FACT_SCHEMA

NAMES = ["Milk", "Bread", "Eggs", "Kale", "Tea"]


def _fact(spark, lines):
    """lines: (order_id, user_id, order_number, product_id); names repeat every five ids."""
    rows = [(o, u, n, 1, 9, None, "x", p, NAMES[p % 5], 1, "aisle", 1, "dept", i + 1, 0, 1)
            for i, (o, u, n, p) in enumerate(lines)]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def brute_pairs(lines):
    by_order = {}
    for o, _, _, p in lines:
        by_order.setdefault(o, []).append(p)
    counts = Counter()
    for products in by_order.values():
        for a, b in combinations(products, 2):
            if a != b:
                lo, hi = min(a, b), max(a, b)
                counts[(NAMES[lo % 5], NAMES[hi % 5])] += 1
    return counts


def test_hot_order_is_split_and_exact(spark):
    # Made-up data: order 1 holds most lines (with repeats); other orders are small.
    hot = [(1, 1, 1, p) for p in range(300)] + [(1, 1, 1, p) for p in range(0, 300, 7)]
    small = [(o, 2, 3, p) for o in range(2, 40) for p in (o % 11, (o * 3) % 13 + 20)]
    lines = hot + small
    fact = _fact(spark, lines)
    got = {(a, b): c for a, b, c in basket.pair_counts(fact, products_per_task=64).collect()}
    assert got == dict(brute_pairs(lines))
    per = basket.product_counts_per_order(fact)
    assert per.filter("order_id = 1").count() == 300
    sized = basket.with_fanout(per, products_per_task=64)
    assert {(r.order_id == 1, r.fanout) for r in sized.collect()} == {(True, 5), (False, 1)}
    assert "Window" not in sized._jdf.queryExecution().toString()


def test_products_of_a_hot_order_are_sized_in_several_tasks(spark):
    fact = _fact(spark, [(1, 1, 1, p) for p in range(300)])
    settings_before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sized = basket.with_fanout(basket.product_counts_per_order(fact), products_per_task=64)
        tasks = Counter(r.task for r in sized.select(F.spark_partition_id().alias("task")).collect())
    finally:
        for key, value in settings_before.items():
            spark.conf.set(key, value)
    assert len(tasks) > 3 and max(tasks.values()) < 150


def test_ordinary_orders_are_shuffled_once(spark, sf001):
    settings_before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = basket.pair_counts(spark.read.parquet(f"{sf001}/order_fact.parquet"))
        plan = pairs._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        for key, value in settings_before.items():
            spark.conf.set(key, value)
    by_order = [node.split("- ")[-1].split()[0] for node in plan if "REPARTITION_BY_COL" in node]
    assert sorted(by_order) == ["Exchange", "ReusedExchange"]


def test_hot_user_segments(spark):
    # Made-up data: user 7 places 400 orders, others one or two.
    lines = [(o, 7, o, o % 9) for o in range(1, 401)] + [(1000 + u, 100 + u, 1, 3) for u in range(20)]
    lines += [(2000, 30, 2, 1), (2000, 30, 2, 2), (2001, 30, 5, 1)]
    fact = _fact(spark, lines)
    got = {r.segment: (r.avg_basket_size, r.total_users) for r in analytics.basket_size_by_segment(fact).collect()}
    assert got["Loyal (16+ orders)"] == (1.0, 1)
    assert got["New (1 order)"] == (1.0, 20)
    assert got["Returning (2-5 orders)"] == (1.5, 1)


baskets = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 14)), min_size=0, max_size=40
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets)
def test_pairs_match_brute_force(spark, drawn):
    lines = [(o, o, 1, p) for o, p in drawn]
    if not lines:
        return
    fact = _fact(spark, lines)
    got = {(a, b): c for a, b, c in basket.pair_counts(fact, products_per_task=3).collect()}
    assert got == dict(brute_pairs(lines))


def test_document_landed_many_times(spark):
    from basketlake.operators import relanded
    from basketlake.schemas import PAYLOAD_ROW_SCHEMA

    # Made-up documents: one body landed 50 times, another once.
    rows = [(i, f"orders_raw_20260501_{i:06d}.json", None, '{"orders": []}') for i in range(1, 51)]
    rows.append((99, "orders_raw_20260502_000000.json", None, '{"orders": [ ]}'))
    out = relanded.relanded_documents(spark.createDataFrame(rows, PAYLOAD_ROW_SCHEMA)).collect()
    assert len(out) == 50 and {r.copies for r in out} == {50} and {r.first_payload_id for r in out} == {1}
