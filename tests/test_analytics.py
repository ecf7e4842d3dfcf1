"""Dashboard queries against their DuckDB statements and hand-made baskets."""

from __future__ import annotations

import pytest

from basketlake import jobs
from basketlake.operators import analytics, basket
from basketlake.schemas import FACT_SCHEMA
from tests.oracle import assert_same

ORDERED = {"orders_by_dow", "orders_by_hour", "top_departments", "aisle_performance", "top_products",
           "product_reorder_rate", "market_basket_pairs", "basket_size_by_segment"}

CASES = {
    "avg_days_between_orders": analytics.AVG_DAYS_BETWEEN_ORDERS_SQL,
    "avg_basket_size": analytics.AVG_BASKET_SIZE_SQL,
    "loyalty_segments": analytics.LOYALTY_SEGMENTS_SQL,
    "orders_by_dow": analytics.ORDERS_BY_DOW_SQL,
    "orders_by_hour": analytics.ORDERS_BY_HOUR_SQL,
    "top_departments": analytics.TOP_DEPARTMENTS_SQL,
    "aisle_performance": analytics.AISLE_PERFORMANCE_SQL,
    "top_products": analytics.TOP_PRODUCTS_SQL,
    "product_reorder_rate": analytics.PRODUCT_REORDER_RATE_SQL,
    "market_basket_pairs": basket.MARKET_BASKET_PAIRS_SQL,
    "basket_size_by_segment": analytics.BASKET_SIZE_BY_SEGMENT_SQL,
    "fact_row_count": analytics.FACT_ROW_COUNT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, CASES[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["market_basket_pairs", "top_departments", "basket_size_by_segment"])
def test_matches_duckdb_on_odd_tables(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, CASES[name], ordered=True)


# Six orders and fourteen lines; products 2 and 4 share the name Milk.
PRODUCTS = {1: ("Banana", 10, "fruit", 1, "produce"), 2: ("Milk", 20, "milk", 2, "dairy"),
            3: ("Apple", 10, "fruit", 1, "produce"), 4: ("Milk", 20, "milk", 2, "dairy")}
ORDERS = [  # order_id, user_id, order_number, dow, hour, gap, [(product_id, reordered)]
    (101, 1, 1, 0, 9, None, [(1, 0), (2, 0)]),
    (201, 2, 2, 1, 14, 7.0, [(1, 1), (2, 0), (3, 0)]),
    (202, 2, 5, 1, 14, 30.0, [(1, 1), (2, 1)]),
    (301, 3, 6, 6, 23, 0.0, [(1, 1)]),
    (401, 4, 15, 0, 0, 10.0, [(1, 0), (3, 1)]),
    (501, 5, 16, 1, 9, 3.0, [(1, 1), (2, 1), (3, 0), (4, 0)]),
]


@pytest.fixture()
def baskets(spark):
    rows = []
    for oid, uid, num, dow, hour, gap, lines in ORDERS:
        for pos, (pid, re) in enumerate(lines, start=1):
            name, aid, aisle, did, dept = PRODUCTS[pid]
            rows.append((oid, uid, num, dow, hour, gap, "x", pid, name, aid, aisle, did, dept, pos, re,
                         1 if gap is None else 0))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_golden_baskets(baskets):
    assert rows(analytics.avg_days_between_orders(baskets))[0][0] == pytest.approx(113 / 12)
    assert rows(analytics.avg_basket_size(baskets))[0][0] == pytest.approx(14 / 6)
    assert sorted(rows(analytics.loyalty_segments(baskets))) == sorted(
        [("New (1 order)", 1), ("Returning (2-5 orders)", 1), ("Regular (6-15 orders)", 2), ("Loyal (16+ orders)", 1)])
    assert rows(analytics.orders_by_dow(baskets)) == [(0, 2), (1, 3), (6, 1)]
    assert rows(analytics.orders_by_hour(baskets)) == [(0, 1), (9, 2), (14, 2), (23, 1)]
    assert rows(analytics.top_departments(baskets)) == [("produce", 6, 9), ("dairy", 4, 5)]
    assert rows(analytics.aisle_performance(baskets)) == [("fruit", "produce", 9, 5, 55.56), ("milk", "dairy", 5, 2, 40.0)]
    assert rows(analytics.top_products(baskets)) == [("Banana", 6, 4), ("Milk", 5, 2), ("Apple", 3, 1)]
    assert rows(analytics.product_reorder_rate(baskets)) == [("Banana", 6, 4, 66.67), ("Milk", 5, 2, 40.0)]
    assert rows(basket.market_basket_pairs(baskets)) == [("Banana", "Milk", 5), ("Banana", "Apple", 3)]
    assert sorted(rows(basket.market_basket_pairs(baskets, min_count=1))) == sorted(
        [("Banana", "Milk", 5), ("Banana", "Apple", 3), ("Milk", "Apple", 2), ("Apple", "Milk", 1), ("Milk", "Milk", 1)])
    assert rows(analytics.basket_size_by_segment(baskets)) == [
        ("Loyal (16+ orders)", 4.0, 1), ("Returning (2-5 orders)", 2.5, 1), ("New (1 order)", 2.0, 1),
        ("Regular (6-15 orders)", 1.5, 2)]
    assert rows(analytics.fact_row_count(baskets)) == [(14,)]


def test_half_even_rounding(spark):
    # One reorder in 32 lines is 3.125 %, which rounds half to even to 3.12.
    rows_ = [(1, 1, 1, 0, 0, None, "x", 7, "Kale", 1, "greens", 1, "produce", i + 1, 1 if i == 0 else 0, 1)
             for i in range(32)]
    df = spark.createDataFrame(rows_, FACT_SCHEMA)
    assert rows(analytics.product_reorder_rate(df))[0][3] == 3.12


def test_empty_fact(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert rows(analytics.avg_days_between_orders(empty)) == [(None,)]
    assert rows(analytics.avg_basket_size(empty)) == [(None,)]
    assert rows(analytics.fact_row_count(empty)) == [(0,)]
    assert rows(basket.market_basket_pairs(empty)) == []


def test_salted_pairs_equal_plain_pairs(spark, sf001):
    fact = spark.read.parquet(f"{sf001}/order_fact.parquet")
    salted = basket.pair_counts(fact, products_per_task=2)
    plain = basket.pair_counts(fact, products_per_task=10**6)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_pairs_plan_has_no_cartesian_product(spark, sf001):
    plan = jobs.market_basket_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_doubling_input_scales_counts(spark, baskets):
    doubled = baskets.unionAll(baskets)
    assert rows(analytics.fact_row_count(doubled)) == [(28,)]
    pairs = dict(((a, b), c) for a, b, c in rows(basket.market_basket_pairs(doubled, min_count=1)))
    assert pairs[("Banana", "Milk")] == 20
    assert rows(analytics.avg_days_between_orders(doubled))[0][0] == pytest.approx(113 / 12)
    assert sorted(rows(analytics.loyalty_segments(doubled))) == sorted(rows(analytics.loyalty_segments(baskets)))
