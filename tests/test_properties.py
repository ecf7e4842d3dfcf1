"""Round trips and partition independence over whole test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlake.operators import analytics, basket, profiling, quality
from basketlake.sources import batches


def test_batches_flatten_equals_extracted_product_counts(spark, odd):
    rows = spark.read.parquet(f"{odd}/order_batches.parquet")
    total = batches.extract_orders(rows).agg(F.sum(F.coalesce("n_products", F.lit(0)))).first()[0]
    assert batches.flatten_orders(rows).count() == total


QUERIES = [
    ("pairs", lambda fact, raw: basket.market_basket_pairs(fact)),
    ("segments", lambda fact, raw: analytics.basket_size_by_segment(fact)),
    ("departments", lambda fact, raw: analytics.top_departments(fact)),
    ("distinct", lambda fact, raw: profiling.profile_distinct(raw)),
    ("top_values", lambda fact, raw: profiling.profile_top_categories(raw)),
    ("histogram", lambda fact, raw: profiling.histogram(raw)),
    ("clean", lambda fact, raw: quality.clean_rows(raw)),
]


@pytest.mark.parametrize("label,query", QUERIES)
def test_results_do_not_depend_on_partitioning(spark, sf001, label, query):
    fact = spark.read.parquet(f"{sf001}/order_fact.parquet")
    raw = spark.read.parquet(f"{sf001}/order_lines.parquet")
    one = query(fact.coalesce(1), raw.coalesce(1))
    many = query(fact.repartition(7), raw.repartition(5))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_doubling_raw_doubles_clean_and_keeps_segments(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_lines.parquet")
    doubled = raw.unionAll(raw)
    assert quality.clean_rows(doubled).count() == 2 * quality.clean_rows(raw).count()
    fact = quality.conform_fact(quality.clean_rows(raw))
    twice = quality.conform_fact(quality.clean_rows(doubled))
    assert sorted(analytics.loyalty_segments(fact).collect()) == sorted(analytics.loyalty_segments(twice).collect())
    assert analytics.orders_by_hour(fact).collect() == analytics.orders_by_hour(twice).collect()
