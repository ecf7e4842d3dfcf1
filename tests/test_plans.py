"""Physical plans: no Python evaluation, pruned scans, pushed filters, no cartesian products."""

from __future__ import annotations

import pytest

from basketlake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_QUERIES = [
    "avg_days_between_orders", "avg_basket_size", "loyalty_segments", "orders_by_dow", "orders_by_hour",
    "top_departments", "aisle_performance", "top_products", "product_reorder_rate", "market_basket_pairs",
    "basket_size_by_segment", "fact_row_count", "cast_types", "required_valid", "range_valid",
    "conform_fact", "clean_basket_pairs", "parse_payload_lines", "ingest_counts", "flatten_orders",
    "profile_nulls", "profile_distinct", "profile_numeric_summary", "profile_quantiles", "histogram",
    "boxplot_stats", "profile_top_categories",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_basket_pairs_read_only_three_columns(spark, sf0001):
    plan = _plan(jobs.market_basket_pairs(spark, sf0001))
    assert "ReadSchema: struct<order_id:int,product_id:int,product_name:string>" in plan


def test_department_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.top_departments(spark, sf0001))
    assert "PushedFilters: [IsNotNull(department)]" in plan


def test_top_values_limit_before_shuffle(spark, sf0001):
    plan = jobs.profile_top_categories(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
