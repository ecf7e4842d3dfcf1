"""Profiling reports: sketch error bounds, edge columns and job counts."""

from __future__ import annotations

import math

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlake.operators import profiling

QS = dict(zip(profiling.QUANTILE_NAMES, profiling.QUANTILE_PROBS))


def _sorted_values(df, c):
    vals = [r[0] for r in df.select(F.col(c).cast("double")).collect() if r[0] is not None]
    # NaN sorts above every number.
    return sorted(vals, key=lambda v: (math.isnan(v), v))


def _rank_ok(values, v, q, tol):
    n = len(values)
    same = [i + 1 for i, x in enumerate(values) if (math.isnan(x) and math.isnan(v)) or x == v]
    return any(abs(r - q * n) <= tol * n for r in same)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_sketch_quantiles_within_rank_error(spark, request, where):
    raw = spark.read.parquet(f"{request.getfixturevalue(where)}/order_lines.parquet")
    rows = {r.column: r for r in profiling.profile_quantiles(raw).collect()}
    for c in profiling.KEY_NUMERIC_COLUMNS:
        values = _sorted_values(raw, c)
        for name, q in QS.items():
            assert _rank_ok(values, rows[c][name], q, 0.01), (c, name, rows[c][name])
    summary = {r.column: r for r in profiling.profile_numeric_summary(raw).collect()}
    for c in profiling.KEY_NUMERIC_COLUMNS:
        values = _sorted_values(raw, c)
        assert summary[c]["count"] == len(values)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(values, summary[c][name], q, 0.01)


def test_exact_quantiles_are_data_values(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "order_number long")
    row = profiling.profile_quantiles_exact(df).first()
    assert (row["min"], row["p50"], row["max"]) == (1.0, 2.0, 10.0)


def test_edge_columns(spark):
    df = spark.createDataFrame(
        [(5, None, 1, "a"), (5, None, 1, "a"), (5, None, 2, None)],
        "order_number long, days_since_prior_order double, add_to_cart_order long, eval_set string",
    )
    hist = profiling.histogram(df).collect()
    by_col = {}
    for r in hist:
        by_col.setdefault(r.column, []).append(r)
    assert "days_since_prior_order" not in by_col
    constant = by_col["order_number"]
    assert len(constant) == 50 and sum(r["count"] for r in constant) == 3
    assert constant[0].lower == 4.5 and constant[-1].upper == pytest.approx(5.5)
    assert constant[25]["count"] == 3
    box = {r.column: r for r in profiling.boxplot_stats(df).collect()}
    assert set(box) == {"order_number", "add_to_cart_order"}
    assert box["order_number"].outlier_count == 0 and box["order_number"].whisker_low == 5.0
    nulls = {r.column: r for r in profiling.profile_nulls(df).collect()}
    assert nulls["days_since_prior_order"].null_rate == 1.0
    distinct = {r.column: r.distinct_count for r in profiling.profile_distinct(df).collect()}
    assert distinct == {"order_number": 1, "days_since_prior_order": 1, "add_to_cart_order": 2, "eval_set": 2}
    empty = df.limit(0)
    assert all(r.null_rate == 0.0 for r in profiling.profile_nulls(empty).collect())
    assert profiling.histogram(empty).count() == 0
    q = profiling.profile_quantiles(empty).collect()
    assert all(r["p50"] is None for r in q)
    top = profiling.profile_top_categories(df).collect()
    assert sorted((r.value, r["count"]) for r in top if r.value) == [("a", 2)]
    assert [r["count"] for r in top if r.value is None] == [1]


def test_histogram_counts_sum_to_values(spark, odd):
    raw = spark.read.parquet(f"{odd}/order_lines.parquet")
    hist = profiling.histogram(raw)
    sums = {r.column: r.total for r in hist.groupBy("column").agg(F.sum("count").alias("total")).collect()}
    for c in profiling.HISTOGRAM_COLUMNS:
        n = raw.filter(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))).count()
        assert sums[c] == n


def test_sampled_histogram_caps_values(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_lines.parquet")
    hist = profiling.histogram_sampled(raw, sample_limit=1000)
    sums = {r.column: r.total for r in hist.groupBy("column").agg(F.sum("count").alias("total")).collect()}
    assert all(v == 1000 for v in sums.values())


_GROUPS = iter(range(10**6))


def _jobs_for(spark, fn):
    tracker = spark.sparkContext.statusTracker()
    group = f"profile-jobs-{next(_GROUPS)}"
    spark.sparkContext.setJobGroup(group, "count jobs")
    try:
        fn()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(tracker.getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_columns(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/order_lines.parquet")
    half = raw.select(*raw.columns[:4], "eval_set", "aisle", "department")
    for report in (profiling.profile_nulls, profiling.profile_distinct, profiling.profile_top_categories,
                   profiling.profile_quantiles, profiling.histogram):
        assert _jobs_for(spark, lambda: report(raw).collect()) == _jobs_for(spark, lambda: report(half).collect())


def test_select_by_type(spark):
    df = spark.createDataFrame([(1, 2.0, "x", True)], "a long, b double, c string, d boolean")
    assert profiling.select_by_type(df, "numeric").columns == ["a", "b"]
    assert profiling.select_by_type(df, "string").columns == ["c"]
    rows = profiling.profile_schema(df).collect()
    assert [(r.column, r.spark_type) for r in rows] == [("a", "LongType()"), ("b", "DoubleType()"),
                                                        ("c", "StringType()"), ("d", "BooleanType()")]


_values = st.lists(st.one_of(st.integers(-5, 30).map(float), st.floats(-1e6, 1e6, allow_nan=False),
                             st.just(float("nan"))), min_size=1, max_size=60)
