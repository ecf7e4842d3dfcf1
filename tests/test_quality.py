"""Validation boundaries, one changed field at a time, and the partition law."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlake.operators import quality
from basketlake.schemas import RAW_SCHEMA

BASE = dict(order_id=7, user_id=3, order_number=5, order_dow=2, order_hour_of_day=10,
            days_since_prior_order=7.0, eval_set="prior", product_id=11, product_name="Kale",
            aisle_id=4, aisle="greens", department_id=1, department="produce",
            add_to_cart_order=1, reordered=0, batch_id="20260501_000000")

STAYS_CLEAN = [
    ("order_id", 0), ("order_id", -1), ("order_number", 1), ("order_number", 96), ("order_dow", 0),
    ("order_dow", 6), ("order_hour_of_day", 0), ("order_hour_of_day", 23), ("add_to_cart_order", 1),
    ("reordered", 1), ("days_since_prior_order", 0.0), ("days_since_prior_order", 30.0),
    ("days_since_prior_order", None), ("department", " Produce "), ("department", ""),
    ("department", "\tmissing"), ("aisle", "missing"), ("eval_set", None),
]
REJECTED = [
    ("order_id", 4294967297), ("order_number", 0), ("order_dow", -1), ("order_dow", 7),
    ("order_hour_of_day", -1), ("order_hour_of_day", 24), ("add_to_cart_order", 0), ("reordered", -1),
    ("reordered", 2), ("days_since_prior_order", -1.0), ("days_since_prior_order", 30.5),
    ("days_since_prior_order", float("nan")), ("days_since_prior_order", 31.0), ("department", "missing"),
    ("department", " Missing "), ("department", "MISSING"),
] + [(c, None) for c in ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day", "product_id",
                         "product_name", "aisle_id", "aisle", "department_id", "department",
                         "add_to_cart_order", "reordered"]]


def _line(spark, field, value):
    row = dict(BASE)
    row[field] = value
    return spark.createDataFrame([tuple(row[f.name] for f in RAW_SCHEMA.fields)], RAW_SCHEMA)


@pytest.mark.parametrize("field,value", STAYS_CLEAN)
def test_stays_clean(spark, field, value):
    df = _line(spark, field, value)
    assert quality.clean_rows(df).count() == 1
    assert quality.rejected_rows(df).count() == 0


@pytest.mark.parametrize("field,value", REJECTED)
def test_rejected(spark, field, value):
    df = _line(spark, field, value)
    assert quality.clean_rows(df).count() == 0
    assert quality.rejected_rows(df).count() == 1


def test_text_leaves_truncate_or_null(spark):
    text = spark.createDataFrame([("7",), ("1.9",), ("abc",), ("4294967297",)], "order_id string")
    typed = quality.cast_types(text.select(
        *[F.col("order_id") if f.name == "order_id" else F.lit(None).cast(f.dataType).alias(f.name)
          for f in RAW_SCHEMA.fields]))
    assert [r.order_id for r in typed.collect()] == [7, 1, None, None]


def test_flag_and_sentinel(spark):
    df = _line(spark, "days_since_prior_order", float("nan")).unionByName(_line(spark, "days_since_prior_order", None))
    flags = [r.is_days_since_prior_order_missing for r in quality.flag_missing_gap(quality.cast_types(df)).collect()]
    assert flags == [False, True]
    dep = quality.sentinel_to_null(quality.cast_types(_line(spark, "department", " Missing "))).first().department
    assert dep is None
    rejected = quality.rejected_rows(_line(spark, "department", " Missing ")).first()
    assert rejected.department is None
    assert quality.rejected_rows(_line(spark, "order_id", 4294967297)).first().order_id is None


def test_keep_missing_department_option(spark):
    df = _line(spark, "department", "missing")
    kept = quality.clean_rows(df, keep_missing_department=True).collect()
    assert len(kept) == 1 and kept[0].department is None
    assert quality.clean_rows(_line(spark, "user_id", None), keep_missing_department=True).count() == 0


def test_clean_and_rejected_partition_the_input(spark, odd):
    raw = spark.read.parquet(f"{odd}/order_lines.parquet")
    clean, rejected = quality.clean_rows(raw), quality.rejected_rows(raw)
    assert clean.count() + rejected.count() == raw.count()
    both = clean.unionByName(rejected)
    assert quality.prepare_lines(raw).exceptAll(both).count() == 0


def test_conform_fact_types_and_flag(spark):
    fact = quality.conform_fact(quality.clean_rows(_line(spark, "days_since_prior_order", None)))
    row = fact.first()
    assert row.is_days_since_prior_order_missing == 1 and row.days_since_prior_order is None
    assert dict(fact.dtypes)["is_days_since_prior_order_missing"] == "tinyint"
    assert dict(fact.dtypes)["days_since_prior_order"] == "float"
