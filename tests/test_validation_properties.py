"""Random dirty lines: the clean/rejected split is a partition and clean lines obey every rule."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlake.operators import quality
from basketlake.schemas import RAW_SCHEMA

ints = st.one_of(st.none(), st.integers(-2, 40), st.sampled_from([0, 4294967297, -4294967297]))
gaps = st.one_of(st.none(), st.floats(-2, 32, allow_nan=False), st.just(float("nan")), st.just(30.5))
texts = st.one_of(st.none(), st.sampled_from(["", "produce", " Missing ", "missing", "MISSING", "\tmissing", "Bäckerei"]))

line = st.tuples(ints, ints, ints, ints, ints, gaps, texts, ints, texts, ints, texts, ints, texts, ints, ints,
                 st.just("20260501_000000"))


def _holds(r) -> bool:
    required = [r.order_id, r.user_id, r.order_number, r.order_dow, r.order_hour_of_day, r.product_id,
                r.product_name, r.aisle_id, r.aisle, r.department_id, r.department, r.add_to_cart_order, r.reordered]
    if any(v is None for v in required):
        return False
    gap = r.days_since_prior_order
    gap_ok = gap is None or (not math.isnan(gap) and 0 <= gap <= 30)
    return (r.order_number >= 1 and 0 <= r.order_dow <= 6 and 0 <= r.order_hour_of_day <= 23
            and r.add_to_cart_order >= 1 and r.reordered in (0, 1) and gap_ok)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, min_size=1, max_size=30))
def test_split_is_a_partition_and_rules_hold(spark, rows):
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    clean = quality.clean_rows(raw).collect()
    rejected = quality.rejected_rows(raw).collect()
    assert len(clean) + len(rejected) == len(rows)
    assert all(_holds(r) for r in clean)
    assert not any(_holds(r) for r in rejected)
    for r in clean:
        assert r.department is None or r.department.strip(" ").lower() != "missing"
