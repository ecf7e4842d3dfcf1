"""Customer groups against a plain computation of how close they are."""

from __future__ import annotations

import numpy as np
import pytest

from basketlake.operators.customers import customer_profiles
from basketlake.operators.groups import MEASURES, customer_groups


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_groups_are_close_and_numbered_by_orders(spark, request, tables):
    fact = spark.read.parquet(f"{request.getfixturevalue(tables)}/order_fact.parquet")
    found = customer_groups(fact).toPandas()
    profiles = customer_profiles(fact).toPandas()
    shared = ["user_id", *MEASURES[1:]]
    a, b = (t[shared].sort_values("user_id").to_numpy(float) for t in (found, profiles))
    assert np.allclose(a, b, equal_nan=True)
    highest = fact.select("user_id", "order_number").toPandas().groupby("user_id", dropna=False)["order_number"].max()
    assert sorted(highest) == sorted(found["highest_order_number"])

    assert ((found["customer_group"] == 0) == found["avg_days_between_orders"].isna()).all()
    regular = found[found["customer_group"] > 0]
    x = regular[MEASURES].to_numpy(float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    group = regular["customer_group"].to_numpy()
    assert set(group) == {1, 2, 3, 4}
    means = np.array([x[group == g].mean(axis=0) for g in range(1, 5)])
    distances = ((x[:, None] - means) ** 2).sum(axis=2)
    spread = distances[np.arange(len(x)), group - 1].sum()
    assert spread <= 0.6 * (x**2).sum()
    assert distances.min(axis=1).sum() >= 0.99 * spread
    assert regular.groupby("customer_group")["highest_order_number"].mean().is_monotonic_increasing


def test_few_customers(spark):
    schema = "user_id int, order_id int, order_number int, days_since_prior_order double, reordered int"
    fact = spark.createDataFrame([(1, 1, 1, None, 0), (2, 2, 5, 3.0, 1), (3, 3, 9, 3.0, 1), (3, 3, 9, 3.0, 1)], schema)
    assert {r.user_id: r.customer_group for r in customer_groups(fact).collect()} == {1: 0, 2: 1, 3: 2}
    assert [r.customer_group for r in customer_groups(fact.where("user_id = 1")).collect()] == [0]
    assert customer_groups(fact.limit(0)).collect() == []
