"""The daily run on a lasting lake, and product bundles; all input is made up for these tests."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketlake import daily
from basketlake.operators.customers import bundle_rules
from basketlake.plans.layout import LakeLayout
from basketlake.schemas import PAYLOAD_ROW_SCHEMA, RAW_SCHEMA
from basketlake.sources.lake import lake_scan

LINE = '{"orders": [{"order_id": %d, "products": [{"product_id": 7}, {"product_id": 8}]}]}'


def _land(spark, landing, first, bodies):
    at = dt.datetime(2026, 5, 1)
    rows = [(first + i, f"orders_raw_20260501_0000{first + i:02d}.json", at, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, PAYLOAD_ROW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_second_run_adds_only_what_landed_since(spark, scratch_dir, capsys):
    landing, lake, history = (f"{scratch_dir}/{name}" for name in ("landing", "lake", "history"))
    spark.range(5).select(*[F.lit(1).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]).write.parquet(history)
    _land(spark, landing, 0, [LINE % 1, "not json"])
    for expected in ("documents=2 failed=1 new_lines=2 raw=7", "documents=0 failed=0 new_lines=0 raw=7"):
        assert daily.main([landing, lake, "--history", history]) == 0
        assert expected in capsys.readouterr().out
    _land(spark, landing, 2, [LINE % 2])
    daily.main([landing, lake, "--history", history])
    assert "documents=1 failed=0 new_lines=2 raw=9 clean=5 rejected=4 loaded=5" in capsys.readouterr().out
    assert lake_scan(spark, LakeLayout(lake).raw).count() == 4  # the history was not copied


@pytest.mark.parametrize("share", [0.1, 0.3])
def test_bundles_match_a_count_of_every_set(spark, share):
    baskets = [{n for k, n in enumerate("abcdé") if (i * 7 + k * k) % (k + 2) < 2 or i % 5 == k} for i in range(50)]
    baskets += [{f"only {i}"} for i in range(20)]
    rows = [(i, name) for i, basket in enumerate(baskets) for name in sorted(basket) * 2]
    fact = spark.createDataFrame(rows, "order_id int, product_name string")
    baskets = [b for b in baskets if b]

    def holding(names):
        return sum(set(names) <= b for b in baskets)

    expected = {}
    for size in range(2, 6):
        for bundle in combinations("abcdé", size):
            if holding(bundle) >= share * len(baskets):
                for name in bundle:
                    others = tuple(n for n in bundle if n != name)
                    sure = holding(bundle) / holding(others)
                    lift = sure / (holding([name]) / len(baskets))
                    expected[others, name] = (holding(bundle), holding(bundle) / len(baskets), sure, lift)
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in bundle_rules(fact, share).collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    assert all(found[key] == pytest.approx(expected[key]) for key in found)


def test_no_orders_give_no_bundles(spark):
    assert bundle_rules(spark.createDataFrame([], "order_id int, product_name string")).count() == 0


def test_rules_rest_on_the_bundles_found_once(spark):
    fact = spark.range(60).selectExpr("cast(id / 3 as int) AS order_id", "concat('p', id % 3) AS product_name")
    rules = bundle_rules(fact)
    assert rules.count() == 3 * 2 + 3
    assert b"CachedPartitions" in rules.rdd.toDebugString()
