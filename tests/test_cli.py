"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

from basketlake.__main__ import available_jobs, main


def test_cli_writes_result(spark, sf0001, scratch_dir):
    assert "market_basket_pairs" in available_jobs()
    out = f"{scratch_dir}/pairs"
    assert main(["orders_by_hour", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
