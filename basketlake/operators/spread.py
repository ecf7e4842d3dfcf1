"""Joins whose keys may be very uneven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner", parts: int = PARTS) -> DataFrame:
    """``rows`` joined with a table of one row per key, the rows of one key dealt over several tasks.

    The table is repeated once per part, so it should be much smaller than ``rows``.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)))
    repeated = table.withColumn("_part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
    return dealt.join(repeated, [*keys, "_part"], how).drop("_part")
