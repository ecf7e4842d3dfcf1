"""Market-basket pairs: product-name pairs bought together in one order.

Pairs are counted over pairs of order *lines*: every ordered pair (a, b) of
lines of one order with ``a.product_id < b.product_id`` adds one to
``(a.product_name, b.product_name)``.  A repeated row or a product twice in
an order adds pairs; ids sharing a name can give (A, A) and both (A, B) and
(B, A).

Plan, built for skewed baskets:

1. Orders of at most ``products_per_task`` lines, nearly all, are shuffled once,
   by order.  Their lines are collapsed to ``(order_id, product_id, product_name) -> n``
   and joined with themselves where they lie; the pair count of two such rows is
   ``n_a * n_b``.
2. The lines of larger orders are collapsed the same way, so any number of repeated
   lines of one product becomes one row.  Orders that still have more than
   ``products_per_task`` distinct products ``k`` get a fan-out
   ``ceil(k / products_per_task)``.  The left side of the self-join is
   salted by product id hash into that many slices and the right side is
   replicated once per slice, so a huge order is spread over many tasks.  The join
   that brings the fan-out to the products is salted too, so no task ever
   gets all products of a huge order to copy.
3. Both are equi-joins with the ``<`` residual (a sort-merge or
   hash join, never a nested loop).  Counts are multiplied and aggregated per name
   pair; the partial aggregate runs in the joins' own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct products of one order that one join task pairs against the rest.
DEFAULT_PRODUCTS_PER_TASK = 512
# Parts in which the products of a huge order meet its fan-out.
SIZE_PARTS = 32


def product_counts_per_order(lines: DataFrame) -> DataFrame:
    """``(order_id, product_id, product_name, n)``: lines per product of an order."""
    return lines.groupBy("order_id", "product_id", "product_name").agg(F.count(F.lit(1)).alias("n"))


def with_fanout(per: DataFrame, products_per_task: int = DEFAULT_PRODUCTS_PER_TASK) -> DataFrame:
    """Product counts with the number of slices their order is cut into, 1 for ordinary orders."""
    sizes = per.groupBy("order_id").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") > products_per_task)
    huge = sizes.select(
        F.col("order_id").alias("huge_order"),
        F.ceil(F.col("k") / F.lit(products_per_task)).alias("slices"),
        F.explode(F.sequence(F.lit(0), F.lit(SIZE_PARTS - 1))).alias("huge_part"),
    )
    part = F.pmod(F.xxhash64("product_id"), F.lit(SIZE_PARTS))
    sized = per.join(huge, (F.col("order_id") == F.col("huge_order")) & (part == F.col("huge_part")), "left")
    return sized.select(*per.columns, F.coalesce("slices", F.lit(1)).cast("bigint").alias("fanout"))


def _pairs(left: DataFrame, right: DataFrame, same: list[str]) -> DataFrame:
    """Name pairs ``product_a, product_b`` of products with the same keys, with the number of line pairs ``n``."""
    right = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    joined = left.join(right, [F.col(c) == F.col(f"r_{c}") for c in same] + [F.col("product_id") < F.col("r_product_id")])
    names = F.col("product_name").alias("product_a"), F.col("r_product_name").alias("product_b")
    return joined.select(*names, (F.col("n") * F.col("r_n")).alias("n"))


def _pairs_of_large_orders(lines: DataFrame, products_per_task: int) -> DataFrame:
    sized = with_fanout(product_counts_per_order(lines), products_per_task)
    left = sized.withColumn("salt", F.pmod(F.xxhash64("product_id"), F.col("fanout")))
    right = sized.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("fanout") - 1)))
    return _pairs(left.drop("fanout"), right.drop("fanout"), ["order_id", "salt"])


def pair_counts(lines: DataFrame, products_per_task: int = DEFAULT_PRODUCTS_PER_TASK) -> DataFrame:
    """Every name pair with its co-occurrence count over line pairs (no threshold)."""
    lines = lines.select("order_id", "product_id", "product_name").where("order_id IS NOT NULL AND product_id IS NOT NULL")
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    # At most one row per ``products_per_task`` lines.
    large = F.broadcast(sizes.where(F.col("lines") > products_per_task).select("order_id"))
    ordinary = product_counts_per_order(lines.join(large, "order_id", "left_anti").repartition("order_id"))
    pairs = _pairs(ordinary, ordinary, ["order_id"])
    pairs = pairs.unionByName(_pairs_of_large_orders(lines.join(large, "order_id", "left_semi"), products_per_task))
    return pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("co_occurrence"))


def market_basket_pairs(
    fact: DataFrame,
    min_count: int = 3,
    limit: int = 30,
    products_per_task: int = DEFAULT_PRODUCTS_PER_TASK,
) -> DataFrame:
    """Top name pairs bought together, ties broken by product_a then product_b."""
    pairs = pair_counts(fact, products_per_task).filter(F.col("co_occurrence") >= min_count)
    return pairs.orderBy(
        F.col("co_occurrence").desc(),
        F.col("product_a").asc_nulls_last(),
        F.col("product_b").asc_nulls_last(),
    ).limit(limit)


# Brute-force statement over line pairs, for comparison in tests.
MARKET_BASKET_PAIRS_SQL = """
SELECT a.product_name AS product_a, b.product_name AS product_b,
       CAST(count(*) AS BIGINT) AS co_occurrence
FROM order_fact a JOIN order_fact b
  ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_name, b.product_name
HAVING count(*) >= 3
ORDER BY co_occurrence DESC, product_a ASC NULLS LAST, product_b ASC NULLS LAST
LIMIT 30
"""


def _clean_pairs_sql() -> str:
    from basketlake.operators.quality import CONFORM_FACT_SQL

    return MARKET_BASKET_PAIRS_SQL.replace("order_fact", f"({CONFORM_FACT_SQL})")


# The same pairs over the lines that validation keeps from the raw zone.
CLEAN_BASKET_PAIRS_SQL = _clean_pairs_sql()
