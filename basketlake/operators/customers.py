"""Customers, the bundles they buy, and the current state of their orders."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlake.functions.segments import loyalty_segment
from basketlake.functions.stats import pct
from basketlake.operators.analytics import segment_sql
from basketlake.operators.quality import CONFORM_FACT_SQL, VALID, conform_fact, prepared_sql, validate
from basketlake.schemas import BATCH_ID, FACT_COLUMNS


def _usual(counted: DataFrame, value: str, name: str) -> DataFrame:
    """Per user the value with the highest ``n``, the lowest of several."""
    first = F.min(F.struct((-F.col("n")).alias("less"), F.col(value).alias("value")))
    return counted.groupBy("user_id").agg(first["value"].alias(name))


def customer_profiles(fact: DataFrame) -> DataFrame:
    """One row per customer: segment, basket size, order rhythm and habits.

    An order counts once with its largest gap.  Every step is an aggregation
    with map-side combining, so a customer with very many orders costs no task
    more than a row per order.
    """
    orders = fact.groupBy("user_id", "order_id").agg(
        F.count("*").alias("items"), F.sum("reordered").alias("reorders"),
        F.max("days_since_prior_order").cast("double").alias("gap"), F.max("order_number").alias("number"),
    )
    totals = orders.groupBy("user_id").agg(
        loyalty_segment(F.max("number")).alias("segment"), F.count("order_id").alias("total_orders"),
        F.sum("items").alias("total_items"), F.sum("reorders").alias("reorders"),
        F.avg("gap").alias("avg_days_between_orders"),
    )
    departments = fact.where("department IS NOT NULL").groupBy("user_id", "department").agg(F.count("*").alias("n"))
    parts = [totals, _usual(departments, "department", "top_department")]
    for column, name in (("order_dow", "usual_dow"), ("order_hour_of_day", "usual_hour")):
        counted = fact.where(F.col(column).isNotNull()).select("user_id", "order_id", column).distinct()
        parts.append(_usual(counted.groupBy("user_id", column).agg(F.count("order_id").alias("n")), column, name))
    # Each column comes from one part, so the largest value is the only one; a missing user id groups like any other.
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    found = found.groupBy("user_id").agg(*[F.max(c).alias(c) for c in found.columns if c != "user_id"])
    return found.select(
        "user_id", "segment", "total_orders", "total_items",
        F.try_divide(F.col("total_items").cast("double"), F.col("total_orders").cast("double")).alias("avg_basket_size"),
        "avg_days_between_orders", pct(F.col("reorders"), F.col("total_items")).alias("reorder_rate_pct"),
        "top_department", "usual_dow", "usual_hour",
    )


def bundle_rules(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Bundles of two or more product names in at least ``min_share`` of all baskets, one row per name in each.

    ``consequent`` is that name and ``antecedent`` the others, sorted.  Names
    too rare for any bundle are dropped before baskets are gathered, which
    bounds a basket whatever the size of its order.
    """
    lines = fact.where("product_name IS NOT NULL").select("order_id", "product_name").distinct()
    baskets = fact.select("order_id").distinct().count()
    # Half a basket below the least count, so that rounding never moves it.
    least = max(1, -int(-baskets * min_share // 1))
    frequent = lines.groupBy("product_name").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    bought = lines.join(frequent.select("product_name"), "product_name", "left_semi")
    # The search reads the baskets several times, and the rules read the bundles found twice.
    items = bought.groupBy("order_id").agg(F.collect_list("product_name").alias("items")).persist(StorageLevel.DISK_ONLY)
    held = items.count()
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(held, 1)), minConfidence=0.0).fit(items)
    model.freqItemsets.persist().count()
    items.unpersist()
    rules = model.associationRules
    share = F.lit(float(held) / max(baskets, 1))
    orders = F.round(F.col("support") * held).cast("bigint")
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        orders.alias("orders"), (orders / F.lit(float(max(baskets, 1)))).alias("support"), "confidence",
        (F.col("lift") / share).alias("lift"),
    )


def current_order_lines(raw: DataFrame) -> DataFrame:
    """The current version of each clean order line, with the batch it came from.

    A line is known by its order and its place in the cart.  The latest batch
    wins; of several rows in it, the first by the other columns.  Spark keeps
    only each task's best row per line before the shuffle.
    """
    valid = validate(raw, keep=(BATCH_ID,)).where(F.col(VALID))
    lines = conform_fact(valid, keep=(BATCH_ID,))
    others = [F.col(c).asc_nulls_first() for c in FACT_COLUMNS if c not in ("order_id", "add_to_cart_order")]
    latest = Window.partitionBy("order_id", "add_to_cart_order").orderBy(F.col(BATCH_ID).desc(), *others)
    return lines.withColumn("place", F.row_number().over(latest)).where("place = 1").drop("place")


# DuckDB statements over views named as the tables, used by the tests.
_USUAL_SQL = """(SELECT {column} FROM order_fact h WHERE h.user_id IS NOT DISTINCT FROM f.user_id AND {column} IS NOT NULL
  GROUP BY {column} ORDER BY {measure} DESC, {column} LIMIT 1)"""
CUSTOMER_PROFILES_SQL = f"""
WITH gaps AS (
  SELECT user_id, avg(gap) AS gap FROM (
    SELECT user_id, order_id, max(CAST(days_since_prior_order AS DOUBLE)) AS gap FROM order_fact GROUP BY ALL)
  GROUP BY user_id),
f AS (
  SELECT user_id, max(order_number) AS m, count(DISTINCT order_id) AS orders, count(*) AS items, sum(reordered) AS again
  FROM order_fact GROUP BY user_id)
SELECT f.user_id, {segment_sql('m')} AS segment, orders AS total_orders, items AS total_items,
       items / orders AS avg_basket_size, gap AS avg_days_between_orders,
       round_even(CAST(again AS DOUBLE) * 100 / items * 100, 0) / 100 AS reorder_rate_pct,
       {_USUAL_SQL.format(column='department', measure='count(*)')} AS top_department,
       {_USUAL_SQL.format(column='order_dow', measure='count(DISTINCT order_id)')} AS usual_dow,
       {_USUAL_SQL.format(column='order_hour_of_day', measure='count(DISTINCT order_id)')} AS usual_hour
FROM f JOIN gaps ON f.user_id IS NOT DISTINCT FROM gaps.user_id
"""

_OTHERS_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in FACT_COLUMNS if c not in ("order_id", "add_to_cart_order"))
CURRENT_ORDER_LINES_SQL = f"""
SELECT * EXCLUDE (batch_id), batch_id FROM ({CONFORM_FACT_SQL.replace(prepared_sql(), prepared_sql((BATCH_ID,)))})
QUALIFY row_number() OVER (PARTITION BY order_id, add_to_cart_order ORDER BY batch_id DESC, {_OTHERS_SQL}) = 1
"""
