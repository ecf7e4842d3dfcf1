"""Dashboard questions over the fact table.

Every function takes the fact DataFrame and returns a lazy DataFrame; the
thresholds and limits are keyword arguments.  Every fact row counts,
repeated rows included, and text groups exactly as stored.  Top-k results
break ties on the group keys (ascending, NULL last) so they are stable.

Each query has a DuckDB statement beside it (``*_SQL``) that states the
same result over a view named ``order_fact``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.segments import loyalty_segment
from basketlake.functions.stats import pct, round_half_even


def _top(df: DataFrame, measure: str, keys: list[str], limit: int) -> DataFrame:
    order = [F.col(measure).desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order).limit(limit)


def avg_days_between_orders(fact: DataFrame) -> DataFrame:
    """Mean gap over lines (not orders) whose gap is not NULL; NULL if none."""
    gap = F.col("days_since_prior_order")
    return fact.filter(gap.isNotNull()).agg(F.avg(gap.cast("double")).alias("avg_days_between_orders"))


AVG_DAYS_BETWEEN_ORDERS_SQL = """
SELECT avg(CAST(days_since_prior_order AS DOUBLE)) AS avg_days_between_orders
FROM order_fact WHERE days_since_prior_order IS NOT NULL
"""


def avg_basket_size(fact: DataFrame) -> DataFrame:
    """Lines with a product per order, averaged over orders; NULL on empty input."""
    per_order = fact.groupBy("order_id").agg(F.count("product_id").alias("lines"))
    return per_order.agg(F.avg(F.col("lines").cast("double")).alias("avg_basket_size"))


AVG_BASKET_SIZE_SQL = """
SELECT avg(CAST(lines AS DOUBLE)) AS avg_basket_size
FROM (SELECT order_id, count(product_id) AS lines FROM order_fact GROUP BY order_id)
"""


def _user_max_order_number(fact: DataFrame) -> DataFrame:
    return fact.groupBy("user_id").agg(F.max("order_number").alias("max_order_number"))


def loyalty_segments(fact: DataFrame) -> DataFrame:
    """Users per loyalty segment of their highest order number."""
    users = _user_max_order_number(fact).select(loyalty_segment(F.col("max_order_number")).alias("segment"))
    return users.groupBy("segment").agg(F.count(F.lit(1)).alias("total_users"))


def segment_sql(highest: str) -> str:
    """The loyalty segment of a highest order number, as a DuckDB expression."""
    return _SEGMENT_SQL.format(m=highest)


_SEGMENT_SQL = """CASE WHEN {m} = 1 THEN 'New (1 order)'
         WHEN {m} BETWEEN 2 AND 5 THEN 'Returning (2-5 orders)'
         WHEN {m} BETWEEN 6 AND 15 THEN 'Regular (6-15 orders)'
         ELSE 'Loyal (16+ orders)' END"""

LOYALTY_SEGMENTS_SQL = f"""
SELECT {segment_sql('m')} AS segment, CAST(count(*) AS BIGINT) AS total_users
FROM (SELECT user_id, max(order_number) AS m FROM order_fact GROUP BY user_id)
GROUP BY 1
"""


def orders_by_dow(fact: DataFrame) -> DataFrame:
    """Distinct orders per day-of-week code present, ascending by code."""
    return (
        fact.groupBy("order_dow")
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy("order_dow")
    )


ORDERS_BY_DOW_SQL = """
SELECT order_dow, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM order_fact GROUP BY order_dow ORDER BY order_dow
"""


def orders_by_hour(fact: DataFrame) -> DataFrame:
    """Distinct orders per hour of day present, ascending by hour."""
    return (
        fact.groupBy("order_hour_of_day")
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy("order_hour_of_day")
    )


ORDERS_BY_HOUR_SQL = """
SELECT order_hour_of_day, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM order_fact GROUP BY order_hour_of_day ORDER BY order_hour_of_day
"""


def top_departments(fact: DataFrame) -> DataFrame:
    """Distinct orders and lines per non-NULL department, most lines first. No limit."""
    return (
        fact.filter(F.col("department").isNotNull())
        .groupBy("department")
        .agg(F.count_distinct("order_id").alias("total_orders"), F.count(F.lit(1)).alias("total_items"))
        .orderBy(F.col("total_items").desc(), F.col("department").asc())
    )


TOP_DEPARTMENTS_SQL = """
SELECT department, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(*) AS BIGINT) AS total_items
FROM order_fact WHERE department IS NOT NULL
GROUP BY department ORDER BY total_items DESC, department ASC
"""


def _reorder_rate(fact: DataFrame, keys: list[str], lines: str, reorders: str, min_lines: int, limit: int) -> DataFrame:
    grouped = fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(lines),
        F.sum(F.col("reordered").cast("bigint")).alias(reorders),
    )
    rated = grouped.filter(F.col(lines) >= min_lines).withColumn(
        "reorder_rate_pct", pct(F.col(reorders), F.col(lines))
    )
    return _top(rated, "reorder_rate_pct", keys, limit)


def aisle_performance(fact: DataFrame, min_lines: int = 5, limit: int = 20) -> DataFrame:
    """Top (aisle, department) pairs by rounded reorder percentage; NULL department is a group."""
    return _reorder_rate(fact, ["aisle", "department"], "total_items", "total_reorder", min_lines, limit)


AISLE_PERFORMANCE_SQL = """
SELECT aisle, department, CAST(count(*) AS BIGINT) AS total_items,
       CAST(sum(reordered) AS BIGINT) AS total_reorder,
       round_even(CAST(sum(reordered) AS DOUBLE) * 100 / CAST(count(*) AS DOUBLE) * 100, 0) / 100 AS reorder_rate_pct
FROM order_fact GROUP BY aisle, department HAVING count(*) >= 5
ORDER BY reorder_rate_pct DESC, aisle ASC NULLS LAST, department ASC NULLS LAST LIMIT 20
"""


def top_products(fact: DataFrame, limit: int = 20) -> DataFrame:
    """Most bought product names (ids sharing a name merge) with their reorders."""
    grouped = fact.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("total_pembelian"),
        F.sum(F.col("reordered").cast("bigint")).alias("total_reorder"),
    )
    return _top(grouped, "total_pembelian", ["product_name"], limit)


TOP_PRODUCTS_SQL = """
SELECT product_name, CAST(count(*) AS BIGINT) AS total_pembelian,
       CAST(sum(reordered) AS BIGINT) AS total_reorder
FROM order_fact GROUP BY product_name
ORDER BY total_pembelian DESC, product_name ASC NULLS LAST LIMIT 20
"""


def product_reorder_rate(fact: DataFrame, min_lines: int = 5, limit: int = 20) -> DataFrame:
    """Top product names by rounded reorder percentage among names with enough lines."""
    return _reorder_rate(fact, ["product_name"], "total_appearance", "total_reordered", min_lines, limit)


PRODUCT_REORDER_RATE_SQL = """
SELECT product_name, CAST(count(*) AS BIGINT) AS total_appearance,
       CAST(sum(reordered) AS BIGINT) AS total_reordered,
       round_even(CAST(sum(reordered) AS DOUBLE) * 100 / CAST(count(*) AS DOUBLE) * 100, 0) / 100 AS reorder_rate_pct
FROM order_fact GROUP BY product_name HAVING count(*) >= 5
ORDER BY reorder_rate_pct DESC, product_name ASC NULLS LAST LIMIT 20
"""


def basket_size_by_segment(fact: DataFrame) -> DataFrame:
    """Mean basket size over orders and distinct users per final loyalty segment.

    Orders are the groups (user_id, order_id, order_number).  Instead of a
    window over each user's orders (one task per user, unbounded for a hot
    user), every step is a plain aggregation with map-side combining: lines
    per order, then per user the highest order number, the number of orders
    and their total lines, then per segment the ratio of totals, which is
    exactly the mean over orders.
    """
    per_order = fact.groupBy("user_id", "order_id", "order_number").agg(
        F.count("product_id").alias("basket")
    )
    per_user = per_order.groupBy("user_id").agg(
        F.max("order_number").alias("max_order_number"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("basket").alias("lines"),
    )
    per_segment = per_user.groupBy(loyalty_segment(F.col("max_order_number")).alias("segment")).agg(
        round_half_even(F.sum("lines").cast("double") / F.sum("orders").cast("double")).alias("avg_basket_size"),
        F.count(F.lit(1)).alias("total_users"),
    )
    return per_segment.orderBy(F.col("avg_basket_size").desc(), F.col("segment").asc())


BASKET_SIZE_BY_SEGMENT_SQL = f"""
WITH per_order AS (
  SELECT user_id, order_id, order_number, count(product_id) AS basket
  FROM order_fact GROUP BY user_id, order_id, order_number),
graded AS (
  SELECT *, max(order_number) OVER (PARTITION BY user_id) AS m FROM per_order)
SELECT {segment_sql('m')} AS segment,
       round_even(avg(CAST(basket AS DOUBLE)) * 100, 0) / 100 AS avg_basket_size,
       CAST(count(DISTINCT user_id) AS BIGINT) AS total_users
FROM graded GROUP BY 1 ORDER BY avg_basket_size DESC, segment
"""


def fact_row_count(fact: DataFrame) -> DataFrame:
    """Row count of the fact table, repeated rows included; 0 when empty."""
    return fact.agg(F.count(F.lit(1)).alias("row_count"))


FACT_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM order_fact"

# The department report as written to CSV and read back: every value as text.
TOP_DEPARTMENTS_REPORT_CSV_SQL = f"""
SELECT department, CAST(total_orders AS VARCHAR) AS total_orders, CAST(total_items AS VARCHAR) AS total_items
FROM ({TOP_DEPARTMENTS_SQL})
"""
