"""How customers and deliveries behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlake.functions.segments import loyalty_segment
from basketlake.operators.analytics import segment_sql
from basketlake.schemas import BATCH_ID

LONGEST_GAP = 30
COMPARED_COLUMNS = [
    "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order", "eval_set", "aisle", "department",
    "add_to_cart_order", "reordered",
]


def days_until_reorder(fact: DataFrame) -> DataFrame:
    """For each loyalty segment and day after an order, how many customers still wait and how many come back that day.

    Gaps stop at 30 days, which means 30 or more: such a wait is still open on
    every day listed and never ends on one (``chance`` is the share of those still
    waiting who come back).  An order counts once, with its largest gap.
    """
    orders = fact.groupBy("user_id", "order_id").agg(
        F.max("order_number").alias("number"), F.max("days_since_prior_order").cast("double").alias("gap")
    )
    # One row per customer and whole day, not per order, meets the customer's segment.
    ended = F.when(F.col("gap").isNotNull(), F.least(F.floor("gap"), F.lit(LONGEST_GAP))).cast("int").alias("ended")
    waits = orders.groupBy("user_id", ended).agg(
        F.count("gap").alias("waits"), F.max("number").alias("number")
    )
    segment = loyalty_segment(F.max("number").over(Window.partitionBy("user_id"))).alias("segment")
    ended = waits.select(segment, "ended", "waits").where("ended IS NOT NULL").groupBy("segment", "ended").agg(F.sum("waits").alias("waits"))
    days = ended.select("segment", "ended", "waits", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_GAP - 1))).alias("day"))
    days = days.groupBy("segment", "day").agg(
        F.sum(F.when(F.col("ended") >= F.col("day"), F.col("waits")).otherwise(0)).alias("still_waiting"),
        F.sum(F.when(F.col("ended") == F.col("day"), F.col("waits")).otherwise(0)).alias("came_back"),
        F.sum("waits").alias("all_waits"),
    )
    return days.select(
        "segment", "day", "still_waiting", "came_back", F.try_divide("came_back", "still_waiting").alias("chance"),
        ((F.col("still_waiting") - F.col("came_back")) / F.col("all_waits")).alias("share_waiting"),
    )


def unusual_batches(raw: DataFrame) -> DataFrame:
    """How far the values of each batch stray from those of all earlier batches, per column, furthest first.

    ``distance`` is half the summed difference of the values' shares: 0 if they
    are alike, 1 if the batch has no value in common with its history.  NULL and
    NaN are values.  Lines are first counted per batch and value; the history is
    a running sum over these counts.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in COMPARED_COLUMNS])
    counts = raw.select(BATCH_ID, F.inline(values)).groupBy(BATCH_ID, "column", "value").agg(F.count("*").alias("n"))
    earlier = Window.orderBy(BATCH_ID).rowsBetween(Window.unboundedPreceding, -1)
    sizes = raw.groupBy(BATCH_ID).agg(F.count("*").alias("lines")).withColumn("earlier_lines", F.sum("lines").over(earlier))
    seen = earlier.partitionBy("column", "value")
    counts = counts.withColumn("seen", F.coalesce(F.sum("n").over(seen), F.lit(0)))
    # Shares add up to 1 on both sides, so half their difference is 1 less what they have in common.
    common = F.least(F.col("n") / F.col("lines"), F.col("seen") / F.col("earlier_lines"))
    found = counts.join(sizes.where("earlier_lines IS NOT NULL"), BATCH_ID).groupBy(BATCH_ID, "column").agg(
        F.max("lines").alias("lines"), F.max("earlier_lines").alias("earlier_lines"), (1 - F.sum(common)).alias("distance")
    )
    return found.orderBy(F.desc("distance"), BATCH_ID, "column")


# DuckDB statements over views named ``order_fact`` and ``order_lines``, used by the tests.

DAYS_UNTIL_REORDER_SQL = f"""
WITH waits AS (
  SELECT user_id, max(days_since_prior_order) AS w FROM order_fact GROUP BY user_id, order_id HAVING w IS NOT NULL),
segments AS (SELECT user_id, {segment_sql('max(order_number)')} AS segment FROM order_fact GROUP BY user_id),
known AS (SELECT segment, w FROM waits JOIN segments USING (user_id))
SELECT segment, CAST(d AS INTEGER) AS day, count(*) FILTER (WHERE w >= d) AS still_waiting,
       count(*) FILTER (WHERE w >= d AND w < d + 1) AS came_back,
       CASE WHEN still_waiting > 0 THEN came_back / still_waiting END AS chance,
       count(*) FILTER (WHERE w >= d + 1) / count(*) AS share_waiting
FROM known, range(30) days(d) GROUP BY segment, d
"""

UNUSUAL_BATCHES_SQL = " UNION ALL ".join(
    f"""
SELECT batch_id, '{c}' AS "column", any_value(a) AS lines, any_value(b) AS earlier_lines, sum(abs(n / a - m / b)) / 2 AS distance
FROM (
  SELECT s.batch_id, s.a, s.b, v.value, count(*) FILTER (WHERE v.batch_id = s.batch_id) AS n,
         count(*) FILTER (WHERE v.batch_id < s.batch_id) AS m
  FROM (SELECT batch_id, count(*) AS a, sum(count(*)) OVER (ORDER BY batch_id) - count(*) AS b FROM order_lines GROUP BY 1) s
  JOIN (SELECT batch_id, {c} AS value FROM order_lines) v ON v.batch_id <= s.batch_id
  WHERE s.b > 0 GROUP BY ALL)
GROUP BY batch_id"""
    for c in COMPARED_COLUMNS
)
