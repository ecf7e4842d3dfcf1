"""Customers grouped by how they shop, as an alternative to fixed loyalty segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.stats import pct

GROUPS = 4
#: Starts of the search for groups; the one that ends with the closest groups counts.
STARTS = 4
MEASURES = ["highest_order_number", "avg_basket_size", "avg_days_between_orders", "reorder_rate_pct"]


def shopping_measures(fact: DataFrame) -> DataFrame:
    """``user_id`` and the measures that customers are grouped by; an order counts once, with its largest gap."""
    orders = fact.groupBy("user_id", "order_id").agg(
        F.count("*").alias("items"), F.sum("reordered").alias("reorders"),
        F.max("days_since_prior_order").cast("double").alias("gap"), F.max("order_number").alias("number"),
    )
    return orders.groupBy("user_id").agg(
        F.max("number").cast("int").alias("highest_order_number"),
        F.try_divide(F.sum("items").cast("double"), F.count("order_id").cast("double")).alias("avg_basket_size"),
        F.avg("gap").alias("avg_days_between_orders"), pct(F.sum("reorders"), F.sum("items")).alias("reorder_rate_pct"),
    )


def customer_groups(fact: DataFrame) -> DataFrame:
    """The measures of every customer and a ``customer_group``, from 1 for the fewest orders on average to 4.

    Customers without a known gap between orders are in group 0.  Measures weigh
    alike: each is scaled to mean 0 and deviation 1, and a missing one counts as
    the mean.  With fewer than four different customers there are fewer groups.
    """
    users = shopping_measures(fact).persist()
    try:
        regular = users.where("avg_days_between_orders IS NOT NULL")
        moments = regular.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in MEASURES for f in (F.avg, F.stddev_pop)]).first()
        if moments["avg_avg_days_between_orders"] is None:
            return users.withColumn("customer_group", F.lit(0))
        scaled = [
            F.coalesce(F.try_divide(F.col(c) - moments[f"avg_{c}"], F.lit(moments[f"stddev_pop_{c}"])), F.lit(0.0)).alias(f"scaled_{c}")
            for c in MEASURES
        ]
        place = VectorAssembler(inputCols=[f"scaled_{c}" for c in MEASURES], outputCol="place")
        placed = place.transform(regular.select("*", *scaled)).select("highest_order_number", "place")
        # The solver by blocks fails if there are fewer different customers than groups.
        search = KMeans(featuresCol="place", predictionCol="found", k=GROUPS, maxIter=100, tol=1e-5, solver="row")
        models = [search.copy({search.seed: start}).fit(placed) for start in range(STARTS)]
        model = min(models, key=lambda m: m.summary.trainingCost)
        means = model.transform(placed).groupBy("found").agg(F.avg("highest_order_number").alias("mean")).orderBy("mean", "found")
        number = {row.found: i for i, row in enumerate(means.collect(), 1)}
        numbers = F.array(*[F.lit(number.get(i, 0)) for i in range(max(number) + 1)])
        group = F.when(F.col("avg_days_between_orders").isNull(), 0).otherwise(numbers[F.col("found")])
        found = model.transform(place.transform(users.select("*", *scaled)))
        return found.select("user_id", *MEASURES, group.alias("customer_group"))
    finally:
        users.unpersist()
