"""Products to offer each customer: new to them, and liked by customers with their taste."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlake.operators.spread import join_spread

OFFERS = 10
#: Weight of what all customers buy against a customer's own products, in products.
COMMON_TASTE = 100.0
#: List of the products of all departments.
_ALL = -1


def _without_last_order(fact: DataFrame) -> DataFrame:
    """The lines of all orders but each customer's last one."""
    last = fact.groupBy("user_id").agg(F.max(F.struct("order_number", "order_id")).alias("last"))
    lines = join_spread(fact, last.select("user_id", F.col("last.order_id").alias("last_order")), ["user_id"])
    return lines.where("order_id <> last_order").drop("last_order")


def _ranked_products(bought: DataFrame) -> DataFrame:
    """``list, place, product_id, department_id, orders, lift``: products by orders, within their department and overall.

    ``lift`` is what one product of this department among a customer's own adds
    to the department's weight: the rarer the department, the more.
    """
    products = bought.groupBy("product_id").agg(F.count("*").alias("orders"), F.min("department_id").alias("department_id"))
    sizes = products.groupBy("department_id").agg(F.sum("orders").alias("sold"))
    sizes = sizes.withColumn("lift", F.sum("sold").over(Window.partitionBy()) / F.col("sold")).drop("sold")
    products = join_spread(products, sizes, ["department_id"])
    lists = products.withColumn("list", F.explode(F.array(F.col("department_id"), F.lit(_ALL))))
    order = Window.partitionBy("list").orderBy(F.desc("orders"), "product_id")
    return lists.withColumn("place", F.row_number().over(order))


def personal_offers(fact: DataFrame, hold_out: bool = False) -> DataFrame:
    """``user_id, rank, product_id``: ten products for each customer that they have not bought yet.

    A product counts by its orders, more so if the customer buys much in its
    department.  The best of those a customer has not bought are among the first
    ``10 + n`` of their department, ``n`` being what they have bought there, so no
    other is looked at.  Repeated lines count once.  With ``hold_out`` the last
    order of every customer is kept out, to test the offers on it; customers with
    one order then get none.
    """
    lines = _without_last_order(fact) if hold_out else fact
    bought = lines.groupBy("user_id", "order_id", "product_id").agg(F.min("department_id").alias("department_id"))
    owned = bought.groupBy("user_id", "product_id").agg(F.min("department_id").alias("department_id"))
    tastes = owned.groupBy("user_id", "department_id").agg(F.count("*").alias("own"))
    lists = tastes.select("user_id", F.col("department_id").alias("list"), "own").unionByName(
        owned.groupBy("user_id").agg(F.lit(_ALL).alias("list"), F.count("*").alias("own"))
    )
    places = lists.select("user_id", "list", F.explode(F.sequence(F.lit(1), (F.col("own") + OFFERS).cast("int"))).alias("place"))
    found = join_spread(places, _ranked_products(bought), ["list", "place"])
    found = found.drop("list", "place").dropDuplicates(["user_id", "product_id"])
    found = found.join(owned.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
    found = found.join(tastes, ["user_id", "department_id"], "left")
    score = F.col("orders") * (COMMON_TASTE + F.coalesce("own", F.lit(0)) * F.col("lift"))
    best = Window.partitionBy("user_id").orderBy(score.desc(), "product_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= OFFERS).select("user_id", "rank", "product_id")
