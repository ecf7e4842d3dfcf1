"""Nested payload batches that arrive already parsed to structs.

A batch row holds ``orders``, an array of order structs each with a
``products`` array.  Unwrapping uses ``inline`` (not ``inline_outer``), so a
NULL or empty array yields no rows and no placeholder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.schemas import BATCH_ID, LINE_FIELDS, ORDER_FIELDS, RAW_SCHEMA


def _orders(batches: DataFrame, strict: bool):
    if not strict:
        return F.col("orders")
    message = F.concat(F.lit("batch without orders: "), F.coalesce(F.col(BATCH_ID), F.lit("?")))
    return F.coalesce(F.col("orders"), F.raise_error(message).cast(batches.schema["orders"].dataType))


def extract_orders(batches: DataFrame, strict: bool = False) -> DataFrame:
    """One row per order element with its batch id and number of products.

    A batch whose ``orders`` is NULL yields nothing (see
    ``batches_without_orders`` for the report), or with ``strict`` fails the job.
    """
    orders = batches.select(BATCH_ID, F.inline(_orders(batches, strict)))
    n_products = F.when(F.col("products").isNotNull(), F.size("products")).cast("int")
    return orders.select(BATCH_ID, *ORDER_FIELDS, n_products.alias("n_products"))


def batches_without_orders(batches: DataFrame) -> DataFrame:
    """Batch rows whose ``orders`` is NULL: errors to report, they yield nothing."""
    return batches.filter(F.col("orders").isNull()).select(BATCH_ID, "fetched_at")


def flatten_orders(batches: DataFrame, strict: bool = False) -> DataFrame:
    """One raw line per product of each order, order fields repeated, values unchanged."""
    orders = batches.select(BATCH_ID, F.inline(_orders(batches, strict)))
    lines = orders.select(BATCH_ID, *ORDER_FIELDS, F.inline("products"))
    types = {f.name: f.dataType for f in RAW_SCHEMA.fields}
    return lines.select(*[F.col(c).cast(types[c]).alias(c) for c in LINE_FIELDS], F.col(BATCH_ID))



# DuckDB statements over a view named ``order_batches``, used by the tests.

_ORDER_COLS_SQL = ", ".join(f"o.{c} AS {c}" for c in ORDER_FIELDS)

EXTRACT_ORDERS_SQL = f"""
SELECT batch_id, {_ORDER_COLS_SQL}, CAST(len(o.products) AS INTEGER) AS n_products
FROM (SELECT batch_id, unnest(orders) AS o FROM order_batches)
"""

FLATTEN_ORDERS_SQL = """
SELECT {cols}, batch_id FROM (
  SELECT batch_id, o, unnest(o.products) AS p FROM (SELECT batch_id, unnest(orders) AS o FROM order_batches))
""".format(cols=", ".join([f"o.{c} AS {c}" for c in ORDER_FIELDS]
                          + [f"p.{c} AS {c}" for c in LINE_FIELDS if c not in ORDER_FIELDS]))
