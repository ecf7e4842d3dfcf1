"""Mending rejected order lines from the product catalog and from their own orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlake.functions.casting import safe_int
from basketlake.functions.rules import department_sentinel_to_null, range_rules, range_valid, required_valid
from basketlake.operators.quality import CLEAN_ROWS_SQL, REJECTED_ROWS_SQL, VALID_LINE_SQL, conform_fact, flag_missing_gap
from basketlake.operators.spread import join_spread
from basketlake.schemas import FACT_COLUMNS, GAP, GAP_MISSING_FLAG

#: Taken from the catalog where NULL.
PRODUCT_ATTRIBUTES = ["product_name", "aisle_id", "aisle", "department_id", "department"]


def _broken_order_fields() -> dict[str, Column]:
    """The fields that all lines of an order share, true where a line's value breaks a rule."""
    rules = range_rules()
    holds = {
        "user_id": F.col("user_id").isNotNull(), "order_number": rules["order_number_at_least_1"],
        "order_dow": rules["order_dow_0_to_6"], "order_hour_of_day": rules["order_hour_0_to_23"],
        GAP: rules["gap_null_or_0_to_30"],
    }
    return {name: ~F.coalesce(rule, F.lit(False)) for name, rule in holds.items()}


def _products(catalog: DataFrame) -> DataFrame:
    """Catalog attributes under the names ``known_<attribute>``, typed and cleaned like order lines."""
    types = {f.name: f.dataType for f in catalog.schema.fields}
    typed = {c: safe_int(F.col(c), types[c]) for c in ("aisle_id", "department_id")}
    typed |= {"product_name": F.col("product_name"), "aisle": F.col("aisle")}
    typed["department"] = department_sentinel_to_null(F.col("department"))
    product = safe_int(F.col("product_id"), types["product_id"]).alias("product_id")
    return catalog.select(product, *[typed[c].alias(f"known_{c}") for c in PRODUCT_ATTRIBUTES]).dropDuplicates(["product_id"])


def _agreed(clean: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per wanted ``order_id`` what all its clean lines agree on: ``agreed_<field>``, a struct, NULL if they differ.

    The struct tells an agreed NULL gap from no agreement.
    """
    def agreed(name: str) -> Column:
        value = F.col(name)
        alike = (F.min(value) == F.max(value)) & (F.count(value) == F.count("*"))
        return F.when((F.count(value) == 0) | alike, F.struct(F.max(value).alias("value"))).alias(f"agreed_{name}")

    orders = clean.groupBy("order_id").agg(*[agreed(name) for name in _broken_order_fields()])
    return orders.join(wanted.select("order_id").distinct(), "order_id", "left_semi")


def repair_rejected_lines(rejected: DataFrame, clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """The rejected lines that pass every rule once mended, in the form of the fact table.

    Missing product attributes come from the catalog.  A user, order number, day,
    hour or gap that breaks a rule takes the value on which all clean lines of
    the order agree, if there is one.  Values that break no rule never change,
    and repeated lines stay repeated.
    """
    broken = _broken_order_fields()
    lines = rejected.withColumn("_order_broken", F.array(*broken.values()))
    orders = _agreed(clean, lines.where(F.exists("_order_broken", lambda b: b)))
    lines = join_spread(join_spread(lines, _products(catalog), ["product_id"], "left"), orders, ["order_id"], "left")
    mended = {name: F.coalesce(F.col(name), F.col(f"known_{name}")) for name in PRODUCT_ATTRIBUTES}
    for i, name in enumerate(broken):
        agreed = F.col(f"agreed_{name}")
        mended[name] = F.when(F.col("_order_broken")[i] & agreed.isNotNull(), agreed["value"]).otherwise(F.col(name))
    lines = flag_missing_gap(lines.select(*[mended.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS if c != GAP_MISSING_FLAG]))
    return conform_fact(lines.where(required_valid() & range_valid()))


# DuckDB statement over views named ``order_lines`` and ``product_catalog``, used by the tests.

_ORDER_SQL = {
    "user_id": "r.user_id IS NULL", "order_number": "NOT coalesce(r.order_number >= 1, false)",
    "order_dow": "NOT coalesce(r.order_dow BETWEEN 0 AND 6, false)",
    "order_hour_of_day": "NOT coalesce(r.order_hour_of_day BETWEEN 0 AND 23, false)",
    GAP: f"r.{GAP} IS NOT NULL AND (isnan(r.{GAP}) OR r.{GAP} NOT BETWEEN 0 AND 30)",
}
_CATALOG_SQL = {c: f"p.{c}" for c in PRODUCT_ATTRIBUTES} | {
    "department": "CASE WHEN lower(trim(p.department)) <> 'missing' THEN p.department END",
}
_MENDED_SQL = ", ".join(
    [f"CAST(coalesce(r.{c}, {sql}) AS {'INTEGER' if c.endswith('_id') else 'VARCHAR'}) AS {c}" for c, sql in _CATALOG_SQL.items()]
    + [f"CASE WHEN ({sql}) AND len(o.{c}) = 1 THEN o.{c}[1] ELSE r.{c} END AS {c}" for c, sql in _ORDER_SQL.items()]
)
REPAIR_REJECTED_LINES_SQL = f"""
WITH orders AS (
  SELECT order_id, {', '.join(f'list_distinct(list(coalesce({c}, -1))) AS {c}' for c in _ORDER_SQL)} FROM ({CLEAN_ROWS_SQL}) GROUP BY 1),
agreed AS (SELECT * REPLACE ([CASE WHEN g >= 0 THEN g END FOR g IN {GAP}] AS {GAP}) FROM orders),
mended AS (
  SELECT r.* REPLACE ({_MENDED_SQL}) FROM ({REJECTED_ROWS_SQL}) r
  LEFT JOIN product_catalog p ON p.product_id = r.product_id LEFT JOIN agreed o ON o.order_id = r.order_id)
SELECT * REPLACE (CAST({GAP} IS NULL AS TINYINT) AS {GAP_MISSING_FLAG}) FROM mended WHERE {VALID_LINE_SQL}
"""
