"""Validation rules for typed order lines, as named column expressions.

Each rule is wrapped in ``coalesce(rule, false)`` so that a NULL input can
only make a rule false, never NULL; clean and rejected lines therefore
always partition the input.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns that must be non-NULL on a clean line: all but the gap and eval_set.
REQUIRED_COLUMNS = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "product_id",
    "product_name",
    "aisle_id",
    "aisle",
    "department_id",
    "department",
    "add_to_cart_order",
    "reordered",
]

# Department value that stands for "unknown"; compared after trimming
# spaces and lower-casing.
DEPARTMENT_SENTINEL = "missing"


def _gap_rule() -> Column:
    gap = F.col("days_since_prior_order")
    return gap.isNull() | (~F.isnan(gap) & gap.between(0, 30))


def range_rules() -> dict[str, Column]:
    """The six range rules by name; bounds are inclusive."""
    return {
        "order_number_at_least_1": F.col("order_number") >= 1,
        "order_dow_0_to_6": F.col("order_dow").between(0, 6),
        "order_hour_0_to_23": F.col("order_hour_of_day").between(0, 23),
        "add_to_cart_order_at_least_1": F.col("add_to_cart_order") >= 1,
        "reordered_0_or_1": F.col("reordered").isin(0, 1),
        "gap_null_or_0_to_30": _gap_rule(),
    }


def all_of(rules) -> Column:
    """AND of the rules, each made NULL-safe (NULL counts as false)."""
    rules = [F.coalesce(r, F.lit(False)) for r in rules]
    if not rules:
        return F.lit(True)
    return reduce(and_, rules)


def required_valid(columns=None) -> Column:
    """True when none of the required columns is NULL; empty strings pass."""
    cols = REQUIRED_COLUMNS if columns is None else list(columns)
    return all_of(F.col(c).isNotNull() for c in cols)


def range_valid(rules: dict[str, Column] | None = None) -> Column:
    """True when every range rule holds; a NULL operand makes it false."""
    return all_of((range_rules() if rules is None else rules).values())


def department_sentinel_to_null(c: Column) -> Column:
    """NULL when the trimmed (spaces only) lower-cased value is the sentinel.

    Spark's ``trim`` removes only U+0020, so a tab before the word keeps the
    value as it is.  Other values keep their case and spaces.
    """
    return F.when(F.lower(F.trim(c)) == DEPARTMENT_SENTINEL, F.lit(None).cast("string")).otherwise(c)
