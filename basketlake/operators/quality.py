"""Typing and validation of raw order lines.

The steps run in this order: cast (never failing), flag the missing gap,
null the department sentinel, then evaluate the required-field and range
rules.  Clean and rejected lines are the two sides of one NULL-safe
predicate, so together they always hold every input row exactly once.
Nothing is deduplicated: repeated raw rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.casting import safe_float, safe_int
from basketlake.functions.rules import (
    REQUIRED_COLUMNS,
    department_sentinel_to_null,
    range_rules,
    range_valid,
    required_valid,
)
from basketlake.functions.stats import safe_ratio
from basketlake.schemas import (
    FACT_SCHEMA,
    GAP,
    GAP_MISSING_FLAG,
    INTEGER_FIELDS,
    LINE_FIELDS,
)

VALID = "_line_valid"


def cast_types(raw: DataFrame, keep=()) -> DataFrame:
    """Cast the ten integer columns to int and the gap to float, safely.

    Values outside the int range become NULL (never a wrapped value), NaN
    stays NaN, strings are unchanged.  The fifteen line columns are kept in
    table order; ``batch_id`` and any other column is dropped unless named in
    ``keep``, which are carried through unchanged after them.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for name in LINE_FIELDS:
        c = F.col(name)
        if name in INTEGER_FIELDS:
            c = safe_int(c, types.get(name))
        elif name == GAP:
            c = safe_float(c, types.get(name))
        else:
            c = c.cast("string")
        cols.append(c.alias(name))
    return raw.select(*cols, *[F.col(k) for k in keep])


def flag_missing_gap(typed: DataFrame) -> DataFrame:
    """Add the flag that is true when the cast gap is NULL (a first order).

    NaN is not NULL, so a NaN gap is flagged false; the gap is never filled.
    """
    return typed.withColumn(GAP_MISSING_FLAG, F.col(GAP).isNull())


def sentinel_to_null(typed: DataFrame) -> DataFrame:
    """Replace the department sentinel (``missing`` in any case, space-padded) by NULL."""
    return typed.withColumn("department", department_sentinel_to_null(F.col("department")))


def prepare_lines(raw: DataFrame, keep=()) -> DataFrame:
    """Cast, flag and null the sentinel: the columns every rule reads."""
    return sentinel_to_null(flag_missing_gap(cast_types(raw, keep)))


def with_required_valid(prepared: DataFrame, columns=None) -> DataFrame:
    return prepared.withColumn("required_valid", required_valid(columns))


def with_range_valid(prepared: DataFrame, rules=None) -> DataFrame:
    return prepared.withColumn("range_valid", range_valid(rules))


def required_columns(keep_missing_department: bool = False) -> list[str]:
    """Required columns; with ``keep_missing_department`` the department may be NULL."""
    if keep_missing_department:
        return [c for c in REQUIRED_COLUMNS if c != "department"]
    return list(REQUIRED_COLUMNS)


def validate(raw: DataFrame, keep_missing_department: bool = False, keep=()) -> DataFrame:
    """Prepared lines plus one never-NULL verdict column ``_line_valid``."""
    prepared = prepare_lines(raw, keep)
    verdict = required_valid(required_columns(keep_missing_department)) & range_valid()
    return prepared.withColumn(VALID, verdict)


def clean_rows(raw: DataFrame, keep_missing_department: bool = False) -> DataFrame:
    """Typed lines passing every required-field and range rule."""
    return validate(raw, keep_missing_department).filter(F.col(VALID)).drop(VALID)


def rejected_rows(raw: DataFrame, keep_missing_department: bool = False) -> DataFrame:
    """Exactly the lines that ``clean_rows`` leaves out, with post-cast values."""
    return validate(raw, keep_missing_department).filter(~F.col(VALID)).drop(VALID)


def rejection_reasons(raw: DataFrame, keep_missing_department: bool = False) -> DataFrame:
    """Lines failing each rule, for auditing the rejected zone (one aggregate pass).

    One row per rule: ``missing_<column>`` for each required column and the
    six range rules by name, plus ``any_rule`` for lines rejected at all.  A
    line failing several rules counts once under each.
    """
    prepared = prepare_lines(raw)
    checks = [(f"missing_{c}", F.col(c).isNotNull()) for c in required_columns(keep_missing_department)]
    checks += list(range_rules().items())
    valid = required_valid(required_columns(keep_missing_department)) & range_valid()
    counts = prepared.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in checks],
        F.count_if(~valid).alias("any_rule"),
    )
    names = [name for name, _ in checks] + ["any_rule"]
    cells = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failed_lines")) for n in names])
    out = counts.select(F.col("__rows"), F.inline(cells))
    return out.select(
        "rule", "failed_lines", safe_ratio(F.col("failed_lines"), F.col("__rows")).alias("failed_rate")
    )


def conform_fact(clean: DataFrame, keep=()) -> DataFrame:
    """Select the sixteen fact columns in table order with the fact types.

    The boolean flag becomes 1 or 0; NULL gap and eval_set stay NULL.
    Columns named in ``keep`` follow unchanged.
    """
    cols = []
    for field in FACT_SCHEMA.fields:
        c = F.col(field.name)
        if field.name == GAP_MISSING_FLAG:
            c = F.when(c, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return clean.select(*cols, *keep)


# DuckDB statements over a view named ``order_lines`` stating the same
# results, used by the tests.  ``trim(x, ' ')`` removes spaces only.

def typed_sql(keep=()) -> str:
    """The typed lines (plus ``keep`` columns) as a DuckDB statement."""
    extra = "".join(f", {k}" for k in keep)
    return f"""
SELECT TRY_CAST(order_id AS INTEGER) AS order_id, TRY_CAST(user_id AS INTEGER) AS user_id,
       TRY_CAST(order_number AS INTEGER) AS order_number, TRY_CAST(order_dow AS INTEGER) AS order_dow,
       TRY_CAST(order_hour_of_day AS INTEGER) AS order_hour_of_day,
       TRY_CAST(days_since_prior_order AS FLOAT) AS days_since_prior_order, eval_set,
       TRY_CAST(product_id AS INTEGER) AS product_id, product_name, TRY_CAST(aisle_id AS INTEGER) AS aisle_id,
       aisle, TRY_CAST(department_id AS INTEGER) AS department_id, department,
       TRY_CAST(add_to_cart_order AS INTEGER) AS add_to_cart_order, TRY_CAST(reordered AS INTEGER) AS reordered{extra}
FROM order_lines
"""


def prepared_sql(keep=()) -> str:
    """Typed, flagged lines with the department sentinel nulled, as a DuckDB statement."""
    return f"""
SELECT * REPLACE (CASE WHEN lower(trim(department, ' ')) = 'missing' THEN NULL ELSE department END AS department)
FROM (SELECT *, days_since_prior_order IS NULL AS is_days_since_prior_order_missing FROM ({typed_sql(keep)}))
"""


_TYPED_SQL = typed_sql()

CAST_TYPES_SQL = _TYPED_SQL

FLAG_MISSING_GAP_SQL = f"""
SELECT *, days_since_prior_order IS NULL AS is_days_since_prior_order_missing FROM ({_TYPED_SQL})
"""

SENTINEL_TO_NULL_SQL = f"""
SELECT * REPLACE (CASE WHEN lower(trim(department, ' ')) = 'missing' THEN NULL ELSE department END AS department)
FROM ({_TYPED_SQL})
"""

_PREPARED_SQL = prepared_sql()

_REQUIRED_SQL = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS)
_REQUIRED_KEEP_DEPARTMENT_SQL = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_COLUMNS if c != "department")
_RANGE_SQL = """coalesce(order_number >= 1, false) AND coalesce(order_dow BETWEEN 0 AND 6, false)
 AND coalesce(order_hour_of_day BETWEEN 0 AND 23, false) AND coalesce(add_to_cart_order >= 1, false)
 AND coalesce(reordered IN (0, 1), false)
 AND (days_since_prior_order IS NULL OR (NOT isnan(days_since_prior_order) AND days_since_prior_order BETWEEN 0 AND 30))"""

REQUIRED_VALID_SQL = f"SELECT *, ({_REQUIRED_SQL}) AS required_valid FROM ({_PREPARED_SQL})"
RANGE_VALID_SQL = f"SELECT *, ({_RANGE_SQL}) AS range_valid FROM ({_PREPARED_SQL})"
CLEAN_ROWS_SQL = f"SELECT * FROM ({_PREPARED_SQL}) WHERE ({_REQUIRED_SQL}) AND ({_RANGE_SQL})"
CLEAN_ROWS_KEEP_MISSING_DEPARTMENT_SQL = (
    f"SELECT * FROM ({_PREPARED_SQL}) WHERE ({_REQUIRED_KEEP_DEPARTMENT_SQL}) AND ({_RANGE_SQL})"
)
REJECTED_ROWS_SQL = f"SELECT * FROM ({_PREPARED_SQL}) WHERE NOT (({_REQUIRED_SQL}) AND ({_RANGE_SQL}))"
# The never-NULL verdict of one prepared line, as a DuckDB condition.
VALID_LINE_SQL = f"(({_REQUIRED_SQL}) AND ({_RANGE_SQL}))"
CONFORM_FACT_SQL = f"""
SELECT * REPLACE (CAST(CASE WHEN is_days_since_prior_order_missing THEN 1 ELSE 0 END AS TINYINT)
                  AS is_days_since_prior_order_missing)
FROM ({CLEAN_ROWS_SQL})
"""
STAGE_COUNTS_SQL = f"""
SELECT CAST((SELECT count(*) FROM order_lines) AS BIGINT) AS raw_rows,
       CAST((SELECT count(*) FROM ({CLEAN_ROWS_SQL})) AS BIGINT) AS clean_rows,
       CAST((SELECT count(*) FROM ({REJECTED_ROWS_SQL})) AS BIGINT) AS rejected_rows,
       CAST((SELECT count(*) FROM ({CLEAN_ROWS_SQL})) AS BIGINT) AS loaded_rows
"""

_RULE_SQL = [(f"missing_{c}", f"{c} IS NOT NULL") for c in REQUIRED_COLUMNS] + [
    ("order_number_at_least_1", "coalesce(order_number >= 1, false)"),
    ("order_dow_0_to_6", "coalesce(order_dow BETWEEN 0 AND 6, false)"),
    ("order_hour_0_to_23", "coalesce(order_hour_of_day BETWEEN 0 AND 23, false)"),
    ("add_to_cart_order_at_least_1", "coalesce(add_to_cart_order >= 1, false)"),
    ("reordered_0_or_1", "coalesce(reordered IN (0, 1), false)"),
    ("gap_null_or_0_to_30", "(days_since_prior_order IS NULL OR (NOT isnan(days_since_prior_order) "
                            "AND days_since_prior_order BETWEEN 0 AND 30))"),
    ("any_rule", f"(({_REQUIRED_SQL}) AND ({_RANGE_SQL}))"),
]

REJECTION_REASONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE NOT {cond}) AS BIGINT) AS failed_lines, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE NOT {cond}) / count(*) END AS failed_rate "
    f"FROM ({_PREPARED_SQL})"
    for name, cond in _RULE_SQL
)
