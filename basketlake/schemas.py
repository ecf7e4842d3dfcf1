"""Schemas of every dataset the pipeline reads or writes.

An order line is one product in one order, with the order's and the
product's attributes repeated on it.  The same fifteen fields appear in
three typings: raw (as landed), clean (validated) and fact (warehouse).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order-level fields, in table order.
ORDER_FIELDS = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "eval_set",
]

# Product-level and line-level fields, in table order.
PRODUCT_FIELDS = [
    "product_id",
    "product_name",
    "aisle_id",
    "aisle",
    "department_id",
    "department",
    "add_to_cart_order",
    "reordered",
]

LINE_FIELDS = ORDER_FIELDS + PRODUCT_FIELDS

GAP = "days_since_prior_order"
GAP_MISSING_FLAG = "is_days_since_prior_order_missing"
BATCH_ID = "batch_id"

STRING_FIELDS = {"eval_set", "product_name", "aisle", "department"}
INTEGER_FIELDS = [c for c in LINE_FIELDS if c not in STRING_FIELDS and c != GAP]


def _line_schema(int_type: T.DataType, gap_type: T.DataType) -> list[T.StructField]:
    fields = []
    for name in LINE_FIELDS:
        if name in STRING_FIELDS:
            dtype: T.DataType = T.StringType()
        elif name == GAP:
            dtype = gap_type
        else:
            dtype = int_type
        fields.append(T.StructField(name, dtype, True))
    return fields


# Raw zone: 64-bit integers, double gap, strings; every column nullable.
RAW_LINE_SCHEMA = T.StructType(_line_schema(T.LongType(), T.DoubleType()))
RAW_SCHEMA = T.StructType(RAW_LINE_SCHEMA.fields + [T.StructField(BATCH_ID, T.StringType(), True)])

# Typed lines before validation (no flag yet).
TYPED_LINE_SCHEMA = T.StructType(_line_schema(T.IntegerType(), T.FloatType()))

# Clean and rejected zones: typed lines plus the boolean gap flag.
CLEAN_SCHEMA = T.StructType(
    TYPED_LINE_SCHEMA.fields + [T.StructField(GAP_MISSING_FLAG, T.BooleanType(), True)]
)

# Warehouse fact table: the clean columns with the flag stored as 0/1.
FACT_SCHEMA = T.StructType(
    TYPED_LINE_SCHEMA.fields + [T.StructField(GAP_MISSING_FLAG, T.ByteType(), True)]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Landed documents as stored in the landing table.
PAYLOAD_ROW_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Parse schema for a document body.  Every leaf is read as text so that a
# number arriving as "14", 12.9 or "abc" never fails the parse; leaves are
# converted afterwards with safe casts.
_PRODUCT_TEXT = T.StructType([T.StructField(c, T.StringType(), True) for c in PRODUCT_FIELDS])
_ORDER_TEXT = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ORDER_FIELDS]
    + [T.StructField("products", T.ArrayType(_PRODUCT_TEXT, True), True)]
)
PAYLOAD_BODY_SCHEMA = T.StructType([T.StructField("orders", T.ArrayType(_ORDER_TEXT, True), True)])

# Nested batches already parsed to structs, with raw leaf types.
_PRODUCT_STRUCT = T.StructType(
    [f for f in RAW_LINE_SCHEMA.fields if f.name in PRODUCT_FIELDS]
)
_ORDER_STRUCT = T.StructType(
    [f for f in RAW_LINE_SCHEMA.fields if f.name in ORDER_FIELDS]
    + [T.StructField("products", T.ArrayType(_PRODUCT_STRUCT, True), True)]
)
BATCHES_SCHEMA = T.StructType(
    [
        T.StructField(BATCH_ID, T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("orders", T.ArrayType(_ORDER_STRUCT, True), True),
    ]
)
