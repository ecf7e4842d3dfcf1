"""Column expressions shared by the operators."""

from basketlake.functions.casting import safe_bigint, safe_double, safe_float, safe_int
from basketlake.functions.rules import (
    REQUIRED_COLUMNS,
    all_of,
    department_sentinel_to_null,
    range_rules,
    range_valid,
    required_valid,
)
from basketlake.functions.stats import pct, round_half_even, safe_ratio
from basketlake.functions.segments import SEGMENT_LABELS, loyalty_segment

__all__ = [
    "REQUIRED_COLUMNS",
    "SEGMENT_LABELS",
    "all_of",
    "department_sentinel_to_null",
    "loyalty_segment",
    "pct",
    "range_rules",
    "range_valid",
    "required_valid",
    "round_half_even",
    "safe_bigint",
    "safe_double",
    "safe_float",
    "safe_int",
    "safe_ratio",
]
