"""Numeric helpers: ratios and half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round a double half to even at ``places`` decimals.

    Spark's ``round`` rounds half up (1 of 32 = 3.125 % would give 3.13);
    ``rint`` rounds the scaled double to the nearest even integer, which
    gives 3.12.
    """
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """``part * 100 / whole`` as a double, rounded half to even."""
    return round_half_even(part.cast("double") * F.lit(100.0) / whole.cast("double"), places)


def safe_ratio(a: Column, b: Column) -> Column:
    """``a / b`` as a double, 0 when ``b`` is 0 or NULL."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
