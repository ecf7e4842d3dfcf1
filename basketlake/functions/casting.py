"""Casts that never fail.

Spark 4 runs with ANSI mode on, where a bad value makes a plain ``cast``
throw.  Landed data is dirty, so every conversion here is a ``try_cast``:
a value that cannot be represented becomes NULL instead of failing the job
or wrapping around.  Text goes through double first, so that ``"12.9"``
truncates toward zero like the number 12.9 does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_text(c: Column) -> Column:
    """Text that is a plain decimal number, else NULL: casts also take ``"14d"`` and ``"Infinity"``."""
    return F.when(c.rlike(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"), c)


def _is_text(dtype: T.DataType | None) -> bool:
    return dtype is None or isinstance(dtype, T.StringType)


def _integral(c: Column, target: str, source: T.DataType | None) -> Column:
    if _is_text(source):
        # Exact for integer text (no precision lost through double), else
        # truncated toward zero through double: "12.9" -> 12, "abc" -> NULL.
        return F.coalesce(c.try_cast(target), c.try_cast("double").try_cast(target))
    return c.try_cast(target)


def safe_int(c: Column, source: T.DataType | None = None) -> Column:
    """32-bit int; NULL for overflow (4294967297), NaN or unparseable text."""
    return _integral(c, "int", source)


def safe_bigint(c: Column, source: T.DataType | None = None) -> Column:
    """64-bit int; NULL for overflow, NaN or unparseable text."""
    return _integral(c, "bigint", source)


def safe_float(c: Column, source: T.DataType | None = None) -> Column:
    """32-bit float; NaN stays NaN, unparseable text becomes NULL."""
    if _is_text(source):
        return c.try_cast("double").try_cast("float")
    return c.try_cast("float")


def safe_double(c: Column, source: T.DataType | None = None) -> Column:
    """Double; NaN stays NaN, unparseable text becomes NULL."""
    return c.try_cast("double")
