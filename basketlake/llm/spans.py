"""Marked stretches of a text: ``start, kind, end`` in code points, end exclusive.

``kind`` is the position in an operator's list of kind names, so sorting spans
orders them by start, then by kind as listed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,kind:int,end:int>>"


def span_text(spans: Column, kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order; empty text if there are none."""
    names = F.array(*[F.lit(name) for name in kinds])
    each = F.transform(
        spans,
        lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")
        ),
    )
    return F.array_join(each, ",")


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def merge(first: Column, second: Column) -> Column:
    """Both lists as one in span order; a NULL list counts as empty and equal spans appear once."""
    none = F.array().cast(SPANS)
    return F.array_sort(F.array_distinct(F.concat(F.coalesce(first, none), F.coalesce(second, none))))


def text_key(text: Column) -> Column:
    """Key of a text: what is found in a text depends on nothing else, so copies share one key."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))
