"""Customer loyalty segments from a user's highest order number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels, exact text, for highest order_number 1, 2-5, 6-15 and 16+.
SEGMENT_NEW = "New (1 order)"
SEGMENT_RETURNING = "Returning (2-5 orders)"
SEGMENT_REGULAR = "Regular (6-15 orders)"
SEGMENT_LOYAL = "Loyal (16+ orders)"
SEGMENT_LABELS = [SEGMENT_NEW, SEGMENT_RETURNING, SEGMENT_REGULAR, SEGMENT_LOYAL]


def loyalty_segment(max_order_number: Column) -> Column:
    """Segment label; anything not 1 to 15 (validation removes NULL and <1) is Loyal."""
    m = max_order_number
    return (
        F.when(m == 1, SEGMENT_NEW)
        .when(m.between(2, 5), SEGMENT_RETURNING)
        .when(m.between(6, 15), SEGMENT_REGULAR)
        .otherwise(SEGMENT_LOYAL)
    )
