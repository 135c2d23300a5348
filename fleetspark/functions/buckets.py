"""Fixed histogram buckets shared by the admin reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating buckets, best first: (lower bound, label); anything lower is 'Below 3.0'.
RATING_BUCKETS = [(4.5, "4.5-5.0"), (4.0, "4.0-4.4"), (3.5, "3.5-3.9"), (3.0, "3.0-3.4")]
RATING_BELOW = "Below 3.0"

# Rental length buckets by calendar days, shortest first: (upper bound inclusive, label).
DURATION_BUCKETS = [(1, "1 day"), (3, "2-3 days"), (7, "4-7 days")]
DURATION_ABOVE = "7+ days"


def rating_bucket(rating: Column) -> tuple[Column, Column]:
    """(label, ordinal) of a rating; ordinal 0 is the best bucket."""
    label, ordinal = F.lit(RATING_BELOW), F.lit(len(RATING_BUCKETS))
    for i, (low, name) in reversed(list(enumerate(RATING_BUCKETS))):
        hit = rating >= F.lit(low).cast("decimal(2,1)")
        label = F.when(hit, F.lit(name)).otherwise(label)
        ordinal = F.when(hit, F.lit(i)).otherwise(ordinal)
    return label, ordinal


def duration_bucket(days: Column) -> tuple[Column, Column]:
    """(label, ordinal) of a day count; ordinal 0 is the shortest bucket."""
    label, ordinal = F.lit(DURATION_ABOVE), F.lit(len(DURATION_BUCKETS))
    for i, (high, name) in reversed(list(enumerate(DURATION_BUCKETS))):
        hit = days <= F.lit(high)
        label = F.when(hit, F.lit(name)).otherwise(label)
        ordinal = F.when(hit, F.lit(i)).otherwise(ordinal)
    return label, ordinal
