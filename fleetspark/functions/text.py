"""Text predicates and clean-up with the marketplace's comparison rules.

Two rules coexist. Lookups and groupings that the relational store performed ignore letter case: compare
and group on ``lower`` and label a group by its smallest spelling. Checks done in application code are
exact and treat NULL as an ordinary unequal value: compare with ``eq_exact``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode-aware white space, as stripped by the form handlers.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    t = strip(c)
    return F.when(F.length(t) > 0, t)


def eq_exact(c: Column, value: str) -> Column:
    """Exact, case-sensitive equality that is false (never NULL) for a NULL value."""
    return F.coalesce(c == F.lit(value), F.lit(False))


def eq_ci(c: Column, value: str) -> Column:
    """Equality ignoring letter case; false for NULL."""
    return F.coalesce(F.lower(c) == F.lit(value.lower()), F.lit(False))


def contains_ci(c: Column, pattern: str) -> Column:
    """Substring match ignoring case, where ``%`` and ``_`` in the argument stay wildcards.

    A backslash escapes a wildcard or another backslash; before anything else it stands for itself."""
    pattern = re.sub(r"\\[%_\\]|\\", lambda m: m[0] if len(m[0]) == 2 else "\\\\", pattern)
    return F.coalesce(c.ilike("%" + pattern + "%"), F.lit(False))


def given(value) -> bool:
    """An optional filter argument counts as given unless it is None or an empty string (0 counts)."""
    return value is not None and value != ""


def count_by_ci(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Counts per value ignoring case. Each group is labelled by its smallest original spelling in binary
    order; NULL is a group of its own. Partial aggregation runs before the shuffle."""
    return (
        df.groupBy(F.lower(F.col(column)).alias("_k"))
        .agg(F.min(column).alias(column), F.count(F.lit(1)).alias(count_name))
        .drop("_k")
    )
