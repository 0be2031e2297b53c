"""Higher-order array expressions over order items and course items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def items_where(items: str, field: str, predicate) -> Column:
    """Keep, in order, the elements whose ``field`` passes ``predicate``.

    A NULL field makes the predicate NULL, which ``filter`` treats as false, so
    such elements are dropped. An empty array stays empty, NULL stays NULL.
    """
    return F.filter(F.col(items), lambda x: predicate(x[field]))


def discounted(items: str, field: str, keep_ratio: float) -> Column:
    """``field * keep_ratio`` of every element, truncated toward zero to INT."""
    return F.transform(F.col(items), lambda x: (x[field] * F.lit(keep_ratio)).cast("int"))


def field_values(items: str, field: str) -> Column:
    """The array of one field of an array of structs, in element order."""
    return F.col(items)[field]
