"""Distinct set operations over whole rows, nested arrays included.

Rows are tagged with their side, united and grouped once by all columns. The
grouping aggregates partially before its only shuffle, so a row repeated in a
third of the input collapses inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _in_first(a: DataFrame, b: DataFrame, in_second: bool) -> DataFrame:
    """The distinct rows of ``a`` that ``b`` has too, or those that it lacks."""
    both = (a.withColumn("__second", F.lit(0))
            .unionByName(b.select(*a.columns).withColumn("__second", F.lit(1))))
    return (both.groupBy(*a.columns).agg(F.min("__second").alias("__low"), F.max("__second").alias("__high"))
            .where((F.col("__low") == 0) & (F.col("__high") == int(in_second))).select(*a.columns))


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in either input, once (SQL ``UNION``)."""
    return a.unionByName(b).distinct()


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in both inputs, once (SQL ``INTERSECT``); NULL equals NULL."""
    return _in_first(a, b, True)


def set_minus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` found nowhere in ``b``, once (SQL ``MINUS``); NULL equals NULL."""
    return _in_first(a, b, False)
