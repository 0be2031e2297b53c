"""Reshaping nested order data: exploding items, per-key sets, pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_items(df: DataFrame, items: str, alias: str, keep: list[str]) -> DataFrame:
    """One row per array element; empty and NULL arrays give no row."""
    return df.select(*keep, F.explode(items).alias(alias))


def sorted_set(col) -> F.Column:
    """Distinct non-NULL values of a group as a sorted array (stable output)."""
    return F.sort_array(F.collect_set(col))


def pivot_sum(df: DataFrame, key: str, pivot_col: str, values: list[str],
              measure: str) -> DataFrame:
    """One row per ``key``, one column per listed value with the sum of ``measure``.

    Listing the values up front saves the job that would otherwise find them,
    and Spark plans the pivot as a single partial-then-final aggregation.
    """
    return df.groupBy(key).pivot(pivot_col, values).agg(F.sum(measure))
