"""Distributed row numbering (the DataFrame form of ``zipWithIndex``).

A global ``row_number()`` window moves every row into one task. Here each
partition numbers its own rows and only a per-partition row count (one row per
partition, a bounded size) is combined, so the work stays spread out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_row_index(df: DataFrame, order: list[str] | None = None,
                   name: str = "row_index") -> DataFrame:
    """``df`` plus a 0-based ``name`` column numbering rows consecutively.

    With ``order`` the rows are numbered in that sort order (a range-partitioned
    distributed sort); without it, in the input's own order (file and row order
    of a fresh scan). The tagged rows are checkpointed to the session's
    checkpoint folder, so both passes over them see the same partitioning even
    if executors are lost and tasks are retried.
    """
    checkpoint_root(df.sparkSession)
    base = df.orderBy(*order) if order else df
    tagged = base.withColumn("__mono", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("__mono"), _PART_BITS)
    counts = (tagged.groupBy(part.alias("__part"))
              .agg(F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first")))
    offsets = counts.select(
        "__part", "__first",
        (F.sum("__n").over(Window.orderBy("__part")
                           .rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n"))
        .alias("__offset"))
    joined = tagged.join(F.broadcast(offsets), part == offsets["__part"], "inner")
    return joined.select(*df.columns, (F.col("__offset") + F.col("__mono") - F.col("__first"))
                         .alias(name))


def even_batches(index_col: str, total: int, batches: int) -> F.Column:
    """0-based batch of a row index when ``total`` rows are cut into ``batches``
    consecutive batches of equal size, earlier batches taking the remainder."""
    q, r = divmod(total, batches)
    idx = F.col(index_col)
    head = r * (q + 1)
    if q == 0:
        return F.floor(idx / F.lit(q + 1)).cast("int")
    return (F.when(idx < head, F.floor(idx / F.lit(q + 1)))
            .otherwise(F.lit(r) + F.floor((idx - F.lit(head)) / F.lit(q))).cast("int"))
