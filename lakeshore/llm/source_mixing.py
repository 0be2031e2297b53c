"""Interleaving sources to target weights with Pfair scheduling.

A source's documents are cut into blocks of equal numbers of words. With weight
w, its j-th block is released when the ideal mixture reaches (j - 1) / w and is
due when it reaches j / w. Taking the released block with the earliest deadline
keeps every source within one block of its ideal share at any point.

Weights are whole parts of a period, at whose end every source has exactly its
share. The order is therefore worked out for one period, and again for the few
periods in which sources run out; the others then share the room by their
weights. These tables depend on the weights alone, not on the number of blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 2000


def order_of_blocks(parts: list[int], blocks: list[int]) -> list[tuple[int, int]]:
    """(source, block) in the order of one period; ``blocks``: what each source still has."""
    waiting = []
    for i, part in enumerate(parts):
        for j in range(1, min(part, blocks[i]) + 1):
            ideal = [sum(min(min(p, b) * part, p * k) for p, b in zip(parts, blocks)) for k in (j - 1, j)]
            waiting.append((ideal[0] // part, -(-ideal[1] // part), i, j - 1))
    waiting.sort()
    ready, order, at = [], [], 0
    for slot in range(len(waiting)):
        while at < len(waiting) and waiting[at][0] <= slot:
            heapq.heappush(ready, waiting[at][1:])
            at += 1
        _, source, block = heapq.heappop(ready)
        order.append((source, block))
    return order


def schedule(parts: list[int], blocks: list[int]) -> list[tuple[int, int, int, int, int, int, int]]:
    """(source, block in period, first period, last period, first slot, period's length, slot in it)."""
    ends = sorted({x for p, b in zip(parts, blocks) for x in (b // p, -(-b // p))} | {0})
    out, start = [], 0
    for first, last in zip(ends, ends[1:]):
        order = order_of_blocks(parts, [max(0, b - first * p) for p, b in zip(parts, blocks)])
        out += [(s, k, first, last - 1, start, len(order), slot) for slot, (s, k) in enumerate(order)]
        start += (last - first) * len(order)
    return out


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = 16384, period: int = 200, bucket_rows: int = 1000) -> DataFrame:
    """``documents`` with struct column ``mix``: words, block, slot and offset.

    Sorting by ``mix.slot`` and ``mix.offset`` gives the mixture. Without
    ``weights`` each source weighs the square root of its words. A weight is
    rounded to whole parts of ``period``, one at least; sources that ``weights``
    leaves out get one part. Every row is returned. Documents without words take
    no room. Null is a source of its own.
    """
    spark = documents.sparkSession
    rows = documents.select(F.struct("*").alias("row"))
    sized = rows.select("row", F.col(f"row.`{source_col}`").cast("string").alias("source"),
                        F.xxhash64(f"row.`{id_col}`").alias("order"),
                        F.coalesce(F.regexp_count(f"row.`{text_col}`", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("words"))
    light = stored(sized.select("source", "order", "words"), "word-counts")
    totals = light.groupBy("source").agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("n")
                                         ).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them first")
    totals.sort(key=lambda r: (r.source is not None, r.source))
    wanted = [math.sqrt(r.words) if weights is None else weights.get(r.source, 0) for r in totals]
    whole = sum(wanted) or 1
    parts = [max(1, round(period * w / whole)) for w in wanted]
    blocks = [r.words // block_words + 1 for r in totals]
    plan = F.broadcast(spark.createDataFrame(
        [(totals[s].source, *rest) for s, *rest in schedule(parts, blocks)],
        "source string, place long, first long, last long, start long, length long, slot long"))
    sources = F.broadcast(spark.createDataFrame(
        [(r.source, p, -(-r.n // bucket_rows)) for r, p in zip(totals, parts)],
        "source string, part long, buckets long"))

    def bucketed(df):
        return (df.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                .drop("of").withColumn("bucket", F.pmod("order", "buckets")))

    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(bucketed(light).groupBy("source", "bucket").agg(F.sum("words").alias("sum"))
                     .select(F.col("source").alias("of"), F.col("bucket").alias("b"),
                             F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before")), "offsets")
    inside = (Window.partitionBy("source", "bucket").orderBy("order", "words")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (bucketed(sized).withColumn("inside", F.coalesce(F.sum("words").over(inside), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("b")))
              .withColumn("at", F.col("before") + F.col("inside"))
              .withColumn("block", F.floor(F.col("at") / block_words))
              .withColumn("turn", F.floor(F.col("block") / F.col("part"))))
    p = plan.select(*(F.col(c).alias(f"p_{c}") for c in plan.columns))
    slot = F.col("p_start") + (F.col("turn") - F.col("p_first")) * F.col("p_length") + F.col("p_slot")
    return (placed.join(p, F.col("source").eqNullSafe(F.col("p_source"))
                        & (F.col("block") % F.col("part") == F.col("p_place"))
                        & F.col("turn").between(F.col("p_first"), F.col("p_last")))
            .select("row", F.struct("words", "block", slot.alias("slot"),
                                    (F.col("at") % block_words).alias("offset")).alias("mix")))
