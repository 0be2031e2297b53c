"""Nearest neighbours by largest inner product over several Hilbert curves.

Vectors are projected to a few dimensions in several random ways, shifted, and
ordered along a Hilbert curve in each. A curve's order is cut into blocks of
equal size, and a query is compared with the blocks around its own. How many
blocks are needed depends on the data: it is measured on a bounded sample of
vectors whose true neighbours are found by comparing them with all rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import stored
from lakeshore.operators.ordering import with_row_index

PROJECTED, BITS = 6, 8


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of whole numbers below ``2**bits`` on the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(n):
            high = (x[i] >> b & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _compare(queries: np.ndarray, query_ids, rows: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    out = []
    for i in range(0, len(queries), 256):
        for q, scores in zip(query_ids[i:i + 256], queries[i:i + 256] @ rows.T):
            best = _best(scores, ids, k)
            out.append(pd.DataFrame({"query": q, "found": ids[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query": [], "found": []}, dtype="int64")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", curves: int = 4, block_rows: int = 8192,
            sample: int = 64, recall: float = 0.97, seed: int = 5) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest rows of each query row but itself.

    Scores are inner products in double precision; ties go to the smaller id.
    Vectors that are null, zero or hold a null, NaN or infinite component, and
    rows without an id, take no part. Equal vectors are searched once; of a
    vector's ids the smallest ``k + 1`` can be among the nearest. Rows that
    repeat an id and vector count once. The blocks compared reach far enough for
    ``recall`` of the true neighbours of ``sample`` vectors.
    """
    value = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double"))
    rows = (vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), value.alias("v"),
                           F.coalesce(is_query, F.lit(False)).alias("asked"))
            .where(F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
                   & F.exists("v", lambda x: x != 0)).dropDuplicates(["id", "v"]))
    rows = stored(rows, "vectors")
    first = Window.partitionBy("v").orderBy("id")
    members = stored(rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
                     .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "members")
    asked = stored(rows.where("asked").select("id", "v").join(members, "v")
                   .select(F.col("id").alias("query_id"), F.col("ids")[0].alias("query"), "v"), "asked")
    head = members.select(F.col("ids")[0].alias("id"), "v").limit(1).toArrow()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    if not head.num_rows:
        return empty.withColumnRenamed("id", id_col)
    size = len(head["v"][0])
    random = np.random.default_rng(seed)
    turns = random.normal(size=(curves, size, PROJECTED))
    shifts = random.uniform(0, 0.5, size=(curves, PROJECTED))

    def along(batches):
        for batch in batches:
            v = np.stack(batch["v"].to_numpy())
            v = v / np.linalg.norm(v, axis=1, keepdims=True)
            for c in range(curves):
                spread = np.tanh(v @ turns[c] / 2) / 3 + 0.5 + (shifts[c] - 0.25) / 2
                cells = np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1)
                yield pd.DataFrame({"curve": c, "key": hilbert_keys(cells, BITS), "id": batch["id"],
                                    "v": batch["v"]})

    distinct = members.select(F.col("ids")[0].alias("id"), "v")
    count = distinct.count()
    blocks = math.ceil(count / block_rows)
    placed = stored(with_row_index(distinct.mapInPandas(along, "curve int, key long, id long, v array<double>"),
                                   ["curve", "key", "id"])
                    .withColumn("block", F.floor(F.col("row_index") % count / block_rows).cast("int"))
                    .select("curve", "block", "id", "v"), "blocks")

    probe = distinct.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    probes, probe_ids = np.stack(probe["v"].to_numpy()), probe["id"].to_numpy()

    def against_all(batches):
        for batch in batches:
            v, ids = np.stack(batch["v"].to_numpy()), batch["id"].to_numpy()
            for q, i, scores in zip(probes, probe_ids, probes @ v.T):
                best = _best(scores, ids, k + 1)
                yield pd.DataFrame({"query": i, "found": ids[best], "score": scores[best]})

    top = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    true = (distinct.mapInPandas(against_all, "query long, found long, score double")
            .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= k + 1))
    at = placed.select("curve", "block", "id")
    apart = (true.join(at.toDF("curve", "from", "query"), "query")
             .join(at.toDF("curve", "to", "found"), ["curve", "found"])
             .groupBy("query", "found").agg(F.min(F.abs(F.col("from") - F.col("to"))).alias("apart")))
    reach = apart.agg(F.percentile("apart", F.lit(recall)).alias("r")).first().r
    reach = min(blocks, math.ceil(reach))

    wanted = placed.join(asked.select(F.col("query").alias("id")).distinct(), "id", "left_semi")
    sent = wanted.select("curve", F.explode(F.sequence(F.greatest(F.lit(0), F.col("block") - reach),
                                                       F.least(F.lit(blocks - 1), F.col("block") + reach)))
                         .alias("block"), "id", "v").toDF("curve", "block", "id", "v")

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query": [], "found": []}, dtype="int64")
        return _compare(np.stack(queries["v"].to_numpy()), queries["id"].to_numpy(),
                        np.stack(rows["v"].to_numpy()), rows["id"].to_numpy(), k + 1)

    near = stored(placed.groupBy("curve", "block").cogroup(sent.groupBy("curve", "block"))
                  .applyInPandas(search, "query long, found long").distinct(), "near")
    score = F.aggregate(F.zip_with("qv", "v", lambda a, b: a * b), F.lit(0.0), lambda x, y: x + y)
    scored = (near.join(distinct.toDF("query", "qv"), "query")
              .join(members.withColumn("found", F.col("ids")[0]), "found")
              .select("query", "ids", score.alias("score")))
    nearest_sets = (scored.withColumn("rank", F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0]))).where(F.col("rank") <= k + 1))
    each = (asked.select("query_id", "query").join(stored(nearest_sets, "nearest"), "query")
            .select("query_id", F.explode("ids").alias("id"), "score").where("id <> query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
