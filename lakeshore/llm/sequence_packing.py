"""Best-fit packing of documents into training sequences, with conflicts.

Bins are kept in the order of the room they have left. A piece looks from the
smallest room that holds it upwards until a bin is compatible: it may not hold
a piece of the same duplicate cluster, and only so many of one source. Each bin
carries bitmaps of its clusters and sources for this test.

A source may have ``per_source`` pieces in a bin, or ``ABOVE_AVERAGE`` times what
it has in a full bin on average if that is more. So small sources are spread out,
and one that makes up much of the text still fills its bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import as_bytes, map_text, stored, word_bounds

ABOVE_AVERAGE = 4


def best_fit(pieces: list[tuple[int, object, object]], capacity: int, per_source: int
             ) -> list[tuple[int, int]]:
    """(bin, offset) for each (length, source, cluster), longest pieces first."""
    least_bins = max(1, -(-sum(p[0] for p in pieces) // capacity))
    lanes, width = {}, 0
    for s, n in Counter(p[1] for p in pieces).items():
        most = max(per_source, -(-ABOVE_AVERAGE * n // least_bins))
        lanes[s] = width, (1 << most) - 1
        width += most
    often = Counter(p[2] for p in pieces if p[2] is not None)
    bits = {c: 1 << i for i, c in enumerate(c for c, n in often.items() if n > 1)}
    rooms: list[tuple[int, int]] = []
    source_bits, cluster_bits, out = [], [], [(0, 0)] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: (-pieces[i][0], i)):
        length, source, cluster = pieces[i]
        (lane, full), cluster = lanes[source], bits.get(cluster, 0)
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and (cluster_bits[rooms[at][1]] & cluster
                                   or source_bits[rooms[at][1]] >> lane & full == full):
            at += 1
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:
            room, b = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        out[i] = b, capacity - room
        used = source_bits[b] >> lane & full
        source_bits[b] |= (used + 1 & ~used) << lane
        cluster_bits[b] |= cluster
        if room > length:
            insort(rooms, (room - length, b))
    return out


def count_words(texts: list[bytes | None]) -> dict[str, list[int]]:
    """How many words each text has."""
    return {"words": [len(word_bounds(as_bytes(text))[0]) for text in texts]}


def consecutive_shards(places: DataFrame, rows: int) -> DataFrame:
    """(at, shard) for each value of ``place``: ranges of places with about ``rows`` rows each.

    Counts are added up within stretches of places, and the stretches' sums once more.
    """
    counted = places.groupBy("place").agg(F.count(F.lit(1)).alias("n")).select(
        "place", "n", F.floor(F.col("place") / 10000).alias("stretch"))
    counted = stored(counted, "places")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.groupBy("stretch").agg(F.sum("n").alias("sum")).select(
        "stretch", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    return stored(counted.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
                  .join(before, "stretch")
                  .select(F.col("place").alias("at"),
                          F.floor((F.col("before") + F.col("inside")) / rows).alias("shard")), "shards")


def pack_documents(documents: DataFrame, capacity: int = 2048, per_source: int = 3,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   cluster_col: str | None = None, place_col: str | None = None,
                   with_text: bool = False, shard_rows: int = 4000,
                   clusters: DataFrame | None = None) -> DataFrame:
    """One row for each piece of a document and its place in a sequence.

    Columns: ``sequence_id``, ``offset`` and ``n_words`` in the sequence, the id,
    ``source``, ``first_word`` in the document and, on request, the piece's
    ``text``. Sequences hold ``capacity`` words. Longer documents are cut into
    full pieces and a rest; nothing is dropped but texts without words. The
    cluster is given by ``cluster_col``, or by ``clusters`` with one row for each
    ``id`` and its ``cluster``; where both are null or missing, equal texts are a
    cluster. ``per_source`` pieces of a source share a sequence, more where the
    source makes up much of the text. Shards of about
    ``shard_rows`` documents are packed independently. With ``place_col``, whole
    numbers from 0, shards are consecutive ranges of places and ``sequence_id``
    rises with them; otherwise documents are dealt into shards by hash.
    """
    text = F.col(f"`{text_col}`")
    cluster = F.xxhash64(text)
    if cluster_col is not None:
        given = F.col(f"`{cluster_col}`")
        cluster = F.when(given.isNull(), cluster).otherwise(F.xxhash64(given))
    sized = map_text(documents.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{source_col}`").cast("string").alias("source"),
        cluster.alias("cluster"),
        (F.lit(0) if place_col is None else F.col(f"`{place_col}`")).cast("long").alias("place"),
        *([text.alias("text")] if with_text else []), text.alias("counted")),
        "counted", "words long", count_words).where("words > 0")
    if clusters is not None:
        # Joined after words are counted, so that whole texts are not exchanged.
        given = F.when(F.col("given").isNotNull(), F.xxhash64("given"))
        sized = (sized.join(clusters.select(F.col("id").alias("of"), F.col("cluster").alias("given")),
                            F.col("id") == F.col("of"), "left")
                 .withColumn("cluster", F.coalesce(given, "cluster")).drop("of", "given"))
    if place_col is None:
        shards = max(1, -(-documents.count() // shard_rows))
        sized = sized.withColumn("shard", F.pmod(F.xxhash64("id", "cluster"), F.lit(shards)))
    else:
        ranges = consecutive_shards(sized.select("place"), shard_rows)
        sized = sized.join(ranges, F.col("place") == F.col("at")).drop("at")

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["words", "id", "cluster"], ascending=[False, True, True])
        texts = rows["text"] if with_text else [None] * len(rows)
        out, pieces, places = [], [], []
        for doc, source, cluster, words, place, text in zip(rows["id"], rows["source"], rows["cluster"],
                                                            rows["words"], rows["place"], texts):
            data = text.encode() if with_text else b""
            starts, ends = word_bounds(as_bytes(data))
            for first in range(0, words, capacity):
                n = min(capacity, words - first)
                pieces.append((n, source, cluster))
                places.append(place)
                out.append((doc, source, first, n, *([data[starts[first]:ends[first + n - 1]].decode()]
                                                     if with_text else [])))
        shard = int(rows["shard"].iloc[0])
        bins = best_fit(pieces, capacity, per_source)
        number = (pd.Series(places).groupby([b for b, _ in bins]).mean().rank(method="first")
                  .astype(int) - 1).tolist()
        return pd.DataFrame([(shard << 32 | number[b], offset, n, None if pd.isna(doc) else int(doc), source,
                              first, *text)
                             for (b, offset), (doc, source, first, n, *text)
                             in zip(bins, out)], columns=names).astype(
                                 {id_col: "Int64"})

    names = ["sequence_id", "offset", "n_words", id_col, "source", "first_word"] + ["text"] * with_text
    schema = (f"sequence_id long, offset long, n_words long, `{id_col}` long, source string, "
              "first_word long" + ", text string" * with_text)
    return sized.groupBy("shard").applyInPandas(pack, schema)
