"""Near-duplicate documents: MinHash signatures joined through inverted lists.

1. Each text becomes its set of word shingles and a signature: the smallest
   hash of the set under each of ``COORDINATES`` hash functions. Documents with
   equal sets collapse into one representative.
2. Each signature value posts its document in an inverted list. Two sets that
   are 75 % alike agree in 18 of 24 values on average; ``MATCHES`` of them are
   asked for, which such a pair misses about once in 50,000 times.
3. A document whose shared values are fewer than that is skipped. For the
   others only the rarest values are posted (the prefix): two documents with
   enough collisions must meet in both prefixes, so the long lists of common
   passages are left out.
4. In each list every document is held against a few hubs. What this links
   needs no further pair. Documents of a list that are still in different
   components are paired by the rarest shingles of their full sets.
5. Every pair is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import map_text, powers, runs_of_words, stored, word_hashes
from lakeshore.llm.components import components

COORDINATES = 24
MATCHES = 9
HUBS = 16
_FACTORS = powers(0xD1342543DE82EF95, COORDINATES + 1)[1:]


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Distinct hashes of the runs of ``words`` words, ASCII letters in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    found = word_hashes((text or b"").lower())
    if not len(found):
        return found
    # Much quicker than np.unique on short arrays.
    runs = np.sort(runs_of_words(found, min(words, len(found))))
    return runs[np.append(True, runs[1:] != runs[:-1])]


def _signatures(words: int):
    def run(texts):
        sizes, keys, values = [], [], []
        for text in texts:
            found = shingle_set(text, words)
            sizes.append(len(found))
            if not len(found):
                keys.append(None)
                values.append(None)
                continue
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
            for i in range(0, len(found), 4096):
                part = _FACTORS[:, None] * found[i:i + 4096]
                part ^= part >> np.uint64(29)
                low = np.minimum(low, part.min(axis=1))
            values.append(low.view(np.int64))
        return {"n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
                "signature": pa.array(values, pa.list_(pa.int64()))}
    return run


def _sets(words: int):
    def run(texts):
        return {"shingles": pa.array([shingle_set(t, words).view(np.int64) for t in texts],
                                     pa.list_(pa.int64()))}
    return run


def _prefixes(signatures: DataFrame) -> DataFrame:
    """(id, signature, value) for the rarest values of documents that can have a partner."""
    posts = signatures.select("id", F.explode("signature").alias("value"))
    shared = stored(posts.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "values")
    able = (posts.join(shared, "value").groupBy("id")
            .agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("by_rarity"))
            .where(F.size("by_rarity") >= MATCHES)
            .select("id", F.slice("by_rarity", F.lit(1), F.size("by_rarity") - (MATCHES - 1))
                    .alias("prefix")))
    return stored(able.join(signatures, "id")
                  .select("id", "signature", F.explode("prefix.value").alias("value")),
                  "prefixes")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b")).alias("sum"))
            .where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b"))


def _to_hubs(posts: DataFrame) -> DataFrame:
    """Pairs of each document with the most similar one in each of ``HUBS`` groups of hubs.

    A list has one hub in each group, so the number of pairs follows the number
    of documents, however long the lists are.
    """
    hubs = stored(posts.groupBy("value", F.pmod(F.xxhash64("id"), F.lit(HUBS)).alias("group"))
                  .agg(F.min_by(F.struct("id", "signature"), F.xxhash64("id", "value")).alias("hub")),
                  "hubs")
    alike = F.size(F.array_intersect("signature", "hub.signature"))
    return (posts.join(hubs, "value").where((F.col("id") != F.col("hub.id")) & (alike >= MATCHES))
            .groupBy("id", "group")
            .agg(F.max_by("hub.id", F.struct(alike, -F.col("hub.id"))).alias("hub"))
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())


def _still_open(posts: DataFrame, reached: DataFrame) -> DataFrame:
    """(id, component) of documents that share a list with another component."""
    posts = stored(posts.join(reached, "id", "left")
                   .withColumn("component", F.coalesce("component", "id")), "posts")
    split = (posts.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("value"))
    return stored(posts.join(stored(split, "split"), "value").select("id", "component").distinct(),
                  "open")


def _rare_overlaps(sets: DataFrame, open_ids: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that may share ``percent`` of their union.

    With shingles in order of rarity, two such sets must meet within the first
    ``size - least overlap + 1`` of each. A document with enough shingles of its
    own has only those there and gets no pair. Nothing is lost by this.
    """
    part = F.lit(percent / 100)
    sized = stored(sets.join(open_ids, "id").select("id", "component", F.size("shingles").alias("size"),
                                                    F.explode("shingles").alias("shingle")), "shingle-posts")
    shared = stored(sized.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shingles")
    ranked = (sized.join(shared, "shingle").groupBy("id", "component", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
              .select("id", "component", "size", (F.col("size") - F.size("common")).alias("own"),
                      F.posexplode("common.shingle").alias("place", "shingle"))
              .withColumn("place", F.col("place") + F.col("own") + 1)
              .where(F.col("place") <= F.col("size") - F.ceil(part * F.col("size") - 1e-6) + 1))
    ranked = stored(ranked.drop("own"), "rare-shingles")
    a, b = ranked.alias("a"), ranked.alias("b")
    least = F.ceil(part / (1 + part) * (F.col("a.size") + F.col("b.size")) - 1e-6)
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
                   & (F.col("a.component") != F.col("b.component"))
                   & (F.col("a.place") <= F.col("a.size") - least + 1)
                   & (F.col("b.place") <= F.col("b.size") - least + 1))
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: its shingle count and the component of its links.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union. Columns: the id, ``n_shingles``, ``component_id`` (the smallest
    id reachable) and ``kept`` (the document has that id itself). Texts that are
    null or hold no word have no shingle and no link. A row without an id links
    with nothing, has a null component and is kept. Rows that repeat an id are
    one document with the links of all of them, and each comes back.
    """
    docs = documents.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                            F.col(f"`{text_col}`").alias("text"))
    found = stored(map_text(docs, "text", "n_shingles long, set_key binary, signature array<long>",
                            _signatures(words)), "signatures")
    usable = found.where("id is not null and set_key is not null")
    first = stored(usable.groupBy("set_key").agg(F.min("id").alias("first"),
                                                 F.count(F.lit(1)).alias("copies")), "sets")
    copies = (usable.select("id", "set_key").join(first.where("copies > 1"), "set_key")
              .select(F.col("first").alias("a"), F.col("id").alias("b")).where("a <> b"))
    alone = (usable.join(first, (usable.set_key == first.set_key) & (usable.id == first["first"]))
             .select("id", "signature").dropDuplicates(["id", "signature"]))
    posts = _prefixes(alone)

    # Stored, so that few ids are sent to the texts and not all texts to the ids.
    wanted = stored(posts.select("id").distinct(), "wanted")
    sets = stored(map_text(docs.join(wanted, "id", "left_semi"), "text", "shingles array<long>",
                           _sets(words)), "shingles")
    near = _confirmed(stored(_to_hubs(posts), "spokes"), sets, percent)
    links = stored(copies.union(near), "links")
    rest = _rare_overlaps(sets, _still_open(posts.select("id", "value"), components(links)), percent)
    links = links.union(_confirmed(stored(rest, "rest"), sets, percent))
    reached = components(links)
    own = F.col("id")
    return (found.select("id", "n_shingles").join(reached, "id", "left")
            .select(own.alias(id_col), "n_shingles", F.coalesce("component", own).alias("component_id"),
                    F.coalesce(F.coalesce("component", own) == own, F.lit(True)).alias("kept")))
