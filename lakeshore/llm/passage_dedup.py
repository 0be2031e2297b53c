"""Removal of long passages that occur more than once in the corpus.

Two equal strings of ``LENGTH`` bytes also have the same smallest hash of the
``GRAM``-byte runs in them. Every window of a text is thus filed under that hash,
and only places filed under a hash that occurs twice are looked at further. Their
bytes are brought together by that hash and the suffixes that start there are
merge-sorted. Prefix polynomial hashes compare two suffixes over ``LENGTH`` bytes
in one step; neighbours that agree are confirmed byte by byte.

A hash found in very many texts is not gathered in one task: equal places are
counted as wholes first, and the suffixes of the others are counted by their hash
and then by a digest of their bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import PrefixHash, as_bytes, map_text, mix, stored

LENGTH = 200
GRAM = 48
_REACH = LENGTH - GRAM + 1
COMMON = 5000
TASK_PLACES = 20000


def _sliding(values: np.ndarray, size: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``size`` consecutive values."""
    n = len(values) - size + 1
    blocks = np.pad(values, (0, -len(values) % size), mode="edge").reshape(-1, size)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[size - 1:size - 1 + n])


def _filed(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each gram, and the smallest in each window."""
    grams = mix(PrefixHash(as_bytes(text)).windows(GRAM))
    return grams, _sliding(grams, _REACH, np.minimum) if len(grams) >= _REACH else grams[:0]


def _files(texts):
    """Each text's hashes, and which of them it has at two places."""
    out, twice = [], []
    for text in texts:
        grams, low = _filed(text)
        if len(low):
            most = np.pad(low, _REACH - 1, mode="edge")
            found, n = np.unique(grams[_sliding(most, _REACH, np.maximum) == grams], return_counts=True)
        else:
            found, n = low, low
        out.append(found.view(np.int64))
        twice.append(n > 1)
    return {"files": pa.array(out, pa.list_(pa.int64())), "twice": pa.array(twice, pa.list_(pa.bool_()))}


def _places(batches):
    """(file, common, key, start, piece) for the places of each text under shared hashes."""
    for batch in batches:
        rows = []
        for key, files, text in zip(batch["key"].to_pylist(), batch["files"],
                                    batch["text"].cast(pa.large_binary()).to_pylist()):
            shared = files.values.field("file").to_numpy().view(np.uint64)
            common = dict(zip(shared.tolist(), files.values.field("common").to_pylist()))
            _, low = _filed(text)
            edges = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1, [len(low)]])
            for i in np.flatnonzero(np.isin(low[edges[:-1]], shared)):
                a, b = int(edges[i]), int(edges[i + 1])
                rows.append((int(low[a:a + 1].view(np.int64)[0]), common[int(low[a])], key, a,
                             text[a:b - 1 + LENGTH]))
        for i in range(0, len(rows), 10000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(zip(*rows[i:i + 10000]), (
                    pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.binary()))],
                names=["file", "common", "key", "start", "piece"])


def repeated_suffixes(pieces: list[bytes]) -> np.ndarray:
    """For each start in the joined pieces: does the string there occur at another start?

    Only strings that lie within a piece count.
    """
    data = as_bytes(b"".join(pieces))
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    inside = np.arange(len(data)) - np.repeat(begins, sizes) <= np.repeat(sizes - LENGTH, sizes)
    starts = np.flatnonzero(inside)
    hashes = np.concatenate([np.zeros(0, np.uint64)] + [
        PrefixHash(data[i:i + (1 << 20) + LENGTH - 1]).windows(LENGTH) for i in range(0, len(data), 1 << 20)])
    hashes = hashes[starts]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    partner = np.full(len(data), -1)
    partner[starts[order[:-1][same]]] = starts[order[1:][same]]
    partner[starts[order[1:][same]]] = starts[order[:-1][same]]
    hits = np.flatnonzero(partner >= 0)
    if not len(hits):
        return partner >= 0
    goes_on = np.zeros(len(hits), bool)
    goes_on[1:] = (np.diff(hits) == 1) & (np.diff(partner[hits]) == 1)
    equal = data[hits + LENGTH - 1] == data[partner[hits] + LENGTH - 1]
    fresh = np.flatnonzero(~goes_on)
    for i in range(0, len(fresh), 10000):
        at = hits[fresh[i:i + 10000], None] + np.arange(LENGTH)
        with_it = partner[hits[fresh[i:i + 10000]], None] + np.arange(LENGTH)
        equal[fresh[i:i + 10000]] = (data[at] == data[with_it]).all(axis=1)
    out = np.zeros(len(data), bool)
    out[hits[equal]] = True
    return out


def _sorted_repeats(batches):
    """(key, start, end) of the repeated stretches in one task's places."""
    table = pa.Table.from_batches(list(batches))
    if not table.num_rows:
        return
    pieces = table["piece"].to_pylist()
    hits = repeated_suffixes(pieces)
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hits.astype(np.int8), [0]])))
    first, last = edges[::2], edges[1::2] - 1
    piece = np.searchsorted(begins, first, side="right") - 1
    start = table["start"].to_numpy()[piece] + first - begins[piece]
    yield pa.RecordBatch.from_arrays(
        [pa.array(table["key"].to_numpy()[piece]), pa.array(start), pa.array(start + last - first + LENGTH)],
        names=["key", "start", "end"])


def _common_repeats(places: DataFrame) -> DataFrame:
    """(key, start, end) of the repeated stretches under very common hashes."""
    whole = places.withColumn("whole", F.md5("piece"))
    wholes = stored(whole.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.first("piece").alias("piece")),
                    "wholes")
    same = (whole.select("key", "start", F.length("piece").alias("size"), "whole")
            .join(wholes.where("n > 1").select("whole"), "whole")
            .select("key", "start", (F.col("start") + F.col("size")).alias("end")))

    def suffixes(texts):
        return {"suffixes": pa.array([PrefixHash(as_bytes(t)).windows(LENGTH).view(np.int64) for t in texts],
                                     pa.list_(pa.int64()))}

    each = stored(map_text(wholes, "piece", "suffixes array<long>", suffixes)
                  .select("whole", "n", F.posexplode("suffixes").alias("at", "suffix")), "suffixes")
    alike = each.groupBy("suffix").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("suffix")
    digest = F.unhex(F.md5(F.substring("piece", F.col("at") + 1, F.lit(LENGTH))))
    found = stored(each.join(stored(alike, "alike"), "suffix").groupBy("whole", "n")
                   .agg(F.collect_list("at").alias("ats")).join(wholes.select("whole", "piece"), "whole")
                   .select("whole", "n", "piece", F.explode("ats").alias("at"))
                   .select("whole", "n", "at", digest.alias("digest")), "alike-suffixes")
    often = found.groupBy("digest").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("digest")
    alone = (found.where("n = 1").join(stored(often, "often"), "digest").select("whole", "at")
             .join(whole.select("whole", "key", "start"), "whole"))
    return same.union(alone.select("key", (F.col("start") + F.col("at")).alias("start"),
                                   (F.col("start") + F.col("at") + LENGTH).alias("end")))


def _cut(batches):
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["spans"]):
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, spans.values.field("start").to_numpy(), 1)
            np.add.at(change, spans.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change)[:-1] > 0
            kept = as_bytes(text)[~gone].tobytes()
            runs = np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1)
            out.append((int(gone.sum()), int(runs), hashlib.sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays(
            [batch["key"], *(pa.array([x[i] for x in out], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.string(), pa.binary())))],
            names=["key", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             with_kept: bool = False, common: int = COMMON) -> DataFrame:
    """One row per document: its bytes, those removed, and the hash of the rest.

    A byte is removed if a string of ``LENGTH`` bytes that covers it starts at
    another place too, in the same document or another one. Columns: the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept_sha256`` and on request ``kept``, the remaining bytes. Null texts are
    empty. Every row is returned; rows that repeat a text are copies of it. Texts are
    told apart by a 128-bit digest. Hashes found in more than ``common`` texts are
    handled in parts; the result is the same for any value.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    docs = documents.select(F.col(f"`{id_col}`").alias("id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    filed = map_text(docs.where(F.octet_length("text") >= LENGTH).select("key", "text"), "text",
                     "files array<long>, twice array<boolean>", _files)
    posts = stored(filed.select("key", F.explode(F.arrays_zip("files", "twice")).alias("f"))
                   .select("key", F.col("f.files").alias("file"), F.col("f.twice").alias("twice")), "files")
    # Two numbers stand for the key here, as Spark aggregates these without sorting.
    a, b = F.xxhash64("key"), F.hash("key")
    several = (F.min(a) < F.max(a)) | (F.min(b) < F.max(b)) | F.max("twice")
    shared = stored(posts.groupBy("file").agg(several.alias("several"), F.count(F.lit(1)).alias("n"))
                    .where("several").select("file", (F.col("n") > common).alias("common")), "shared")
    wanted = (posts.select("key", "file").join(shared, "file").groupBy("key")
              .agg(F.collect_set(F.struct("file", "common")).alias("files")))
    texts = stored(docs.select("key", "text").join(stored(wanted, "wanted"), "key").dropDuplicates(["key"]),
                   "shared-texts")
    places = stored(texts.select("key", "files", "text").mapInArrow(
        _places, "file long, common boolean, key binary, start long, piece binary"), "places")
    tasks = max(1, -(-places.count() // TASK_PLACES))
    rare = (places.where("not common").repartition(tasks, "file").select("key", "start", "piece")
            .mapInArrow(_sorted_repeats, "key binary, start long, end long"))
    spans = stored(rare.union(_common_repeats(places.where("common").drop("common", "file"))), "spans")
    cut = stored(texts.select("key", "text")
                 .join(spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "key")
                 .mapInArrow(_cut, "key binary, n_removed long, n_spans long, kept_sha256 string, kept binary")
                 .drop(*([] if with_kept else ["kept"])), "cut")

    size = F.octet_length("text").cast("long")
    rows = docs.select("id", "key", size.alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha"),
                       *([F.col("text").cast("binary").alias("whole")] if with_kept else []))
    copies = stored(docs.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "copies")
    gone = F.col("n").isNotNull() & (F.col("n_bytes") >= LENGTH)
    return rows.join(copies, "key", "left").join(cut, "key", "left").select(
        F.col("id").alias(id_col), "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "sha"))
        .alias("kept_sha256"),
        *([F.when(gone, F.lit("").cast("binary")).otherwise(F.coalesce("kept", "whole")).alias("kept")]
          if with_kept else []))
