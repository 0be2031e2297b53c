"""Secrets in documents, told apart by who else has them.

Candidates are found by pattern in every text. Their values are then counted
over the whole corpus: one that many owners hold is a copied example, one that a
single owner holds looks live however often it occurs. What a few owners hold is
judged by how much of their repositories it has spread to. Long random strings
without any keyword are reported only if they look live.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import map_text, stored

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                     rb"([a-z0-9+/_.=-]+)")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_RANDOM = re.compile(rb"[A-Za-z0-9+/_-]{32,}")
_HEX_MAP = bytes(1 if chr(c) in "0123456789abcdef" else 0 for c in range(256))
_RANDOM_MAP = bytes(1 if chr(c).isalnum() and c < 128 or chr(c) in "+/_-" else 0 for c in range(256))


def find_secrets(text: bytes | None) -> list[tuple[int, int, int, bytes]]:
    """(start, kind, end, value) of the candidates, in code points, in order."""
    text = text or b""
    found = []
    if b"=" in text or b":" in text:
        found += [(m.start(), 0, m.end(), text[m.start(2):m.end(2)])
                  for m in _ASSIGN.finditer(text.lower()) if m.end(2) - m.start(2) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"\1" * 24 in text.translate(_HEX_MAP):
        found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    if b"\1" * 32 in text.translate(_RANDOM_MAP):
        taken = [(a, b) for a, _, b, _ in found]
        found += [(m.start(), 3, m.end(), m[0]) for m in _RANDOM.finditer(text)
                  if re.search(rb"[a-z]", m[0]) and re.search(rb"[A-Z]", m[0])
                  and len(re.findall(rb"[0-9]", m[0])) >= 4
                  and not any(a < m.end() and m.start() < b for a, b in taken)]
    if found and not text.isascii():
        lead = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        found = [(int(lead[a]), kind, int(lead[b]), value) for a, kind, b, value in found]
    return sorted(found)


def _scan(texts):
    kind = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()),
                      ("value", pa.binary())])
    return {"found": pa.array([[{"start": a, "kind": k, "end": b,
                                 "value": hashlib.blake2b(v, digest_size=16).digest()}
                                for a, k, b, v in find_secrets(t)] for t in texts], pa.list_(kind))}


def scan_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "doc_id",
                 max_owners: int = 2, max_spread: float = 0.1) -> DataFrame:
    """One row per document with the secrets in its whole text.

    A value of a single owner looks live. One of up to ``max_owners`` owners does
    unless, beside one repository for each of them, it is in more than the share
    ``max_spread`` of their other repositories. Columns: the id, ``n_assign``,
    ``n_access``, ``n_hex``, ``base_sha256`` (of these three kinds' spans), ``spans``
    (all spans as ``kind:start:end``), ``n_live``, ``copied`` (the starts of copied
    examples) and ``text_key`` (a hash of the text, which with the id finds the row
    again).
    Null and empty texts have no spans. Null owners count as one owner. Repeated
    rows are reported each.
    """
    docs = documents.select(F.col(f"`{id_col}`").alias("id"),
                            F.coalesce(F.col(f"`{owner_col}`").cast("string"), F.lit("")).alias("owner"),
                            F.coalesce(F.col(f"`{repository_col}`").cast("string"), F.lit("")).alias("repo"),
                            F.xxhash64(text_col).alias("text_key"),
                            F.monotonically_increasing_id().alias("row"),
                            F.col(f"`{text_col}`").alias("text"))
    scanned = stored(map_text(docs, "text", "found array<struct<start: long, kind: int, end: long, "
                                            "value: binary>>", _scan), "secrets")
    each = scanned.select("row", "owner", "repo", F.explode("found").alias("f")).select(
        "row", "owner", "repo", "f.*")
    sizes = scanned.groupBy(F.col("owner").alias("of")).agg(F.count_distinct("repo").alias("all_repos"))
    holders = each.groupBy("value", "owner").agg(F.count_distinct("repo").alias("repos"))
    uses = stored(holders.join(sizes, F.col("owner") == F.col("of")).groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repos").alias("repos"),
        F.sum("all_repos").alias("all_repos")), "uses")
    live = (F.col("owners") == 1) | ((F.col("owners") <= max_owners) & (
        F.col("repos") - F.col("owners") <= max_spread * (F.col("all_repos") - F.col("owners"))))
    judged = (each.join(uses, "value").withColumn("live", live).where("kind < 3 or live")
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "live")))
                                  .alias("s")))
    name = F.array(*map(F.lit, KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", name[x["kind"]], x["start"].cast("string"), x["end"].cast("string"))), ",")

    s = F.coalesce("s", F.array().cast("array<struct<start: long, kind: int, end: long, live: boolean>>"))
    base = F.filter("s", lambda x: x["kind"] < 3)

    def count(kind):
        return F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return scanned.join(judged, "row", "left").withColumn("s", s).select(
        F.col("id").alias(id_col), *map(count, range(3)),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined("s").alias("spans"), F.size(F.filter("s", lambda x: x["live"])).cast("long").alias("n_live"),
        F.transform(F.filter("s", lambda x: ~x["live"]), lambda x: x["start"]).alias("copied"), "text_key")


def redact(text: str | None, spans: str | None, copied) -> str | None:
    """``text`` with each span replaced by a mark that says what stood there."""
    if not text or not spans:
        return text
    copied, out, at = set(copied), [], 0
    for _, start, end in (x.split(":") for x in spans.split(",")):
        start, end = int(start), int(end)
        if end > at:
            out += [text[at:start], "<EXAMPLE_SECRET>" if start in copied else "<SECRET>"] \
                if start >= at else []
            at = end
    return "".join(out) + text[at:]
