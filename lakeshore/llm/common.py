"""Helpers shared by the corpus operators: byte hashing, Arrow batches, stored steps.

Texts are handled as UTF-8 bytes. ``PrefixHash`` gives the hash of any stretch
of a text in constant time, which words, shingles, n-grams and long common
passages all build on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import new_run_dir

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 14), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHash:
    """Polynomial hashes modulo 2**64 of every stretch of a byte string."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.inverse = powers(_INVERSE, n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each position where so many are left."""
        n = len(self.sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return (self.sums[size:] - self.sums[:n]) * self.inverse[:n]


def as_bytes(text: bytes | None) -> np.ndarray:
    return np.frombuffer(text or b"", np.uint8)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs between ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order."""
    data = as_bytes(text)
    return mix(PrefixHash(data).spans(*word_bounds(data)))


def runs_of_words(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + words[i:i + n]
    return mix(out)


def map_text(df: DataFrame, text: str, schema: str,
             f: Callable[[list[bytes | None]], dict[str, object]]) -> DataFrame:
    """Replace column ``text`` by the columns that ``f`` returns for a batch of texts.

    ``schema`` names and types the new columns. The other columns stay.
    """
    keep = [c for c in df.columns if c != text]
    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keep)
    full = f"{kinds}, {schema}" if kinds else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep)).cast(pa.large_binary()).to_pylist()
            new = f(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)],
                 *(x if isinstance(x, pa.Array) else pa.array(x) for x in new.values())],
                names=[*keep, *new])

    return df.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text}`")).mapInArrow(run, full)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared checkpoint folder and read it back.

    Later steps then start from whole files, whichever executors are lost, and
    Spark knows the table's true size when it chooses a join.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def remainder(column: str, divisor: int) -> Column:
    """crc32 of the column's text modulo ``divisor``: the fold that a row belongs to."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
