"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

The code of a unit vector x holds the signs of Px, where the rows of P are
random rotations one below the other, scaled so that |Px| = 1. With b the code
as a unit vector and f = <b, Px>, stored beside it,

    <b, Py> / f  estimates  <x, y>  without bias,

and the error has a spread of about sqrt((1 - f * f) / (f * f * (bits - 1))).
Only pairs whose estimate comes within ``SPREADS`` of that of the threshold are
computed again from the vectors, in double precision.

Pairs are not sought among all vectors of a label:

1. Copies of a vector count as one, with their number.
2. Each of several more rotations puts a vector into a cell, named by the
   greatest coordinates. Similar vectors share a cell in at least one of them,
   but for a chance of ``MISSED``. In a cell, vectors are compared by code with
   a few leaders only, and vectors that may be similar fall into one group.
   Similar vectors of a task's own batch are led by one of them before anything
   is shuffled, so that a large group of near copies never fills a cell.
3. Within a group, blocks of bounded size are compared. They return counts and
   one link for each vector, not pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stored
from lakeshore.llm.components import components
from lakeshore.llm.embedding_whitening import as_matrix, finite

CODE_BITS = 128
SPREADS = 6.0
MISSED = 1e-4
LED_BITS = 6          # a leader stands for vectors whose codes differ from its own in so few bits
BLOCK = 2048
CELL_ROWS = 4096      # cells are made small enough for labels of this size and more


def rotations(d: int, n: int, seed: int) -> np.ndarray:
    """``n`` random rotations of ``d`` dimensions, the same in every process."""
    draw = np.random.default_rng((seed, d))
    return np.stack([np.linalg.qr(draw.normal(size=(d, d)))[0] for _ in range(n)])


def code_frame(d: int) -> np.ndarray:
    n = math.ceil(CODE_BITS / d)
    return rotations(d, n, 1).reshape(n * d, d) / math.sqrt(n)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors as doubles of length one; none of them is zero."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(vectors: np.ndarray, frame: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes, packed into bytes, and correction factors of unit vectors."""
    turned = vectors @ frame.T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / math.sqrt(len(frame))


def estimates(codes: np.ndarray, factors: np.ndarray, others: np.ndarray, frame: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of coded vectors with ``others``, and the spread of each row's error."""
    bits = len(frame)
    signs = np.unpackbits(codes, axis=1, count=bits) * 2.0 - 1
    found = signs @ (others @ frame.T).T / math.sqrt(bits) / factors[:, None]
    return found, np.sqrt(np.maximum(1 - factors ** 2, 0) / (factors ** 2 * max(bits - 1, 1)))


class Cells:
    """Names of cells that vectors with a cosine of ``threshold`` or more share.

    A cell is named by the greatest coordinate, with its sign, of each of
    ``parts`` equal parts of a rotated vector. How often two vectors at the
    threshold agree on it is measured on random pairs; it gives the number of
    rotations needed.
    """

    def __init__(self, d: int, parts: int, threshold: float):
        self.cuts = np.linspace(0, d, min(parts, d) + 1).astype(int)
        draw = np.random.default_rng((2, d))
        x = unit(draw.normal(size=(20_000, d)))
        y = draw.normal(size=x.shape)
        y -= (y * x).sum(1, keepdims=True) * x
        y = threshold * x + math.sqrt(1 - threshold ** 2) * (unit(y) if d > 1 else 0)
        agree = max(float((self.names(x) == self.names(y)).mean()), 1e-3)
        self.turns = rotations(d, math.ceil(math.log(MISSED) / math.log1p(-min(agree, 0.999))), 3)

    def names(self, turned: np.ndarray) -> np.ndarray:
        name = np.zeros(len(turned), np.int64)
        for a, b in zip(self.cuts[:-1], self.cuts[1:]):
            part = turned[:, a:b]
            top = np.abs(part).argmax(1)
            name = name * (2 * (b - a)) + 2 * top + (part[np.arange(len(part)), top] > 0)
        return name


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(1)


def as_codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def of_one_length(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Batches cut where the length of a column of codes changes."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_numpy()
        cuts = np.flatnonzero(np.diff(sizes)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
            if a < b:
                yield batch.slice(a, b - a)


def first_of(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first row with equal keys, and whether it is that row itself."""
    order = np.lexsort((np.arange(len(keys[0])), *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first, first == np.arange(len(order))


def _posts(vectors: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """A row for each vector and cell; vectors that another one leads give a link instead."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, kinds, sizes = (batch.column(i).to_numpy() for i in range(3))
            for d in np.unique(sizes):
                own = np.flatnonzero(sizes == d)
                codes = as_codes(batch.column(4).take(pa.array(own)))
                x = unit(as_matrix(batch.column(3).take(pa.array(own))))
                links = [np.zeros((2, 0), np.int64)]
                for t, turn in enumerate(cells[int(d)].turns):
                    name = cells[int(d)].names(x @ turn.T)
                    first, leads = first_of(name, kinds[own])
                    led = ~leads & (differing(codes, codes[first]) <= LED_BITS)
                    links.append(np.stack((ids[own[led]], ids[own[first[led]]])))
                    rows = own[~led]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(kinds[rows]), pa.array(name[~led] * 4096 + t), pa.array(ids[rows]),
                         batch.column(4).take(pa.array(rows)), pa.nulls(len(rows), pa.int64())],
                        names=["kind", "cell", "id", "code", "leader"])
                a, b = np.unique(np.concatenate(links, 1), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int64()), pa.array(a),
                     pa.nulls(len(a), pa.binary()), pa.array(b)], names=["kind", "cell", "id", "code", "leader"])

    return vectors.select("id", "kind", "size", "vector", "code").mapInArrow(
        post, "kind long, cell long, id long, code binary, leader long")


def _links_in_cells(posts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all vectors of a cell whose codes are close enough for similar ones.

    In each round the first vector of every cell leads: it is linked with all that
    may be similar to it or to one that it stands for, and those it stands for
    leave. Between batches only leaders are kept.
    """
    share = math.acos(threshold) / math.pi

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in of_one_length(batches, 3):
            rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy(),
                    as_codes(batch.column(3))]
            if held is not None and held[3].shape[1] == rows[3].shape[1]:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            bits = rows[3].shape[1] * 8
            near = bits * share + SPREADS * math.sqrt(bits * share * (1 - share)) + 2 * LED_BITS
            last = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            stay = np.zeros(len(last), bool)
            left = np.arange(len(last))
            while len(left):
                first, leads = first_of(rows[1][left], rows[0][left])
                apart = differing(rows[3][left], rows[3][left[first]])
                linked = ~leads & (apart <= near)
                stay[left[leads]] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[2][left[linked]]), pa.array(rows[2][left[first[linked]]])], names=["a", "b"])
                left = left[~leads & (apart > LED_BITS)]
            held = [x[last & stay] for x in rows]

    return (posts.repartition("kind", "cell").sortWithinPartitions(F.length("code"), "kind", "cell")
            .select("kind", "cell", "id", "code").mapInArrow(link, "a long, b long"))


def compare(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked vectors, copies included, and the first row linked through others, for each row.

    The rows are one block of a group, or two: then only pairs across count.
    """
    x = unit(as_matrix(table["vector"].combine_chunks()))
    frame = code_frame(x.shape[1])
    codes, factors = as_codes(table["code"].combine_chunks()), table["factor"].to_numpy()
    copies, block, kind = (table[c].to_numpy() for c in ("copies", "block", "kind"))
    found, spread = estimates(codes, factors, x, frame)
    open_ = found + SPREADS * spread[:, None] >= threshold
    open_ &= kind[:, None] == kind
    if block.min() < block.max():
        open_ &= block[:, None] != block
    np.fill_diagonal(open_, False)
    open_ |= open_.T
    rows = np.flatnonzero(open_.any(1))
    linked = open_[np.ix_(rows, rows)] & (x[rows] @ x[rows].T >= threshold)
    linked |= linked.T
    links = np.zeros(len(x), np.int64)
    links[rows] = linked @ copies[rows]
    root = np.arange(len(x))
    while len(rows):
        best = np.minimum(root[rows], np.where(linked, root[rows], len(x)).min(1))
        best = np.minimum(best, root[best])
        if (best == root[rows]).all():
            break
        root[rows] = best
    return links, root


def _compared(members: DataFrame, threshold: float) -> DataFrame:
    """Counts and one link for each vector of each pair of blocks of a group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def result() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            links, root = compare(table, threshold)
            ids = table["id"].to_numpy()
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[root])],
                                              names=["id", "links", "root"])

        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if a == b:
                    continue
                if held and any(held[0].column(i)[0].as_py() != keys[a][i] for i in range(3)):
                    yield result()
                    held = []
                held.append(batch.slice(a, b - a))
        if held:
            yield result()

    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = members.select("*", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    unit_ = ["group", "low", "high"]
    return (paired.repartition(*unit_).sortWithinPartitions(*unit_)
            .select(*unit_, "id", "kind", "block", "copies", "vector", "code", "factor")
            .mapInArrow(run, "id long, links long, root long"))


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                         vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Vectors of equal labels linked where their cosine is ``threshold`` or more.

    One row for each row of ``vectors``: the id, n_links (other rows linked with
    it directly), component_id (the smallest id reachable by links, its own
    included) and kept (whether that is its own). Other columns are ignored.

    Vectors that are null, empty or zero or hold a null or non-finite entry link
    with nothing, nor do those with a null label or of different lengths with each
    other. Rows with a repeated id count each by itself. A row with a null id can
    link others; it is kept only if nothing with an id is linked with it.
    A pair at exactly the threshold is missed about once in 1 / ``MISSED`` times,
    one clearly above it practically never. No pair below it is linked.
    """
    vector = F.col(f"`{vector_col}`")
    usable = finite(vector) & F.exists(vector, lambda c: c != 0) & F.col(f"`{label_col}`").isNotNull()
    rows = vectors.select(
        F.col(f"`{id_col}`").alias("own"), F.coalesce(usable, F.lit(False)).alias("usable"),
        F.xxhash64(F.col(f"`{label_col}`"), F.size(vector)).alias("kind"), vector.alias("vector"),
        F.xxhash64(F.col(f"`{label_col}`"), vector).alias("key_a"), F.xxhash64(vector, F.lit(1)).alias("key_b"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            for d in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == d)))
                if int(d) not in frames:
                    frames[int(d)] = code_frame(int(d))
                codes, factors = encode(unit(as_matrix(part.column(1))), frames[int(d)])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors)],
                    names=[*part.schema.names, "code", "factor"])

    different = (rows.where("usable").groupBy("key_a", "key_b")
                 .agg(F.first("kind").alias("kind"), F.first("vector").alias("vector"),
                      F.count(F.lit(1)).alias("copies"), F.min("own").alias("least"))
                 .select(F.size("vector").alias("size"), "vector", "kind", "key_a", "key_b", "copies", "least"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in different.schema.fields)
    one = stored(different.mapInArrow(coded, f"{kinds}, code binary, factor double")
                 .withColumn("id", F.monotonically_increasing_id()), "vectors")

    # Cells get smaller with the largest label, so that chance meetings stay few.
    largest = one.groupBy("size", "kind").count().groupBy("size").agg(F.max("count").alias("n")).collect()
    cells = {r["size"]: Cells(r["size"], 2 + max(0, round(math.log2(max(r["n"], 1) / CELL_ROWS) / 6)), threshold)
             for r in largest}
    posts = stored(_posts(one, cells), "cells")
    links = _links_in_cells(posts.where("leader is null"), threshold).union(
        posts.where("leader is not null").select("id", "leader"))
    groups = stored(components(links).select(F.col("id").alias("member"), F.col("component").alias("group")), "groups")
    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("long").alias("blocks"))
    members = (one.join(groups.join(blocks, "group"), F.col("id") == F.col("member"))
               .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")))
    compared = stored(_compared(members, threshold), "links")

    joined = components(compared.where("id <> root").select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    placed = stored(one.select("id", "key_a", "key_b", "copies", "least").join(counts, "id", "left")
                    .join(joined, "id", "left").select("key_a", "key_b", "copies", "least", "links",
                                                       F.coalesce("component", "id").alias("component")), "placed")
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    known = placed.join(least, "component").select(
        F.col("key_a").alias("of_a"), F.col("key_b").alias("of_b"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.select("own", "usable", "key_a", "key_b").join(
        known, F.col("usable") & (F.col("key_a") == F.col("of_a")) & (F.col("key_b") == F.col("of_b")), "left")
    group = F.coalesce("component_id", "own")
    return found.select(F.col("own").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        group.alias("component_id"), group.eqNullSafe(F.col("own")).alias("kept"))
