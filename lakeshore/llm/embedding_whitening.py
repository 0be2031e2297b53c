"""Whitening of embeddings: uncorrelated components, each of unit variance.

Entries become whole numbers, so that every sum over the table is exact however
its rows are spread. No product of two dimensions is ever summed. Tasks add up
squares only, of each dimension and of the sum of each two dimensions, and

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

gives the covariances. Their matrix, whose size depends on the number of
dimensions alone, is split into eigenvectors by ``numpy``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import stored

EXACT = "decimal(38,0)"
# Eigenvalues below this share of the trace are rounding: such a component is constant.
SMALLEST_SHARE = 1e-12


def finite(vector: Column) -> Column:
    """Whether a vector has entries, none of them null, infinite or no number."""
    inside = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce(inside & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vector: Column, scale: int, offset: int) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long"))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """One row for each vector of a list column without nulls."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass
class Whitening:
    """Projection of whole-number vectors on their components.

    ``rest[i]`` is what ``centre``, the rounded mean, leaves over: sum - n * centre.
    """

    n: int
    centre: np.ndarray
    rest: list[int]
    values: np.ndarray
    explained: np.ndarray
    axes: np.ndarray
    identity_error: float


def sums_by_dimension(fit: DataFrame, length: int) -> list[int]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64)
        for batch in batches:
            total += as_matrix(batch.column(0)).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], names=["i", "s"])

    rows = (fit.select("x").mapInArrow(add, "i long, s long").groupBy("i")
            .agg(F.sum(F.col("s").cast(EXACT)).alias("s")).orderBy("i").collect())
    return [int(r.s) for r in rows]


def squares(fit: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], int]:
    """Exact sums of squared centred values: (i, i) of a dimension, (i, j) of the sum of two."""
    d = len(centre)
    first, second = np.triu_indices(d)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d), np.int64)
        for batch in batches:
            z = np.ascontiguousarray((as_matrix(batch.column(0)) - centre).T)
            for i in range(d):
                both = z[i:] + z[i]
                both[0] = z[i]
                total[i, i:] += np.einsum("ij,ij->i", both, both)
        yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(total[first, second])],
                                         names=["i", "j", "s"])

    rows = (fit.select("x").mapInArrow(add, "i long, j long, s long").groupBy("i", "j")
            .agg(F.sum(F.col("s").cast(EXACT)).alias("s")).collect())
    return {(r.i, r.j): int(r.s) for r in rows}


def learn_whitening(fit: DataFrame, length: int, components: int) -> Whitening:
    """The components of the vectors in column ``x`` of ``fit``, each row counting once."""
    n = fit.count()
    sums = sums_by_dimension(fit, length)
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    found = squares(fit, centre)

    # n * n times a variance is a whole number; so are these.
    own = [n * found[i, i] - rest[i] ** 2 for i in range(length)]
    covariance = np.zeros((length, length))
    for i in range(length):
        covariance[i, i] = own[i] / n ** 2
        for j in range(i + 1, length):
            both = n * found[i, j] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n ** 2)
    values, axes = np.linalg.eigh(covariance)
    trace = np.trace(covariance)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > SMALLEST_SHARE * trace][:components]
    values, axes = values[order], axes[:, order]
    scaled = axes / np.sqrt(values)
    off = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order)))
    return Whitening(n, centre, rest, values, values / trace if trace else values, scaled,
                     float(off.max(initial=0.0)))


def whiten_embeddings(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row for each vector and component, the widest component first.

    An entry c counts as floor(scale * c) + offset. Means and covariances are
    taken over the different vectors of whole numbers, so that copies, however
    many, weigh as one. Columns: the id, component (from 1), n (different
    vectors), deviation (sum of (n * x - S) ** 2 over the dimensions, exact, S
    being the sums of the dimensions), whitened, explained (share of the whole
    variance) and identity_error (how far the covariance of the whitened values
    is from the identity).

    Vectors that are null, empty or hold a null or non-finite entry have no rows,
    nor have those of another length than most. Rows with a null or repeated id
    each have their own. Without two different vectors there are no components
    and no rows; components without variance are left out. Other columns of the
    input are ignored. Entries must stay below 2 ** 50 / scale.
    """
    whole = (vectors.where(finite(F.col(f"`{vector_col}`")))
             .select(F.col(f"`{id_col}`").alias("id"),
                     whole_numbers(F.col(f"`{vector_col}`"), scale, offset).alias("x")))
    fit = stored(whole.select("x").distinct(), "vectors")
    lengths = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    model = (learn_whitening(fit.where(F.size("x") == length), length, components) if length else
             Whitening(0, np.zeros(0), [], np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0))
    kind = vectors.schema[id_col].dataType.simpleString()
    k = len(model.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.array(model.rest, np.int64)
        for batch in batches:
            if not k or not len(batch):
                continue
            z = as_matrix(batch.column(1)) - model.centre
            white = (z - rest / model.n) @ model.axes
            row = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                 pa.array((z * z).sum(1)[row]), pa.array((z @ rest)[row]), pa.array(white.ravel()),
                 pa.array(np.tile(model.explained, len(batch)))],
                names=["id", "component", "squares", "crossed", "whitened", "explained"])

    found = whole.where(F.size("x") == length).mapInArrow(
        project, f"id {kind}, component int, squares long, crossed long, whitened double, explained double")
    # (n * x - S) ** 2 with x = centre + z and S = n * centre + rest.
    n = F.lit(model.n).cast("decimal(19,0)")
    deviation = ((n * F.col("squares") - F.lit(2) * F.col("crossed")).cast("decimal(30,0)") * n
                 + F.lit(str(sum(r * r for r in model.rest))).cast(EXACT)).cast(EXACT)
    return found.select(F.col("id").alias(id_col), "component", F.lit(model.n).cast("long").alias("n"),
                        deviation.alias("deviation"), "whitened", "explained",
                        F.lit(model.identity_error).alias("identity_error"))
