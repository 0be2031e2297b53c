"""Whitening against numpy, on vectors made up here."""

import math

import numpy as np
import pytest

from lakeshore.llm.embedding_whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def test_whitening_equals_numpy(spark):
    r = np.random.default_rng(5)
    vectors = (r.normal(size=(400, 6)) @ r.normal(size=(6, 6))).astype(np.float32)
    vectors[300:] = vectors[0]                         # a quarter of all rows are one vector
    odd = [None, [], [1.0] * 5, [None] * 6, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(1000 + i, v, "x", 1) for i, v in enumerate(odd)]
    rows += [(None, vectors[1].tolist(), "x", 1), (2, vectors[2].tolist(), "x", 1)]
    got = whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(7), components=4).collect()
    assert len(got) == 402 * 4 and sum(g.vec_id is None for g in got) == 4 and sum(g.vec_id == 2 for g in got) == 8

    x = np.floor(64.0 * vectors.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    white = (x - fit.mean(0)) @ axes / np.sqrt(values)
    for g in got:
        if g.vec_id is None:
            continue
        k = g.component - 1
        assert g.n == len(fit) and g.identity_error < 1e-9
        assert int(g.deviation) == sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(x[g.vec_id], fit.sum(0)))
        assert abs(g.whitened) == pytest.approx(abs(white[g.vec_id, k]), abs=1e-8)
        assert g.explained == pytest.approx(values[k] / values.sum())


def test_nothing_to_whiten(spark):
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    same = [(i, [1.0, 2.0], "x", 1) for i in range(3)]
    assert whiten_embeddings(spark.createDataFrame(same, SCHEMA)).count() == 0
    flat = [(i, [float(i), 2.0], "x", 1) for i in range(3)]
    assert {r.component for r in whiten_embeddings(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}
