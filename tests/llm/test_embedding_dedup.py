"""Near-duplicate embeddings against all pairs, on vectors made up here."""

import math

import numpy as np

from lakeshore.llm import embedding_dedup
from lakeshore.llm.embedding_dedup import code_frame, embedding_duplicates, encode, estimates, unit

SCHEMA = "vec_id long, embedding array<float>, label int, component string, id int"


def all_pairs(rows, threshold=0.93):
    """n_links, component_id and kept of each row by comparing every pair."""
    good = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) and l is not None
            for _, v, l in rows]
    links = {i: set() for i in range(len(rows))}
    for size, label in {(len(v), l) for (_, v, l), g in zip(rows, good) if g}:
        at = [i for i, (_, v, l) in enumerate(rows) if good[i] and (len(v), l) == (size, label)]
        x = np.array([rows[i][1] for i in at], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(x @ x.T >= threshold)):
            if a != b:
                links[at[a]].add(at[b])
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen)
        out.append((rows[i][0], len(links[i]), least, least == rows[i][0]))
    return sorted(out)


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    r = np.random.default_rng(4)
    d, vectors = 32, []
    for size, noise in [(1, 0), (3, .1), (200, .02), (30, .05), (2, .2), (6, .3)] * 2 + [(1, 0)] * 500:
        centre = unit(r.normal(size=(1, d)))
        vectors += list(centre + noise * r.normal(size=(size, d)) / math.sqrt(d) * 3)
    chain = unit(r.normal(size=(2, d)))          # neighbours are similar, the ends are not
    chain[1] = unit((chain[1] - chain[1] @ chain[0] * chain[0])[None])[0]
    vectors += [math.cos(a) * chain[0] + math.sin(a) * chain[1] for a in np.arange(0, 3, .3)]
    rows = [(i * 7 % 5003, np.float32(v).tolist(), i % 2 if i > 600 else 0) for i, v in enumerate(vectors)]
    rows += [(6000 + i, rows[5][1], rows[5][2]) for i in range(300)]            # copies
    rows += [(7000, [2 * x for x in rows[5][1]], rows[5][2]), (7001, rows[5][1], None), (7002, None, 0), (7003, [], 0),
             (7004, [0.0] * d, 0), (7005, [None] * d, 0), (7006, [math.nan] * d, 0), (7007, [1.0, 2.0], 0),
             (7008, [1.0, 2.1], 0), (7010, [1.0] * 48, 0), (7011, [1.1] * 48, 0), (7009, [math.inf] * d, 0)]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(6)
    assert sorted(tuple(x) for x in embedding_duplicates(df).collect()) == all_pairs(rows)


def test_odd_ids_and_no_rows(spark):
    assert embedding_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (5, [1.0, 0.1], 1), (None, [0.0, 1.0], 1)]
    got = embedding_duplicates(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, 0, True), (0, 2, 5, False), (5, 2, 5, True), (5, 2, 5, True)]


def test_estimates_are_unbiased_and_bounded():
    r = np.random.default_rng(1)
    x = unit(r.normal(size=(2000, 64)))
    y = unit(x + r.normal(size=x.shape) * .06)
    frame = code_frame(64)
    codes, factors = encode(x, frame)
    found, spread = estimates(codes, factors, y, frame)
    error = found - x @ y.T
    assert abs(error.mean()) < 1e-3 and abs(np.diag(error).mean()) < 5e-3
    assert (np.abs(error) < embedding_dedup.SPREADS * spread[:, None]).all()
