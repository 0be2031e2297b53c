"""A text quality classifier on learned word and character n-gram vectors.

Every word and every run of three bytes of a text is hashed to a vector. The
text is the average of its vectors, and a softmax layer gives the probability of
the label. Vectors and layer are trained together by stochastic gradient descent.
For scoring, each vector shrinks to the one number that it adds to the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import PrefixHash, as_bytes, map_text, mix, word_bounds

BITS = 16
DIMENSIONS = 8
_SAME_WORD = 1


def features(text: bytes | None) -> np.ndarray:
    """The vector numbers of a text's words, byte triples and words said twice in a row."""
    data = as_bytes(text)
    sums = PrefixHash(data)
    words = mix(sums.spans(*word_bounds(data)))
    numbers = (np.concatenate([words, mix(sums.windows(3))]) >> np.uint64(64 - BITS)).astype(np.int64)
    again = np.count_nonzero(words[1:] == words[:-1])
    return np.concatenate([numbers, np.full(again, _SAME_WORD)])


def train_quality(documents: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality", max_rows: int = 3000,
                  epochs: int = 8, rate: float = 0.1) -> np.ndarray:
    """What each vector number adds to the log odds of label 1; the last entry is the bias.

    Learns from the whole texts of at most ``max_rows`` labelled documents,
    chosen by a hash of their id. Of several labels of one id the least counts, and
    of several texts the first in order. Without labelled documents every score is 0.5.
    """
    chosen = (labels.where(usable & F.col(label_col).isNotNull())
              .groupBy(id_col).agg(F.min(F.col(label_col).cast("int")).alias("label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    texts = (documents.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
             .groupBy(id_col, "label").agg(F.min("text").alias("text")))

    def counted(batch):
        found = [np.unique(features(t), return_counts=True) for t in batch]
        return {"numbers": pa.array([n.astype(np.int32) for n, _ in found], pa.list_(pa.int32())),
                "counts": pa.array([c.astype(np.int32) for _, c in found], pa.list_(pa.int32()))}

    rows = map_text(texts, "text", "numbers array<int>, counts array<int>", counted).toArrow().sort_by(id_col)
    docs = [(label, n.values.to_numpy(), c.values.to_numpy() / max(1, c.values.to_numpy().sum()))
            for label, n, c in zip(rows["label"].to_pylist(), rows["numbers"], rows["counts"])]
    if not docs:
        return np.zeros((1 << BITS) + 1)
    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.3, (1 << BITS, DIMENSIONS))
    layer, bias = random.normal(0, 0.3, (DIMENSIONS, 2)), np.zeros(2)
    seen, seen_layer, seen_bias = np.full(1 << BITS, 1e-8), np.full(layer.shape, 1e-8), np.full(2, 1e-8)
    for _ in range(epochs):
        for i in random.permutation(len(docs)):
            label, numbers, share = docs[i]
            mean = share @ vectors[numbers]
            odds = np.exp((z := mean @ layer + bias) - z.max())
            error = odds / odds.sum() - (np.arange(2) == label)
            back = layer @ error
            step = np.outer(mean, error)
            seen_layer += step ** 2
            seen_bias += error ** 2
            seen[numbers] += share ** 2 * (back @ back)
            layer -= rate * step / np.sqrt(seen_layer)
            bias -= rate * error / np.sqrt(seen_bias)
            vectors[numbers] -= np.outer(rate * share / np.sqrt(seen[numbers]), back)
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def score_quality(documents: DataFrame, model: np.ndarray, text_col: str = "text") -> DataFrame:
    """The other columns of ``documents`` with ``score``, the probability of label 1.

    The whole text counts. A text that is null, empty or too short to have a word or
    three bytes has score 0.
    """
    def run(texts):
        means = np.array([model[f].mean() if len(f := features(t)) else -np.inf for t in texts])
        return {"score": pa.array(1 / (1 + np.exp(-means - model[-1])), pa.float64())}

    return map_text(documents, text_col, "score double", run)
