"""Quality rules: counts of words, symbols and repetition, and n-gram perplexity.

The language model predicts each word of a text from the words before it. All
n-grams of a language's documents are counted, so the model grows with the
corpus; Spark spreads it by context, and each part is a sorted array of hashes.
Usually the context is one word. After frequent words it is two or three, which
tell more there and keep the parts even.

Probabilities have the discounts of modified Kneser-Ney. What they take off goes
to a word's spelling, by a second model of order four over 32 classes of
characters, so words never seen before have a probability too. Texts are rejected
if their spelling is much easier or much harder, or their words are much harder
to foresee, than is usual for their language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import (BASE, as_bytes, map_text, mix, runs_of_words, stored, word_bounds,
                                  word_hashes)

ORDER = 4
WORD_SLOTS = 1 << 16
FREQUENT = 1 / 1000
PART_BYTES = 32 << 20
CHUNK_BYTES = 4 << 20
SYMBOLS = b"#*$%&|<>"


def _class(c: int) -> int:
    if chr(c).isalpha() and c < 128:
        return (c | 32) - 97
    if c in b" \t\n\r\v\f":
        return 26
    if c in b".,;:!?'\"-()":
        return 28
    return 27 if c in b"0123456789" else 29 if c < 128 else 30 if c >= 192 else 31


_CLASSES = bytes(map(_class, range(256)))


def ngram_codes(text: bytes | None) -> np.ndarray:
    """The code of the ``ORDER`` classes that end at each byte of the text."""
    data = np.frombuffer(b" " * (ORDER - 1) + (text or b""), np.uint8)
    data = np.frombuffer(data.tobytes().translate(_CLASSES), np.uint8).astype(np.int32)
    codes = np.zeros(max(0, len(data) - ORDER + 1), np.int32)
    for i in range(ORDER):
        codes = codes << 5 | data[i:i + len(codes)]
    return codes


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off n-grams seen 0, 1, 2 and 3 or more times."""
    n = [max(1, np.count_nonzero(counts == i)) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))], 0, [0, 1, 2, 3])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """The log probability of each code's last class after the classes before it."""
    levels = [counts.astype(float)]
    while len(levels[-1]) > 32:
        levels.append((levels[-1].reshape(32, -1) > 0).sum(axis=0).astype(float))
    p = np.full(1, 1 / 32)
    for c in reversed(levels):
        taken = np.minimum(discounts(c)[np.minimum(c, 3).astype(int)], c).reshape(-1, 32)
        c = c.reshape(-1, 32)
        total = c.sum(axis=1, keepdims=True)
        lower = np.broadcast_to(p, 32).reshape(1, 32) if len(p) == 1 else np.tile(
            p.reshape(-1, 32), (len(c) * 32 // len(p), 1))
        p = np.where(total > 0, (c - taken + taken.sum(axis=1, keepdims=True) * lower)
                     / np.maximum(total, 1), lower).ravel()
    return np.log(np.maximum(p, 1e-9))


def count_texts(documents: DataFrame, text_col: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """How often all texts hold each code of characters, and words of each slot of hashes."""
    def count(batches):
        total = np.zeros(32 ** ORDER + WORD_SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                slots = (word_hashes(text) % np.uint64(WORD_SLOTS)).astype(np.int32) + 32 ** ORDER
                codes = np.concatenate([ngram_codes(text), slots])
                if len(codes) > 1 << 15:
                    total += np.bincount(codes, minlength=len(total))
                else:
                    found, n = np.unique(codes, return_counts=True)
                    total[found] += n
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["code", "n"])

    found = (documents.select(text_col).mapInArrow(count, "code long, n long")
             .groupBy("code").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(32 ** ORDER + WORD_SLOTS)
    counts[found["code"].to_numpy()] = found["n"].to_numpy()
    return counts[:32 ** ORDER], counts[32 ** ORDER:]


def word_ngrams(text: bytes | None, language: int, spelling: np.ndarray,
                frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: the hash of its context, its own, and how hard its spelling is (0 to 255)."""
    words = word_hashes(text)
    before = np.concatenate([np.zeros(3, np.uint64), words])
    often = frequent[(before % np.uint64(WORD_SLOTS)).astype(np.int64)]
    n = len(words)
    context = before[2:2 + n] + np.uint64(language)
    longer = often[2:2 + n]
    for i in (1, 0):
        context = np.where(longer, context * np.uint64(BASE) + before[i:i + n], context)
        longer = longer & often[i:i + n]
    starts, ends = word_bounds(as_bytes(text))
    hard = np.concatenate([[0], np.cumsum(-spelling[ngram_codes(text)])])
    hard = hard[np.minimum(ends + 1, len(hard) - 1)] - hard[starts]
    return mix(context), words, np.minimum(np.rint(24 * np.log2(1 + hard)), 255).astype(np.uint64)


def word_difficulty(ngrams: np.ndarray) -> np.ndarray:
    """The negative log probability of each n-gram's word after its context.

    An n-gram holds 24 bits of its context's hash, 24 of its word's and 8 of the
    spelling. All n-grams of a context must be there. One seen once is known only
    from the text it is in, so it counts as unseen.
    """
    known, which, n = np.unique(ngrams >> np.uint64(8), return_inverse=True, return_counts=True)
    taken = np.where(n == 1, 1, discounts(n)[np.minimum(n, 3)])
    first = np.flatnonzero(np.diff(known >> np.uint64(24), prepend=np.uint64(1 << 63)))
    size = np.diff(first, append=len(known))
    total = np.repeat(np.add.reduceat(n, first), size)
    left = np.repeat(np.add.reduceat(taken, first), size) / total
    spelled = np.exp(1 - np.exp2((ngrams & np.uint64(255)).astype(float) / 24))
    return -np.log(np.maximum(((n - taken) / total)[which] + left[which] * spelled, 1e-300))


def text_difficulty(texts: DataFrame, spelling: np.ndarray, frequent: np.ndarray, parts: int) -> DataFrame:
    """``key`` and ``hard``, the summed difficulty of all words, of each text.

    ``texts`` has ``key``, ``language`` and ``text``. Its n-grams go to the parts
    that hold their contexts, some MB of texts in one row for each part, and only
    sums by text come back. ``frequent`` marks the slots of frequent words.
    """

    def chunks(batches: Iterator[pa.RecordBatch]):
        rows, size = [], 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                           batch.column(2).cast(pa.large_binary()).to_pylist()):
                rows.append(row)
                size += len(row[2] or b"") + 100
                if size > CHUNK_BYTES:
                    yield rows
                    rows, size = [], 0
        if rows:
            yield rows

    def spread(batches):
        for i, rows in enumerate(chunks(batches)):
            found = [word_ngrams(text, language % (1 << 64), spelling, frequent) for _, language, text in rows]
            context, word, hard = (np.concatenate(x) for x in zip(*found))
            part = (context >> np.uint64(24)) % np.uint64(parts)
            text = np.repeat(np.arange(len(rows)), [len(x[0]) for x in found])
            low = np.uint64((1 << 24) - 1)
            ngrams = (context & low) << np.uint64(32) | (word & low) << np.uint64(8) | hard
            order = np.argsort(part, kind="stable")
            ngrams, text = ngrams[order], text[order]
            ends = np.searchsorted(part[order], np.arange(parts + 1).astype(np.uint64))
            keys = np.array([key for key, _, _ in rows], np.int64).tobytes()
            chunk = TaskContext.get().partitionId() << 32 | i
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(parts), pa.int32()), "chunk": pa.array([chunk] * parts, pa.int64()),
                "keys": pa.array([keys if p == i % parts else None for p in range(parts)], pa.binary()),
                "words": pa.array([np.bincount(text[a:b], minlength=len(rows)).astype(np.int32).tobytes()
                                   for a, b in zip(ends, ends[1:])], pa.binary()),
                "ngrams": pa.array([ngrams[a:b].view(np.uint8).reshape(-1, 8)[:, :7].tobytes()
                                    for a, b in zip(ends, ends[1:])], pa.binary())})

    def score(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x, np.uint8).reshape(-1, 7) for x in table["ngrams"].to_pylist()]
        ngrams = np.zeros((sum(map(len, packed)), 8), np.uint8)
        np.concatenate(packed, out=ngrams[:, :7])
        hard = word_difficulty(ngrams.view(np.uint64).ravel()) if len(ngrams) else np.zeros(0)
        sums, at = [], 0
        for words in table["words"].to_pylist():
            words = np.frombuffer(words, np.int32)
            text = np.repeat(np.arange(len(words)), words)
            sums.append(np.bincount(text, hard[at:at + len(text)], len(words)).astype(np.float32).tobytes())
            at += len(text)
        return table.select(["chunk", "keys"]).append_column("sums", pa.array(sums, pa.binary()))

    def gather(table: pa.Table) -> pa.Table:
        keys = next(x for x in table["keys"].to_pylist() if x is not None)
        parts_of = sorted(table["sums"].to_pylist())
        return pa.table({"key": np.frombuffer(keys, np.int64),
                         "hard": sum(np.frombuffer(x, np.float32).astype(float) for x in parts_of)})

    return (texts.select("key", "language", "text")
            .mapInArrow(spread, "part int, chunk long, keys binary, words binary, ngrams binary")
            .groupBy("part").applyInArrow(score, "chunk long, keys binary, sums binary")
            .groupBy("chunk").applyInArrow(gather, "key long, hard double"))


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines seen before, words in repeated triples."""
    text = text or b""
    data = as_bytes(text)
    words = word_hashes(text)
    lead = np.count_nonzero((data & 0xC0) != 0x80)
    lines = [x for x in text.split(b"\n") if x.strip()]
    triples = runs_of_words(words, 3)
    _, which, n = np.unique(triples, return_inverse=True, return_counts=True)
    again = np.zeros(len(words) + 1, np.int64)
    if len(triples):
        at = np.flatnonzero(n[which] > 1)
        again[at] += 1
        np.add.at(again, at + 3, -1)
    return (len(words), lead - sum(map(text.count, b" \t\n\r\v\f")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), int(np.count_nonzero(np.cumsum(again)[:-1] > 0)))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_quality_rules(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang", width: float = 4.0) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and two perplexities.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    triples. The other texts of a language, each taken once, set its bands: the
    middle half of their log perplexities, widened by ``width`` times its extent.
    ``spelling_perplexity``, by character, is bounded on both sides. ``perplexity``,
    by word, is bounded above only: it is low for texts with copies, which are no
    worse for that. Null texts have no words. Documents without a language share
    one model and one band.
    """
    language, text = F.col(f"`{lang_col}`"), F.col(f"`{text_col}`")
    key = F.xxhash64(language, text).alias("key")
    codes, slots = count_texts(documents, text_col)
    spelling = kneser_ney(codes)
    hard = text_difficulty(documents.select(key, F.xxhash64(language).alias("language"), text.alias("text")),
                           spelling, slots > FREQUENT * slots.sum(), int(codes.sum()) // PART_BYTES + 1)

    def run(texts):
        found = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
        spelled = [-float(spelling[ngram_codes(t)].mean()) if t else None for t in texts]
        return {**{c: found[:, i] for i, c in enumerate(COUNTS)}, "spelled": pa.array(spelled, pa.float64())}

    rows = documents.select(F.col(f"`{id_col}`").alias("id"), language.alias("language"), key, text.alias("text"))
    found = (map_text(rows, "text", ", ".join(f"{c} long" for c in COUNTS) + ", spelled double", run)
             .join(hard.groupBy("key").agg(F.max("hard").alias("hard")), "key"))
    found = stored(found.withColumn("worded", F.expr("try_divide(hard, n_words)"))
                   .withColumn("base_failed", (F.col("n_words") < 50)
                               | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))), "counts")

    def bound(column, side):
        low, high = (F.percentile_approx(column, p, 10000) for p in (0.25, 0.75))
        return high + width * (high - low) if side == "high" else low - width * (high - low)

    bands = (found.where("not base_failed").dropDuplicates(["key"]).groupBy(F.col("language").alias("of"))
             .agg(bound("spelled", "low").alias("low"), bound("spelled", "high").alias("high"),
                  bound("worded", "high").alias("top")))
    inside = F.coalesce(F.col("spelled").between(F.col("low"), F.col("high"))
                        & (F.col("worded") <= F.col("top")), F.lit(False))
    return (found.join(bands, F.col("language").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(id_col), *COUNTS, "base_failed",
                    (~F.col("base_failed") & inside).alias("kept"),
                    F.exp("worded").alias("perplexity"), F.exp("spelled").alias("spelling_perplexity")))
