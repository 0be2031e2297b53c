"""Language identification with one bit-sliced Bloom filter for all languages.

Each slot of the filter holds a bit mask with one bit per language, in as many
64-bit words as the languages need. An n-gram
sets the bits of its languages in ``HASHES`` slots; the AND of these slots tells
in one step which languages know it. A text is given the language that knows the
largest share of its n-grams, after the share that the language's own fill would
let through by chance has been taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import PrefixHash, map_text, mix

UNDETERMINED = "und"
SIZES = (3, 5)
SLOTS = 1 << 20
HASHES = 2
# ASCII letters in lower case, other ASCII as white space. In UTF-8 the Latin-1
# capitals lie 32 below their small letters.
_FOLD = bytes(c + 32 if 65 <= c <= 90 or 128 <= c <= 158 else c if c > 127 or 97 <= c <= 122 else 32
              for c in range(256))


@dataclass(frozen=True)
class LanguageFilter:
    languages: tuple[str, ...]
    slots: np.ndarray
    by_chance: np.ndarray


def _ngrams(text: bytes) -> np.ndarray:
    data = np.frombuffer(b" %s " % text.translate(_FOLD), np.uint8)
    sums = PrefixHash(data)
    return mix(np.concatenate([sums.windows(n) * np.uint64(2 * n + 1) for n in SIZES]))


def _places(ngrams: np.ndarray) -> list[np.ndarray]:
    return [(ngrams >> np.uint64(64 - 20 * (i + 1))).astype(np.int64) & (SLOTS - 1) for i in range(HASHES)]


def learn_languages(documents: DataFrame, usable: Column, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 300) -> LanguageFilter:
    """Learn from at most ``per_language`` whole texts of each language.

    An n-gram belongs to a language if at least two of its texts hold it, and at
    least a quarter of the share of texts that it has in any other language.
    """
    ids = documents.where(usable & F.col(lang_col).isNotNull()).select(id_col, lang_col)
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = (ids.withColumn("_place", F.row_number().over(order))
              .where(F.col("_place") <= per_language).select(id_col, F.col(lang_col).alias("language")))
    texts = (documents.select(id_col, F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), id_col).select("language", "text"))

    def distinct(batch):
        return {"grams": pa.array([np.unique(_ngrams(t or b"")).view(np.int64) for t in batch],
                                  pa.list_(pa.int64()))}

    seen = map_text(texts, "text", "grams array<long>", distinct)
    sizes = {r.language: r.n for r in chosen.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = tuple(sorted(sizes))
    found = (seen.select("language", F.explode("grams").alias("gram")).groupBy("language", "gram")
             .agg(F.count(F.lit(1)).alias("n")).where("n > 1").toArrow())
    grams = found["gram"].to_numpy().view(np.uint64)
    index = np.searchsorted(np.array(languages, dtype=str), found["language"].to_numpy().astype(str)
                            ) if languages else np.zeros(0, int)
    share = found["n"].to_numpy() / np.array([sizes[x] for x in languages] or [1])[index]
    distinct_grams, at = np.unique(grams, return_inverse=True)
    highest = np.zeros(len(distinct_grams))
    np.maximum.at(highest, at, share)
    own = share >= highest[at] / 4
    slots = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    for place in _places(grams[own]):
        np.bitwise_or.at(slots, (index[own] // 64, place), np.uint64(1) << (index[own] % 64).astype(np.uint64))
    fill = np.array([np.mean(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))])
    return LanguageFilter(languages, slots, fill ** HASHES)


def predict_language(model: LanguageFilter, text: bytes | None) -> tuple[str, float]:
    folded = (text or b"").translate(_FOLD)
    if not model.languages or not folded.strip() or (
            not folded.translate(None, bytes(range(128, 256))).strip()
            and not any(c.isalpha() for c in text.decode("utf-8", "replace"))):
        return UNDETERMINED, 0.0
    ngrams = _ngrams(text)
    masks = np.bitwise_and.reduce([model.slots[:, p] for p in _places(ngrams)])
    known = np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(model.languages))])
    scores = (known / max(1, len(ngrams)) - model.by_chance) / (1 - model.by_chance)
    best = int(np.argmax(scores))
    return model.languages[best], float(np.clip(scores[best], 0, 1))


def identify_languages(documents: DataFrame, model: LanguageFilter, text_col: str = "text",
                       lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """The other columns of ``documents`` with the language of each whole text.

    A text that is null or has no letter is ``und`` with score 0. Of languages
    with equal scores the first in alphabetical order is taken.
    """
    def run(texts):
        found = [predict_language(model, t) for t in texts]
        return {lang_name: pa.array([x[0] for x in found], pa.string()),
                score_name: pa.array([x[1] for x in found], pa.float64())}

    return map_text(documents, text_col, f"`{lang_name}` string, `{score_name}` double", run)
