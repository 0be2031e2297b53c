"""Corpus operators and stages on ids and texts that are unusual; all rows are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm import stages
from lakeshore.llm.components import components
from lakeshore.llm.language_id import identify_languages, learn_languages
from lakeshore.llm.queries import packed_sequences
from lakeshore.llm.quality_classifier import BITS, score_quality
from tests.llm.test_corpus_operators import prose

SCHEMA = "doc_id long, text string, row int, repeated string, component_id int, source string"


def test_different_texts_with_one_id_all_stay(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    near = " ".join(["changed", *a.split()[1:]])
    rows = [(1, a), (1, b), (1, b), (2, near), (None, c), (None, c), (None, prose(4, 60)), (3, c), (4, None), (4, None)]
    docs = spark.createDataFrame([(*r, 1, "x", 2, "s") for r in rows], SCHEMA)
    kept = stages.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(1, b), (2, near), (0, prose(4, 60)), (3, c), (4, "")])


def test_scores_stay_between_zero_and_one(spark):
    texts = [None, "", " ", "\n\n", "a", "two words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = np.random.default_rng(1).normal(size=(1 << BITS) + 1)
    scores = [r.score for r in score_quality(docs, model).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 and not math.isnan(s) for s in scores) and scores[:4] == [0, 0, 0, 0]


def test_more_languages_than_bits_in_a_word(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(100 * i + j, prose(1000 * i + j, 40, letters[i % 26] + letters[(i * 7 + i // 26 + 1) % 26] + letters[(i * 3 + 5) % 26]),
             f"l{i:03}") for i in range(70) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs, learn_languages(docs, F.lit(True)))
    right = found.where("lang = lang_pred").count()
    assert right > 0.9 * len(rows)


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    from lakeshore.llm import components as module
    written = []
    monkeypatch.setattr(module, "stored", lambda df, name: written.append(name) or df.checkpoint())
    links = spark.createDataFrame([(i, i + 1) for i in range(1000)], "a long, b long")
    assert components(links).select("component").distinct().collect() == [(0,)]
    assert written.count("moves") < 25


def test_packing_ignores_other_columns(spark, tmp_path):
    rows = [(i, prose(i, 30), 1, "x", 2, "s") for i in range(5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in packed_sequences(spark, str(tmp_path)).collect()} == set(range(5))
