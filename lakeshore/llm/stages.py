"""Pipeline stages: functions of (spark, docs, folder) that return documents.

Every stage keeps all columns of its input, whatever else it has computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import remainder, stored, unused
from lakeshore.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from lakeshore.llm.near_duplicates import near_duplicates
from lakeshore.llm.secret_scan import redact, scan_secrets
from lakeshore.llm.sequence_packing import pack_documents
from lakeshore.llm.source_mixing import mix_sources

NUMBERED_BY_TEXT = 1 << 62  # ids from here on stand for a text

def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that can be told: no text, or none with letters."""
    model = learn_languages(docs, remainder("doc_id", 4) != 2)
    copy, lang, score = (unused(docs, c) for c in ("text_copy", "lang_pred", "lang_score"))
    found = identify_languages(docs.withColumn(copy, F.col("text")), model, copy, lang, score)
    return found.where(F.col(lang) != UNDETERMINED).select(*(F.col(f"`{c}`") for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest id.

    Rows without an id, or with one that several rows have, are told apart by
    their text: different texts are different documents. They come after all
    others in a group.
    """
    row, repeated = unused(docs, "row"), unused(docs, "repeated")
    ids = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                 .select(F.col("doc_id").alias(repeated)), "repeated-ids")
    by_text = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(NUMBERED_BY_TEXT)
    numbered = docs.join(ids, F.col("doc_id") == F.col(repeated), "left").withColumn(
        row, F.when(F.col("doc_id").isNotNull() & F.col(repeated).isNull(), F.col("doc_id")).otherwise(by_text))
    copies = near_duplicates(numbered, row).where("not kept").select(row).distinct()
    left = numbered.join(stored(copies, "copies"), row, "left_anti")
    own = [F.col(f"`{c}`") for c in docs.columns]
    once = left.where(F.col(row) >= NUMBERED_BY_TEXT).dropDuplicates([row])
    return left.where(F.col(row) < NUMBERED_BY_TEXT).select(*own).unionByName(once.select(*own))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by marks; documents and their order stay."""
    found = (scan_secrets(docs).where("spans <> ''")
             .select(F.col("doc_id").alias("_of"), F.col("text_key").alias("_key"), "spans", "copied")
             .dropDuplicates(["_of", "_key"]))
    spans = found.select(F.struct("*").alias(unused(docs, "secrets")))
    name = spans.columns[0]
    cleaned = F.udf(redact, "string", useArrow=True)
    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(
        cleaned("text", F.col(f"{name}.spans"), F.col(f"{name}.copied")))
    joined = docs.join(spans, docs.doc_id.eqNullSafe(spans[name]["_of"])
                       & (F.xxhash64(docs.text) == spans[name]["_key"]), "left")
    size = {"n_chars": F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.length("text"))
            .cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return joined.withColumn("text", text).withColumns(size).select(*(F.col(f"`{c}`") for c in docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in the order in which training should meet the sources."""
    return mix_sources(docs).orderBy("mix.slot", "mix.offset").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into sequences of equal length, numbered in the order of the mixture.

    Stored rows have no order, so each document's place in the mixture is worked out here.
    """
    place = unused(docs, "place")
    placed = mix_sources(docs).select("row.*", F.col("mix.slot").alias(place))
    return pack_documents(placed, place_col=place, with_text=True)
