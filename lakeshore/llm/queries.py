"""The corpus operators over a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (embedding_dedup, embedding_whitening, language_id, licence_scan, near_duplicates,
                           passage_dedup, perplexity_rules, quality_classifier, secret_scan, sequence_packing,
                           source_mixing, vector_search)
from lakeshore.llm.common import remainder, stored
from lakeshore.sources.datasets import read_table


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with copied examples told from live ones."""
    return secret_scan.scan_secrets(read_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mixture of all sources."""
    mixed = source_mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("row.doc_id", "row.source", "mix.*")


def document_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's pieces in training sequences, near duplicates kept apart."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    groups = (near_duplicates.near_duplicates(docs).where("doc_id is not null")
              .groupBy(F.col("doc_id").alias("id")).agg(F.first("component_id").alias("cluster")))
    return sequence_packing.pack_documents(docs, clusters=stored(groups, "groups"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    fold = remainder("doc_id", 4)
    model = language_id.learn_languages(docs, fold != 2)
    found = language_id.identify_languages(
        docs.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    fold = remainder("doc_id", 5)
    model = quality_classifier.train_quality(docs, read_table(spark, root, "labels"), fold != 0)
    scored = quality_classifier.score_quality(
        docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, repetition and perplexity of every document, and whether it is kept."""
    return perplexity_rules.apply_quality_rules(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return vector_search.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every document; sources and their languages are the directories."""
    path = F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string"))
    return licence_scan.scan_licences(read_table(spark, root, "documents"), path)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return passage_dedup.remove_repeated_passages(read_table(spark, root, "documents"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near duplicates of every vector among those of its label."""
    return embedding_dedup.embedding_duplicates(read_table(spark, root, "embeddings"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 16 widest uncorrelated components of every vector."""
    white = embedding_whitening.whiten_embeddings(read_table(spark, root, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))
