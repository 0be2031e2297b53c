"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm import stages
from lakeshore.session import new_run_dir

STAGES = [
    ("language", stages.known_languages),
    ("near_duplicates", stages.one_of_each),
    ("secrets", stages.without_secrets),
    ("mixing", stages.mixed),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
