"""Incremental file ingestion: each new file in a landing folder is read once.

The schema is inferred from the files present on the first run and stored next
to the stream's checkpoint; later runs reuse it, so the stream's schema stays
fixed across restarts. Progress (which files were read) lives in the stream's
checkpoint, so a restarted query reads only files it has not seen.

Where upstream records may change, ``ingest_json_rescued`` keeps the values that
the schema cannot hold in a column of their own.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.sources import fs


def _schema_file(schema_location: str) -> str:
    return f"{schema_location.rstrip('/')}/schema"


def stored_schema(spark: SparkSession, landing_dir: str, fmt: str, schema_location: str,
                  infer_types: bool = True, options: dict | None = None,
                  declared: T.StructType | None = None) -> T.StructType:
    """The stream's stored schema, inferred from the landing folder on first use.

    ``infer_types=False`` reads every JSON primitive as a string (no type
    inference). Inference needs at least one landed file. ``declared`` names
    columns that the feed is known to have, with their types, whether or not the
    first files fill them.
    """
    path = _schema_file(schema_location)
    if fs.exists(spark, path):
        text = spark.read.text(path).first()["value"]
        return T.StructType.fromJson(json.loads(text))
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "json" and not infer_types:
        reader = reader.option("primitivesAsString", "true")
    schema = reader.load(landing_dir).schema
    if declared is not None:
        names = set(declared.names)
        schema = T.StructType([*declared.fields, *(f for f in schema.fields if f.name not in names)])
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode(
        "errorifexists").text(path)
    return schema


def ingest_stream(spark: SparkSession, landing_dir: str, fmt: str, schema_location: str,
                  infer_types: bool = True, options: dict | None = None,
                  declared: T.StructType | None = None) -> DataFrame:
    """A streaming DataFrame over new files of ``landing_dir`` with the stored schema."""
    schema = stored_schema(spark, landing_dir, fmt, schema_location, infer_types, options, declared)
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    return reader.load(landing_dir)


def with_arrival(df: DataFrame) -> DataFrame:
    """Tag rows with the time they were ingested and the file they came from.

    The file path comes from the scan's hidden ``_metadata`` column, which,
    unlike ``input_file_name()``, stays valid after joins.
    """
    return df.select("*", F.current_timestamp().alias("arrival_time"),
                     F.col("_metadata.file_path").alias("source_file"))


def parse_with_rescue(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """JSON records in column ``value`` as ``schema``'s columns and ``rescued``.

    ``rescued`` lists (field, value as text), by name, for each top-level field
    that the schema lacks and each value that does not fit its type. A line that
    is no JSON object is rescued whole under the name ``_corrupt_record``. Blank
    lines are skipped. A new field inside a nested record is not seen.
    """
    broken = "__broken"
    options = {"columnNameOfCorruptRecord": broken}

    def parsed(fields: list[T.StructField]) -> F.Column:
        return F.from_json("value", T.StructType([*fields, T.StructField(broken, T.StringType())]), options)

    names = [f.name for f in schema.fields]
    raw = F.from_json("value", "map<string,string>")
    rows = lines.where(F.trim("value") != "").select("value", parsed(schema.fields).alias("r"), raw.alias("raw"))
    keys = F.map_keys("raw")
    repeated = F.size(F.array_distinct(keys)) < F.size(keys)

    def unfit(f: T.StructField) -> F.Column:
        """A plain value that did not fit was read as NULL; others are parsed once more by themselves."""
        alone = parsed([f])[broken].isNotNull()
        if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
            alone = F.when(repeated, alone).otherwise(F.col("r")[f.name].isNull() & F.col("raw")[f.name].isNotNull())
        return F.col("r")[broken].isNotNull() & alone

    def entries(wanted) -> F.Column:
        return F.map_entries(F.map_filter("raw", lambda k, v: v.isNotNull() & wanted(k)))

    def named(name: str):
        return lambda k: k == name

    # No lambda contains a parser: it would run again for every field of the record.
    pair = "array<struct<field:string,value:string>>"
    kept = [F.when(unfit(f), entries(named(f.name)).cast(pair)).otherwise(F.array().cast(pair))
            for f in schema.fields]
    found = F.flatten(F.array(entries(lambda k: ~k.isin(names)).cast(pair), *kept))
    rescued = F.when(F.col("raw").isNull(), F.array(F.struct(F.lit("_corrupt_record"), F.col("value")))
                     .cast(pair)).otherwise(F.array_sort(found))
    return rows.select(*[F.col("r")[n].alias(n) for n in names], rescued.alias("rescued"))


def ingest_json_rescued(spark: SparkSession, landing_dir: str, schema_location: str,
                        declared: T.StructType | None = None) -> DataFrame:
    """A stream over new JSON-lines files that loses no value when fields change."""
    schema = stored_schema(spark, landing_dir, "json", schema_location, declared=declared)
    return parse_with_rescue(spark.readStream.text(landing_dir), schema)
