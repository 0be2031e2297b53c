"""Querying files in place: JSON, text, CSV, Parquet and raw bytes.

These are thin, explicit wrappers over ``spark.read`` that fix the options the
jobs rely on, so every caller reads a format the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None,
              infer_types: bool = True) -> DataFrame:
    """JSON lines from a file, a glob or a folder; schema inferred unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    elif not infer_types:
        reader = reader.option("primitivesAsString", "true")
    return reader.json(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line."""
    return spark.read.text(path)


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV with default options: comma-separated, no header, all strings."""
    return spark.read.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ";",
             header: bool = True) -> DataFrame:
    """Typed CSV with a declared schema; empty fields read as NULL."""
    return spark.read.schema(schema).csv(path, sep=sep, header=header)


def write_csv(df: DataFrame, path: str, sep: str = ";", header: bool = True,
              mode: str = "append") -> None:
    """Write CSV files keeping leading and trailing spaces of values."""
    (df.write.mode(mode).option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path, sep=sep, header=header))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the path of the file each row was read from (selected at the scan)."""
    return df.select("*", F.col("_metadata.file_path").alias(name))


def file_inventory(spark: SparkSession, path: str, with_content: bool = False,
                   glob: str | None = None) -> DataFrame:
    """The files of a folder as rows: path, modificationTime, length[, content].

    Spark's binary-file source lists in parallel; when ``content`` is not
    selected it is pruned and no file is opened. Hidden files (``_x``, ``.x``)
    and folders are not listed.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path)
    cols = ["path", "modificationTime", "length"] + (["content"] if with_content else [])
    return df.select(*cols)


# Session setting that holds the root folder of landed datasets; SQL reads it
# through ``${lakeshore.dataset.root}`` substitution.
DATASET_ROOT_CONF = "lakeshore.dataset.root"


def set_dataset_root(spark: SparkSession, root: str) -> None:
    spark.conf.set(DATASET_ROOT_CONF, root)


def create_table_from_files(spark: SparkSession, table: str, fmt: str,
                            relative_path: str) -> DataFrame:
    """``CREATE TABLE t AS SELECT *, source_file FROM <fmt>.`${root}/<path>```.

    The dataset root comes from the session setting ``lakeshore.dataset.root``
    and each row records the file it came from.
    """
    spark.sql(f"CREATE TABLE {table} AS SELECT *, _metadata.file_path AS source_file "
              f"FROM {fmt}.`${{{DATASET_ROOT_CONF}}}/{relative_path}`")
    return spark.table(table)


def register_csv_table(spark: SparkSession, table: str, columns_ddl: str, location: str,
                       sep: str = ";", header: bool = True) -> DataFrame:
    """``CREATE TABLE t (cols) USING CSV OPTIONS (...) LOCATION p``: the files stay
    where they are and are read on every query."""
    spark.sql(f"CREATE TABLE {table} ({columns_ddl}) USING CSV "
              f"OPTIONS (header '{str(header).lower()}', delimiter '{sep}') LOCATION '{location}'")
    return spark.table(table)


def refresh_table(spark: SparkSession, table: str) -> None:
    """``REFRESH TABLE``: drop the cached file listing so new files become visible."""
    spark.catalog.refreshTable(table)
