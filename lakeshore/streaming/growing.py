"""Incremental ingestion into a table whose schema grows with the files that land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshore.tables.versioned import VersionedTable

_FILES = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def ingest_growing(spark: SparkSession, landing_dir: str, table: VersionedTable, checkpoint: str,
                   files_per_batch: int = 1000) -> StreamingQuery:
    """Append the JSON-lines files that landed since the last run to ``table``.

    The stream hands out the names of new files, each once across runs. Every
    batch is read with the fields and types found in its own files, so that none
    can be missed, and the table's schema grows by what is new: fields, nested ones
    too, and wider number types. Earlier rows are not rewritten. The history notes
    which fields each version added.

    A field that is NULL or an empty array throughout a batch counts as absent from it.
    """
    def append(names: DataFrame, batch_id: int) -> None:
        table.fed_by(checkpoint).refresh()
        files = [r.path for r in names.collect()]
        if not files or table.batch_written(batch_id):
            return
        rows = spark.read.option("dropFieldIfAllNull", True).json(files)
        if not table.exists():
            table.create(T.StructType([]))
        table.append(rows, operation="STREAMING APPEND", batch_id=batch_id, grow_schema=True)

    names = (spark.readStream.schema(_FILES).format("binaryFile")
             .option("maxFilesPerTrigger", files_per_batch).load(landing_dir).select("path"))
    return (names.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def follow_appends(table: VersionedTable, process, checkpoint: str) -> StreamingQuery:
    """Call ``process(rows, batch_id)`` with the rows appended to ``table`` since the last run.

    The stream reads the table's history, so it sees committed appends alone and
    each once. Updates, compaction and clustering, which write rows anew, do not
    disturb it.
    """
    def hand_over(entries: DataFrame, batch_id: int) -> None:
        versions = [r.version for r in entries.where("num_inserted_rows > 0 AND operation <> 'MERGE'").collect()]
        if versions:
            process(table.refresh().appended(versions), batch_id)

    return (table.follow_history().writeStream.foreachBatch(hand_over)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
