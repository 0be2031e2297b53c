"""Streaming sinks.

``AppendTable``: a Parquet folder written by Spark's file sink. The sink's
commit log (``_spark_metadata``) makes each micro-batch appear exactly once,
even when a batch is retried, and batch readers and later streams read only
committed files. A listener gathers the progress report of every micro-batch;
after each run they are appended to ``_history`` (one row per micro-batch with
its input rows and the metrics observed in it).

``replace_each_trigger``: complete-mode output. The Parquet sink cannot take
complete mode, so every micro-batch's full result is written as the next
version of a ``VersionedTable`` from ``foreachBatch``; a batch that the same
stream has already committed is skipped, so a replay writes nothing twice and a
stream with a new checkpoint loses nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from lakeshore.sources import fs
from lakeshore.tables.versioned import VersionedTable

# Reports arrive shortly after a query has ended.
REPORT_SECONDS = 120

HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("num_input_rows", T.LongType()),
    T.StructField("observed", T.StringType()),
])


class _Reports(StreamingQueryListener):
    """The progress of every micro-batch, by run.

    A query itself remembers only its latest reports.
    """

    def __init__(self):
        self.batches = defaultdict(list)
        self.ended = defaultdict(threading.Event)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        metrics = {name: row.asDict() for name, row in (p.observedMetrics or {}).items()}
        self.batches[str(p.runId)].append((p.batchId, p.timestamp, p.numInputRows, metrics))

    def onQueryTerminated(self, event):
        self.ended[str(event.runId)].set()


def _parse_ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(
        dt.timezone.utc).replace(tzinfo=None)


class AppendTable:
    """An append-only Parquet table fed by a stream."""

    def __init__(self, spark: SparkSession, path: str, comment: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._new_comment = comment
        self._reports: _Reports | None = None

    @property
    def runs(self) -> list[str]:
        """The folders of the times that the table was started over, oldest first."""
        return sorted(f.path for f in fs.list_dir(self.spark, f"{self.path}/_runs"))

    @property
    def folder(self) -> str:
        """Where the current rows lie: the table's own folder until it is started over."""
        runs = self.runs
        return runs[-1] if runs else self.path

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"

    def start_over(self) -> None:
        """Let the next stream write the table anew, from the first row of its source.

        A file sink skips batch numbers it has seen, so a new checkpoint needs a
        folder of its own. Readers see the new rows from now on; the old ones stay
        in their folder.
        """
        fs.mkdirs(self.spark, f"{self.path}/_runs/{len(self.runs) + 1:05d}")

    def exists(self) -> bool:
        return fs.exists(self.spark, f"{self.folder}/_spark_metadata")

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.folder)

    def comment(self) -> str | None:
        """The comment stored with the table when its first stream started."""
        stored = f"{self.path}/_comment"
        if not fs.exists(self.spark, stored):
            return None
        return self.spark.read.option("wholetext", True).text(f"{stored}/*.txt").first()[0].rstrip("\n")

    def num_rows(self) -> int:
        return self.read().count() if self.exists() else 0

    def read_stream(self) -> DataFrame:
        """The table as a stream: its rows so far, then each later batch."""
        return self.spark.readStream.schema(self.read().schema).parquet(self.folder)

    def write_stream(self, df: DataFrame, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", self.checkpoint))
        writer = (writer.trigger(processingTime=processing_time) if processing_time
                  else writer.trigger(availableNow=available_now))
        if self._new_comment and not fs.exists(self.spark, f"{self.path}/_comment"):
            (self.spark.createDataFrame([(self._new_comment,)], "comment string").coalesce(1)
             .write.text(f"{self.path}/_comment"))
        self._reports = _Reports()
        self.spark.streams.addListener(self._reports)
        return writer.start(self.folder)

    def record(self, query: StreamingQuery) -> list[dict]:
        """Append the ended query's micro-batches that read rows to ``_history``.

        ``query`` is the one that ``write_stream`` returned last.
        """
        rows = []
        run_id = str(query.runId)
        if not self._reports.ended[run_id].wait(REPORT_SECONDS):
            raise TimeoutError(f"the progress reports of run {run_id} are not complete")
        self.spark.streams.removeListener(self._reports)
        for batch, ts, n, metrics in self._reports.batches.pop(run_id, []):
            if n == 0 and not metrics:
                continue
            rows.append((run_id, batch, _parse_ts(ts), n, json.dumps(metrics, default=str)))
        if rows:
            (self.spark.createDataFrame(rows, HISTORY_SCHEMA).coalesce(1).write
             .mode("errorifexists").parquet(f"{self.path}/_history/{uuid.uuid4().hex}"))
        return [dict(zip(HISTORY_SCHEMA.fieldNames(), r)) for r in rows]

    def history(self) -> DataFrame:
        if not fs.exists(self.spark, f"{self.path}/_history"):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return (self.spark.read.schema(HISTORY_SCHEMA)
                .option("recursiveFileLookup", "true").parquet(f"{self.path}/_history"))


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a drain-and-stop (``availableNow``) query and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def drain_and_stop(query: StreamingQuery) -> StreamingQuery:
    """Process everything available to a timer-triggered query, then stop it."""
    query.processAllAvailable()
    query.stop()
    return query


def append_run(table: AppendTable, df: DataFrame) -> list[dict]:
    """One drain-and-stop run of ``df`` into ``table``; returns the batches written."""
    q = run(table.write_stream(df))
    return table.record(q)


def replace_each_trigger(df: DataFrame, table: VersionedTable, checkpoint: str,
                         available_now: bool = True,
                         processing_time: str | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Write the complete result of ``df`` as a new table version on every trigger.

    A streaming aggregation keeps its state in ``spark.sql.shuffle.partitions``
    partitions, fixed when its checkpoint is first created and not coalesced
    by adaptive execution. ``state_partitions`` sets that number for this
    query only (the session setting is restored once the query has started);
    size it to the state, e.g. one partition per few hundred MB of keys.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.fed_by(checkpoint).refresh()
        if table.batch_written(batch_id):
            return
        if table.exists():
            table.overwrite(batch, operation="STREAMING UPDATE", batch_id=batch_id,
                            check_schema=False)
        else:
            table.create_as(batch, operation="STREAMING UPDATE", batch_id=batch_id)

    writer = (df.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=available_now))
    return start_with_state(writer, df.sparkSession, state_partitions)


def start_with_state(writer: DataStreamWriter, spark: SparkSession,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Start a query whose new state gets ``state_partitions``; the session's setting is kept."""
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or saved))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
