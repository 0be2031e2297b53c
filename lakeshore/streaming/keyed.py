"""Tables kept up to date by key, in parts of which a micro-batch rewrites only those it touches.

``apply_by_key`` keeps the state of a change feed in buckets of the key's hash.
``update_by_part`` keeps the result of a streaming aggregation, say in days.
``count_changes`` brings counts over such a table up to date from its changed
parts, taking back what the old rows had counted; ``store_counts`` keeps and
publishes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.streaming.tables import start_with_state
from lakeshore.tables.versioned import VersionedTable

BUCKETS = 8


def _parts_of(rows: DataFrame, part: Column) -> list[int]:
    return [r[0] for r in rows.select(part.cast("long")).distinct().collect()]


def apply_by_key(table: VersionedTable, changes: DataFrame, keys: list[str],
                 apply: Callable[[DataFrame, DataFrame], DataFrame], batch_id: int,
                 buckets: int = BUCKETS) -> None:
    """Apply one micro-batch of ``changes`` to ``table``; a committed batch id is skipped.

    ``apply(state, changes)`` returns the new rows of the buckets that the changed
    keys fall into. ``buckets`` must stay the same for the table's whole life; size
    it to the state, e.g. a few hundred MB each.
    """
    table.refresh()
    if table.batch_written(batch_id):
        return
    if not table.exists():
        table.create(apply(None, changes.limit(0)).schema)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    changes.persist()
    try:
        touched = _parts_of(changes, bucket)
        table.replace_parts(apply(table.read_parts(touched), changes), bucket, touched, "APPLY CHANGES", batch_id)
    finally:
        changes.unpersist()


def update_by_part(df: DataFrame, table: VersionedTable, checkpoint: str, keys: list[str], part: Column,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Write each trigger's changed rows of the aggregation ``df`` into ``table``.

    A changed row replaces the one with equal ``keys``, NULL included. Only the
    parts that hold changed rows are rewritten. ``part`` gives a row's part as a
    whole number. A stream with a new checkpoint counts from the start, so its
    first batch empties the table; earlier versions stay readable.

    ``state_partitions`` is the number of partitions of the aggregation's state,
    fixed when its checkpoint is first created.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.fed_by(checkpoint).refresh()
        if table.batch_written(batch_id):
            return
        if not table.exists():
            table.create(batch.schema)
        elif not table.fed_before():
            table.delete()
        batch.persist()
        try:
            touched = _parts_of(batch, part)
            changed = batch.select(*[F.col(k).alias(f"__{k}") for k in keys])
            same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
            rows = table.read_parts(touched).join(changed, same, "left_anti").unionByName(batch)
            table.replace_parts(rows, part, touched, "STREAMING UPDATE", batch_id)
        finally:
            batch.unpersist()

    writer = (df.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return start_with_state(writer, df.sparkSession, state_partitions)


def count_changes(source: VersionedTable, counts: VersionedTable, group: str, count: str,
                  live: Column) -> DataFrame:
    """The groups of ``source`` whose number of live rows changed since ``counts`` was written.

    Columns: the group, old_count, new_count. Rows of changed parts count +1 as they
    are now and -1 as they were, so that unchanged parts are not read. ``source``
    must still hold the version that ``counts`` stands for.
    """
    done = json.loads(counts.entry()["parameters"])["source_version"] if counts.exists() else None
    parts = source.parts().keys() if done is None else source.changed_parts(done)
    rows = source.read_parts(parts).where(live).select(group, F.lit(1).alias("n"))
    if done is None:
        known = rows.select(F.col(group).alias("__group"), F.lit(0).alias("old_count")).limit(0)
    else:
        rows = rows.unionByName(source.read_parts(parts, done).where(live).select(group, F.lit(-1).alias("n")))
        known = counts.read().select(F.col(group).alias("__group"), F.col(count).alias("old_count"))
    moved = rows.groupBy(group).agg(F.sum("n").alias("moved")).where("moved <> 0")
    old = F.coalesce("old_count", F.lit(0)).cast("long")
    return (moved.join(known, F.col(group).eqNullSafe(F.col("__group")), "left")
            .select(group, old.alias("old_count"), (old + F.col("moved")).alias("new_count")))


def store_counts(source: VersionedTable, counts: VersionedTable, changes: VersionedTable, group: str,
                 count: str, live: Column, comment: str | None = None) -> None:
    """Bring ``counts`` (group, count, updated_time) up to date and publish what changed.

    ``changes`` gets the group with its old and new count and the version of
    ``source`` that brought it. A run that fails halfway publishes nothing twice.
    """
    version = source.refresh().version
    moved = count_changes(source, counts.refresh(), group, count, live).persist()
    try:
        published = moved.select(F.lit(version).cast("long").alias("source_version"), "*")
        if not changes.refresh().exists():
            changes.create(published.schema)
        if not changes.batch_written(version) and not moved.isEmpty():
            changes.append(published, batch_id=version)
        renewed = moved.select(group, F.col("new_count").alias(count))
        if counts.exists():
            same = F.col(group).eqNullSafe(F.col("__group"))
            kept = counts.read().select(group, count).join(moved.select(F.col(group).alias("__group")), same, "left_anti")
            renewed = kept.unionByName(renewed)
        stamped = renewed.where(F.col(count) > 0).select("*", F.current_timestamp().alias("updated_time"))
        if not counts.exists():
            counts.create(stamped.schema, comment)
        counts.overwrite(stamped, parameters={"source_version": version})
    finally:
        moved.unpersist()
