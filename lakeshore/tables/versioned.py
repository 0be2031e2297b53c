"""Versioned tables on plain Parquet.

Layout under the table folder::

    data/v00000003-1a2b3c/part-*.parquet   one folder per written batch
    _history/v00000003/part-*.parquet      one row per version

A version is the list of folders and single files it reads (``data_paths``).
Appends add a folder, so they cost only the new rows. Updates, deletes and merges
find the files that hold matching rows, write those anew and list all others
again. A table may be kept in parts (a folder each), so that a batch replaces the
parts it touches. Compaction rewrites small files alone. A restore lists the paths
of an older version again without copying data. Every version stays readable until
``vacuum`` removes what no retained version lists, or ``erase`` removes the files
that held somebody's rows.

One writer per table is required. The history row is written with
``errorifexists``, which stops most accidental second writers but is no lock. A
run that fails before its history row leaves an unlisted folder, which no
version reads.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import changes
from lakeshore.sources import fs
from lakeshore.sources.schemas import added_fields, merge_schemas, under_schema

DEFAULT_RETENTION_HOURS = 168
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

HISTORY_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("parameters", T.StringType()),
    T.StructField("num_rows", T.LongType()),
    T.StructField("num_written_rows", T.LongType()),
    T.StructField("num_updated_rows", T.LongType()),
    T.StructField("num_inserted_rows", T.LongType()),
    T.StructField("num_deleted_rows", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("data_paths", T.ArrayType(T.StringType())),
    T.StructField("schema_json", T.StringType()),
    T.StructField("schema_versions", T.ArrayType(T.LongType())),
    T.StructField("comment", T.StringType()),
    T.StructField("stream_id", T.StringType()),
])

# Columns of located rows: their file and their number in it.
FILE, ROW = "__file", "__row"
# The column whose values name the folders of a write in parts; not hidden like names with "_" first.
PART = "lakeshore_part"

# Data folders written by this process, the only ones ``vacuum`` may remove.
_WRITTEN_HERE: set[str] = set()


class SchemaMismatchError(ValueError):
    """A write whose columns or types differ from the table's schema."""


class RetentionTooShortError(ValueError):
    """A vacuum retention below the safety minimum without an explicit override."""


class ErasedVersionError(LookupError):
    """A version from before an erasure, which has lost files since."""


def _inside(path: str) -> str:
    """A path below the table's ``data`` folder, however its file system is spelled."""
    return path[path.rindex("/data/") + 6:]


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    def strip(dt_: T.DataType) -> str:
        return dt_.simpleString()
    return ([(f.name, strip(f.dataType)) for f in a.fields]
            == [(f.name, strip(f.dataType)) for f in b.fields])


class VersionedTable:
    """A table whose every write is a numbered, readable version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.stream_id: str | None = None
        self._entries: dict[int, dict] = {}
        self.refresh()

    # ------------------------------------------------------------ history
    @property
    def history_path(self) -> str:
        return f"{self.path}/_history"

    def _history_frame(self, version: int | None = None) -> DataFrame:
        where = self.history_path if version is None else f"{self.history_path}/v{version:08d}"
        return self.spark.read.schema(HISTORY_SCHEMA).option("recursiveFileLookup", "true").parquet(where)

    def refresh(self) -> "VersionedTable":
        """See versions that others have committed; only the latest row is read."""
        names = (f.path.rsplit("/", 1)[-1] for f in fs.list_dir(self.spark, self.history_path))
        versions = sorted(int(n[1:]) for n in names)
        while versions and self._load(versions[-1]) is None:
            versions.pop()
        self._latest = versions[-1] if versions else None
        return self

    def _load(self, version: int) -> dict | None:
        if version not in self._entries:
            row = self._history_frame(version).first()
            if row is None:
                return None
            self._entries[version] = row.asDict()
        return self._entries[version]

    def entries(self) -> list[dict]:
        """All version entries, oldest first."""
        if not self.exists():
            return []
        return [r.asDict() for r in self._history_frame().orderBy("version").collect()]

    def exists(self) -> bool:
        return self._latest is not None

    def history(self) -> DataFrame:
        """One row per version, newest first (``DESCRIBE HISTORY``)."""
        return (self._history_frame()
                .select("version", "timestamp", "operation", "parameters", "num_rows",
                        "num_written_rows", "num_updated_rows", "num_inserted_rows",
                        "num_deleted_rows", "batch_id")
                .orderBy(F.desc("version")))

    def entry(self, version: int | None = None) -> dict:
        if self._latest is None:
            raise FileNotFoundError(f"no table at {self.path}")
        if version is None:
            version = self._latest
        if not 0 <= version <= self._latest:
            raise KeyError(f"{self.path} has no version {version}")
        return self._load(version)

    @property
    def version(self) -> int:
        return self.entry()["version"]

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.entry()["schema_json"]))

    def batch_written(self, batch_id: int) -> bool:
        """Whether the stream that feeds the table has already committed this micro-batch.

        Batch ids start again with every new checkpoint, so they count only
        together with the id of the stream.
        """
        if not self.exists():
            return False
        found = self._history_frame().where((F.col("batch_id") == batch_id)
                                            & F.col("stream_id").eqNullSafe(self.stream_id))
        return not found.isEmpty()

    def fed_before(self) -> bool:
        """Whether the stream that feeds the table now has written to it before."""
        return not self._history_frame().where(F.col("stream_id") == self.stream_id).isEmpty()

    def fed_by(self, checkpoint: str) -> "VersionedTable":
        """Commit the next micro-batches under the id of the stream with this checkpoint."""
        stored = self.spark.read.text(f"{checkpoint}/metadata").first()[0]
        self.stream_id = json.loads(stored)["id"]
        return self

    # ------------------------------------------------------------ reads
    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (latest when None), ``VERSION AS OF n``."""
        e = self._intact(version)
        return self._read(e["data_paths"] or [], e)

    def _intact(self, version: int | None) -> dict:
        """The version's entry, unless a later erasure has taken files from it."""
        e = self.entry(version)
        if e["version"] < self._latest:
            later = self._history_frame().where(
                (F.col("operation") == "ERASE") & (F.col("version") > e["version"])
                & (F.get_json_object("parameters", "$.erased_files").cast("long") > 0))
            if not later.isEmpty():
                raise ErasedVersionError(f"version {version} of {self.path} is from before an erasure")
        return e

    def appended(self, versions: Iterable[int]) -> DataFrame:
        """The rows that some versions added by an append, each in a folder of its own."""
        folders = [f"{self.path}/data/{_inside(p).split('/')[0]}" for v in versions
                   for p in self.entry(v)["data_paths"][-1:]]
        return self._read(folders, self.entry())

    def follow_history(self) -> DataFrame:
        """The version entries as a stream: those so far, then each later one."""
        return (self.spark.readStream.schema(HISTORY_SCHEMA).option("recursiveFileLookup", "true")
                .parquet(self.history_path))

    def _schema_of(self, e: dict) -> T.StructType:
        return T.StructType.fromJson(json.loads(e["schema_json"]))

    def _read(self, paths: Iterable[str], e: dict, located: bool = False) -> DataFrame:
        """The rows of some paths of version ``e``, on demand with the place of each.

        Files from before the schema grew are read with the schema they were
        written with; a folder's name tells its version.
        """
        schema = self._schema_of(e)
        place = [T.StructField(FILE, T.StringType()), T.StructField(ROW, T.LongType())]
        wanted = T.StructType(schema.fields + place) if located else schema
        groups: dict[int, list[str]] = {}
        for path in paths:
            written = int(re.match(r"v(\d+)-", _inside(path))[1])
            since = max((v for v in e["schema_versions"] if v <= written), default=e["version"])
            groups.setdefault(since, []).append(path)
        found = None
        for since, group in groups.items():
            own = schema if since == max(e["schema_versions"]) else self._schema_of(self.entry(since))
            part = self._folders(own, group)
            if located:
                part = part.select("*", F.col("_metadata.file_path").alias(FILE),
                                   F.col("_metadata.row_index").alias(ROW))
            if own != schema:
                part = under_schema(part, wanted)
            found = part if found is None else found.union(part)
        return self.spark.createDataFrame([], wanted) if found is None else found

    def _folders(self, schema: T.StructType, paths: list[str]) -> DataFrame:
        """Read many folders, listed by a few tasks: one task for each takes longer than the listing."""
        saved = self.spark.conf.get(LISTING_TASKS)
        self.spark.conf.set(LISTING_TASKS, str(min(int(saved), 2 * self.spark.sparkContext.defaultParallelism)))
        try:
            return self.spark.read.schema(schema).parquet(*paths)
        finally:
            self.spark.conf.set(LISTING_TASKS, saved)

    def _rows_by_file(self, rows: DataFrame) -> dict[str, int]:
        """How many of the located rows each file holds: one entry per file, however many rows."""
        return {r[FILE]: r["count"] for r in rows.groupBy(FILE).count().collect()}

    def _without(self, files: Iterable[str]) -> list[str]:
        """The current paths without some files; a folder that holds one is listed file by file."""
        gone = {_inside(f) for f in files}
        folders = {f.rsplit("/", 1)[0] for f in gone}
        kept = []
        for path in self.entry()["data_paths"] or []:
            if _inside(path) in folders:
                kept += [f.path for f in fs.list_dir(self.spark, path) if _inside(f.path) not in gone]
            elif _inside(path) not in gone:
                kept.append(path)
        return kept

    # ------------------------------------------------------------ writing
    def _new_dir(self, version: int) -> str:
        return f"{self.path}/data/v{version:08d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, operation: str, data_paths: list[str], schema: T.StructType,
                num_rows: int | None, parameters: dict | None = None,
                metrics: dict | None = None, batch_id: int | None = None,
                comment: str | None = None, schema_versions: list[int] | None = None) -> int:
        version = self._next_version()
        last = self.entry() if self.exists() else None
        if schema_versions is None:
            same = last is not None and self._schema_of(last) == schema
            schema_versions = last["schema_versions"] if same else [version]
        m = metrics or {}
        row = {
            "version": version,
            "timestamp": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            "operation": operation,
            "parameters": json.dumps(parameters or {}, sort_keys=True),
            "num_rows": num_rows,
            "num_written_rows": m.get("written"),
            "num_updated_rows": m.get("updated"),
            "num_inserted_rows": m.get("inserted"),
            "num_deleted_rows": m.get("deleted"),
            "batch_id": batch_id,
            "data_paths": list(data_paths),
            "schema_json": schema.json(),
            "schema_versions": schema_versions,
            "comment": comment if comment is not None or last is None else last["comment"],
            "stream_id": self.stream_id if batch_id is not None else None,
        }
        frame = self.spark.createDataFrame([tuple(row[f.name] for f in HISTORY_SCHEMA.fields)],
                                           HISTORY_SCHEMA)
        frame.coalesce(1).write.mode("errorifexists").parquet(
            f"{self.history_path}/v{version:08d}")
        self._entries[version], self._latest = row, version
        return version

    def _write(self, df: DataFrame, version: int, extra_metrics: list[Column] | None = None,
               write_cols: list[str] | None = None, max_records_per_file: int | None = None,
               parts: str | None = None) -> tuple[str, dict]:
        """Write ``df`` into a new data folder; return it and observed counts."""
        target = self._new_dir(version)
        obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("written")] + (extra_metrics or [])
        observed = df.observe(obs, *metrics)
        if write_cols is not None:
            observed = observed.select(*write_cols)
        writer = observed.write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        if parts:
            writer = writer.partitionBy(parts)
        writer.parquet(target)
        _WRITTEN_HERE.add(target)
        return target, {k: int(v) if v is not None else None for k, v in obs.get.items()}

    def _next_version(self) -> int:
        return self._latest + 1 if self.exists() else 0

    def _checked(self, df: DataFrame) -> DataFrame:
        """``df`` with the table's column order; raise on any schema difference."""
        schema = self.schema
        names = [f.name for f in schema.fields]
        if sorted(df.columns) != sorted(names):
            raise SchemaMismatchError(
                f"columns {df.columns} do not match table columns {names}")
        aligned = df.select(*names)
        if not _same_columns(T.StructType([T.StructField(f.name, f.dataType)
                                           for f in aligned.schema.fields]),
                             T.StructType([T.StructField(f.name, f.dataType)
                                           for f in schema.fields])):
            raise SchemaMismatchError(
                f"types {aligned.schema.simpleString()} do not match {schema.simpleString()}")
        return aligned

    # ------------------------------------------------------------ statements
    def create(self, schema: T.StructType, comment: str | None = None,
               if_not_exists: bool = False) -> int:
        """``CREATE TABLE t (cols)``: version 0, no rows."""
        if self.exists():
            if if_not_exists:
                return self.version
            raise FileExistsError(f"table exists at {self.path}")
        return self._commit("CREATE TABLE", [], schema, 0, comment=comment)

    def create_as(self, df: DataFrame, comment: str | None = None,
                  operation: str = "CREATE TABLE AS SELECT",
                  max_records_per_file: int | None = None,
                  batch_id: int | None = None) -> int:
        """``CREATE TABLE t AS SELECT``; also ``CREATE OR REPLACE`` when the table exists."""
        version = self._next_version()
        target, m = self._write(df, version, max_records_per_file=max_records_per_file)
        return self._commit(operation, [target], df.schema, m["written"],
                            metrics=m, comment=comment, batch_id=batch_id)

    def replace(self, df: DataFrame, comment: str | None = None) -> int:
        """``CREATE OR REPLACE TABLE t AS SELECT``: new rows and schema, history kept."""
        return self.create_as(df, comment, operation="CREATE OR REPLACE TABLE AS SELECT")

    def append(self, df: DataFrame, operation: str = "WRITE", batch_id: int | None = None,
               parameters: dict | None = None, grow_schema: bool = False) -> int:
        """``INSERT INTO``: adds a data folder; earlier rows are not rewritten.

        With ``grow_schema`` new fields of ``df``, nested ones too, and wider types
        become part of the table's schema. Earlier rows then read as NULL there.
        """
        prev, schema = self.entry(), self.schema
        since = list(prev["schema_versions"])
        parameters = parameters or {"mode": "Append"}
        version = self._next_version()
        if grow_schema:
            grown = merge_schemas(schema, df.schema)
            if not _same_columns(grown, schema):
                parameters = {**parameters, "added_fields": added_fields(schema, grown)}
                schema, since = grown, [*since, version]
            checked = under_schema(df, schema)
        else:
            checked = self._checked(df)
        target, m = self._write(checked, version)
        rows = prev["num_rows"] + m["written"] if prev["num_rows"] is not None else None
        return self._commit(operation, [*(prev["data_paths"] or []), target], schema,
                            rows, parameters=parameters,
                            metrics={**m, "inserted": m["written"]}, batch_id=batch_id,
                            schema_versions=since)

    def insert_by_position(self, df: DataFrame) -> int:
        """``INSERT INTO t VALUES``: columns matched by place and cast to the table's types.

        A value that cannot be cast fails the insert, which then adds no version.
        """
        fields = self.schema.fields
        if len(df.columns) != len(fields):
            raise SchemaMismatchError(f"{len(df.columns)} values for {len(fields)} columns")
        named = df.toDF(*(f"_{i}" for i in range(len(fields))))
        return self.append(named.select(*(F.col(f"_{i}").cast(f.dataType).alias(f.name)
                                          for i, f in enumerate(fields))))

    def overwrite(self, df: DataFrame, operation: str = "WRITE", batch_id: int | None = None,
                  check_schema: bool = True, parameters: dict | None = None) -> int:
        """``INSERT OVERWRITE``: replaces all rows and keeps the schema."""
        checked = self._checked(df) if check_schema else df
        version = self._next_version()
        target, m = self._write(checked, version)
        return self._commit(operation, [target], checked.schema, m["written"],
                            parameters={"mode": "Overwrite", **(parameters or {})}, metrics=m, batch_id=batch_id)

    def _rewrite(self, operation: str, files: dict[str, int], rows: DataFrame,
                 metrics: list[Column], parameters: dict | None = None,
                 known: dict | None = None, batch_id: int | None = None) -> int:
        """Replace ``files`` by ``rows``; all other files stay as they are."""
        e = self.entry()
        held = self._read(files, e).count() if files else 0
        kept = self._without(files)
        version = self._next_version()
        target, m = self._write(rows, version, metrics, write_cols=[f.name for f in self.schema.fields])
        num_rows = e["num_rows"] - held + m["written"] if e["num_rows"] is not None else None
        return self._commit(operation, [*kept, target] if m["written"] else kept, self.schema, num_rows,
                            parameters=parameters, metrics={**m, **(known or {})}, batch_id=batch_id)

    def _located(self) -> DataFrame:
        e = self.entry()
        return self._read(e["data_paths"] or [], e, located=True)

    def update(self, predicate: Column, assignments: dict[str, Column]) -> int:
        """``UPDATE t SET ... WHERE p``: rewrites the files that hold matching rows."""
        files = self._rows_by_file(self._located().where(predicate))
        plan = changes.update_where(self._read(files, self.entry()), predicate, assignments)
        return self._rewrite("UPDATE", files, plan, [F.count_if(F.col(changes.UPDATED)).alias("updated")],
                             {"predicate": str(predicate)})

    def delete(self, predicate: Column | None = None) -> int:
        """``DELETE FROM t [WHERE p]``: rewrites the files that hold matching rows.

        Without a predicate no file is read or written. Older versions stay readable.
        """
        e = self.entry()
        if predicate is None:
            return self._commit("DELETE", [], self.schema, 0, parameters={"predicate": "true"},
                                metrics={"written": 0, "deleted": e["num_rows"]})
        files = self._rows_by_file(self._located().where(predicate))
        return self._rewrite("DELETE", files, changes.delete_where(self._read(files, e), predicate), [],
                             {"predicate": str(predicate)}, {"deleted": sum(files.values())})

    def upsert(self, source: DataFrame, keys: list[str], matched_condition, matched_set: dict) -> int:
        """``MERGE INTO t USING s``: see ``changes.merge_upsert`` for the arguments.

        Only files with rows to update are rewritten. New rows are added in the same version.
        """
        e = self.entry()
        found = changes.merge_matched(self._located(), source, keys, matched_condition, matched_set)
        files = self._rows_by_file(found.where(F.col(changes.UPDATED)))
        merged = changes.merge_matched(self._read(files, e), source, keys, matched_condition, matched_set
                                       ).unionByName(changes.merge_unmatched(self.read(), source, keys))
        return self._rewrite("MERGE", files, merged,
                             [F.count_if(F.col(changes.UPDATED)).alias("updated"),
                              F.count_if(F.col(changes.INSERTED)).alias("inserted")])

    def erase(self, column: str, values: DataFrame) -> list[str]:
        """Delete the rows whose ``column`` equals one of ``values``, from all files of the table.

        ``values`` has one column. The current files that hold such rows are written
        anew without them. Then every file that held one is removed, whichever version
        or failed write it is from; other files stay as they are. Versions from before
        can't be read any more if a file was removed. NULL equals nothing.

        Only files that this process wrote are removed. Returns the others that still
        hold such rows, for whoever owns them to remove. An erasure that failed halfway
        is finished by the next one.
        """
        e, version = self.entry(), self._next_version()
        values = values.toDF("__value")
        same = F.col(column) == F.col("__value")
        if not fs.exists(self.spark, f"{self.path}/data"):
            self._commit("ERASE", [], self.schema, e["num_rows"], {"column": column, "erased_files": 0}, {"deleted": 0})
            return []
        stored = (self.spark.read.schema(T.StructType([self.schema[column]])).option("recursiveFileLookup", "true")
                  .parquet(f"{self.path}/data").select(column, F.col("_metadata.file_path").alias(FILE)))
        holding = self._rows_by_file(stored.join(values, same, "left_semi"))
        paths = e["data_paths"] or []
        listed = {_inside(p) for p in paths}
        current = {f: n for f, n in holding.items() if listed & {_inside(f), _inside(f).rsplit("/", 1)[0]}}
        kept, m = paths, {"written": 0}
        if current:
            kept = self._without(current)
            rows = self._read(current, e, located=True).join(values, same, "left_anti").drop(ROW)
            if all(f"/{PART}=" in p for p in paths):
                part = F.regexp_extract(FILE, f"/{PART}=(-?[0-9]+)/", 1).cast("long")
                folder, m = self._write(rows.withColumn(PART, part).drop(FILE), version, parts=PART)
                kept = kept + [f.path for f in fs.list_dir(self.spark, folder) if f.is_dir]
            else:
                folder, m = self._write(rows.drop(FILE), version)
                kept = kept + [folder] * (m["written"] > 0)
        gone = sum(current.values())
        self._commit("ERASE", kept, self.schema, e["num_rows"] - gone if e["num_rows"] is not None else None,
                     {"column": column, "erased_files": len(holding)}, {**m, "deleted": gone})
        left = []
        for path in sorted(holding):
            if f"{self.path}/data/{_inside(path).split('/')[0]}" in _WRITTEN_HERE:
                fs.delete_tree(self.spark, path)
            else:
                left.append(path)
        return left

    # ------------------------------------------------------------ parts
    def parts(self, version: int | None = None) -> dict[int, list[str]]:
        """The folders and files of each part, for a table that ``replace_parts`` writes."""
        found: dict[int, list[str]] = {}
        for path in self.entry(version)["data_paths"] or []:
            found.setdefault(int(re.search(f"/{PART}=(-?[0-9]+)", path)[1]), []).append(path)
        return found

    def read_parts(self, parts: Iterable[int], version: int | None = None) -> DataFrame:
        held = self.parts(version)
        return self._read([path for p in sorted(parts) for path in held.get(p, [])], self._intact(version))

    def changed_parts(self, since: int, until: int | None = None) -> set[int]:
        """The parts written, replaced or dropped between two versions."""
        old, new = self.parts(since), self.parts(until)
        return {p for p in old.keys() | new.keys() if old.get(p) != new.get(p)}

    def replace_parts(self, df: DataFrame, part: Column, parts: Iterable[int], operation: str = "WRITE",
                      batch_id: int | None = None, parameters: dict | None = None) -> int:
        """Replace the parts named in ``parts`` by the rows of ``df``; others stay as they are.

        ``part`` gives a row's part as a whole number. A part without rows is dropped.
        """
        e, parts = self.entry(), set(parts)
        held_by = self.parts()
        old = [path for p in parts for path in held_by.get(p, [])]
        held = self._read(old, e).count() if old else 0
        version = self._next_version()
        placed = self._checked(df).withColumn(PART, part.cast("long"))
        target, m = self._write(placed.hint("rebalance", PART), version, parts=PART)
        new = [f.path for f in fs.list_dir(self.spark, target) if f.is_dir]
        kept = [path for p, paths in held_by.items() if p not in parts for path in paths]
        return self._commit(operation, kept + new, self.schema, e["num_rows"] - held + m["written"],
                            parameters={"parts": len(parts), **(parameters or {})}, metrics=m, batch_id=batch_id)

    def restore(self, version: int) -> int:
        """``RESTORE TABLE t TO VERSION AS OF n``: a new version listing n's folders."""
        old = self._intact(version)
        schema = T.StructType.fromJson(json.loads(old["schema_json"]))
        return self._commit("RESTORE", list(old["data_paths"] or []), schema, old["num_rows"],
                            parameters={"version": version}, schema_versions=old["schema_versions"])

    # ------------------------------------------------------------ maintenance
    def data_files(self, version: int | None = None) -> DataFrame:
        """The Parquet files of a version: path, length, modification time.

        Listed by Spark's binary-file source with the content column pruned, so
        large tables are listed in parallel and no file is opened.
        """
        dirs = self.entry(version)["data_paths"] or []
        if not dirs:
            return self.spark.createDataFrame(
                [], "path string, modificationTime timestamp, length bigint")
        return (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                .load(dirs).select("path", "modificationTime", "length"))

    def detail(self) -> DataFrame:
        """``DESCRIBE DETAIL``: location, version, number of files and bytes."""
        files = self.data_files()
        e = self.entry()
        return files.agg(F.count(F.lit(1)).alias("num_files"),
                         F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("size_in_bytes")
                         ).select(F.lit("parquet").alias("format"),
                                  F.lit(self.path).alias("location"),
                                  F.lit(e["version"]).cast("long").alias("version"),
                                  F.lit(e["num_rows"]).cast("long").alias("num_rows"),
                                  "num_files", "size_in_bytes",
                                  F.lit(e["comment"]).cast("string").alias("comment"))

    def compact(self, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
                target_file_rows: int | None = None) -> int:
        """``OPTIMIZE``: pack files below the target into files of one to two times the target.

        Files are taken in order of size until they reach the target together. At
        most one small file is left, and no file that has the target is touched.
        Give the target in rows to measure files by rows instead of bytes.
        """
        target = target_file_rows or target_file_bytes
        sizes = (self._rows_by_file(self._located()) if target_file_rows else
                 {r["path"]: r["length"] for r in self.data_files().collect()})
        packs: list[list[str]] = [[]]
        filled = 0
        for path, size in sorted(sizes.items(), key=lambda f: (f[1], f[0])):
            if size >= target:
                break
            packs[-1].append(path)
            filled += size
            if filled >= target:
                packs.append([])
                filled = 0
        packed = {_inside(path): i for i, pack in enumerate(packs) if len(pack) > 1 for path in pack}
        e, version = self.entry(), self._next_version()
        settings = {"target": target, "unit": "rows" if target_file_rows else "bytes", "packed_files": len(packed)}
        if not packed:
            return self._commit("OPTIMIZE", e["data_paths"], self.schema, e["num_rows"],
                                parameters=settings, metrics={"written": 0})
        files = [path for path in sizes if _inside(path) in packed]
        places = self.spark.createDataFrame(list(packed.items()), f"__inside string, {PART} long")
        inside = F.substring_index(F.col(FILE), "/data/", -1)
        rows = (self._read(files, e, located=True).join(places, inside == F.col("__inside"))
                .drop("__inside", FILE, ROW).repartition(PART))
        kept = self._without(files)
        folder, m = self._write(rows, version, parts=PART)
        new = [f.path for f in fs.list_dir(self.spark, folder) if f.is_dir]
        return self._commit("OPTIMIZE", kept + new, self.schema, e["num_rows"], parameters=settings, metrics=m)

    def cluster_by(self, column: str, num_files: int | None = None,
                   target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> int:
        """``OPTIMIZE ... ZORDER BY column`` for one column: a range clustering.

        Rows are range-partitioned on ``(column, salt)`` and sorted within each
        file, so file ranges on ``column`` overlap only at shared boundary
        values and readers can skip files by their min/max statistics. The
        salt is a hash of the row's place, its file and number there: a value
        holding a large share of rows, equal rows too, is spread over several
        files (each with the range ``[v, v]``) instead of landing in one task. A
        retried task sees the same places. Per-file min/max/count of ``column``
        is stored beside the version.
        """
        e = self.entry()
        if num_files is None:
            size = fs.total_bytes(self.spark, e["data_paths"] or [])
            num_files = max(1, math.ceil(size / target_file_bytes))
        current = self._read(e["data_paths"] or [], e, located=True)
        clustered = (current.withColumn("__salt", F.xxhash64(FILE, ROW)).drop(FILE, ROW)
                     .repartitionByRange(num_files, F.col(column).asc_nulls_first(), "__salt")
                     .sortWithinPartitions(F.col(column).asc_nulls_first())
                     .drop("__salt"))
        version = self._next_version()
        target, m = self._write(clustered, version)
        stats = self._file_stats_of([target], column)
        stats.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/_stats/v{version:08d}")
        return self._commit("OPTIMIZE", [target], self.schema, m["written"],
                            parameters={"zorderBy": [column], "num_files": num_files}, metrics=m)

    def _file_stats_of(self, dirs: list[str], column: str) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(*dirs)
        return (df.select(F.col("_metadata.file_path").alias("file_path"), F.col(column))
                .groupBy("file_path")
                .agg(F.min(column).alias("min_value"), F.max(column).alias("max_value"),
                     F.count(F.lit(1)).alias("num_rows"),
                     F.count_if(F.col(column).isNull()).alias("num_nulls")))

    def file_stats(self, column: str, version: int | None = None) -> DataFrame:
        """Per-file min, max, row and NULL counts of ``column`` for a version."""
        return self._file_stats_of(self.entry(version)["data_paths"] or [], column)

    def vacuum(self, retention_hours: float = DEFAULT_RETENTION_HOURS,
               retention_check: bool = True, now: dt.datetime | None = None) -> list[str]:
        """``VACUUM``: remove data files no retained version reads.

        A file is kept when the current version reads it, or when a version
        reading it was still current within the retention window. Retentions
        below the default minimum are refused unless ``retention_check`` is
        False. Only data of this table written by this process is removed;
        nothing outside ``<table>/data`` is ever touched. Returns what was removed.
        """
        if retention_check and retention_hours < DEFAULT_RETENTION_HOURS:
            raise RetentionTooShortError(
                f"retention {retention_hours}h is below {DEFAULT_RETENTION_HOURS}h; "
                "pass retention_check=False to override")
        now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        horizon = now - dt.timedelta(hours=retention_hours)
        log = self.entries()
        keep = set()
        for i, e in enumerate(log):
            if i + 1 == len(log) or log[i + 1]["timestamp"] > horizon:
                keep.update(_inside(p) for p in e["data_paths"] or [])
        listed = {_inside(p).split("/")[0] for e in log for p in e["data_paths"] or []}
        removed = []
        for name in sorted(listed - keep):
            folder = f"{self.path}/data/{name}"
            if folder not in _WRITTEN_HERE:
                continue
            if not any(p.startswith(f"{name}/") for p in keep):
                fs.delete_tree(self.spark, folder)
                _WRITTEN_HERE.discard(folder)
                removed.append(folder)
                continue
            for f in fs.list_files(self.spark, folder):
                inside = _inside(f.path)
                if inside not in keep and inside.rsplit("/", 1)[0] not in keep:
                    fs.delete_tree(self.spark, f.path)
                    removed.append(f.path)
        return removed
