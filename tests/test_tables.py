"""Versioned tables: the version sequence of a small hand-checked table, row
changes with NULL predicates, merges with NULL and duplicate keys, schema
enforcement, compaction, clustering and vacuum."""

import uuid

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import changes
from lakeshore.tables.versioned import (RetentionTooShortError, SchemaMismatchError,
                                        VersionedTable)

EMP = "id INT, name STRING, salary DOUBLE"


def fresh(spark, tmp_path, name="t"):
    return VersionedTable(spark, str(tmp_path / f"{name}-{uuid.uuid4().hex[:6]}"))


def salary_sum(df):
    return df.agg(F.sum("salary")).first()[0]


def test_employee_version_sequence(spark, tmp_path):
    from pyspark.sql import types as T
    t = fresh(spark, tmp_path)
    t.create(T.StructType.fromDDL(EMP))
    for rows in ([(1, "Aino", 3100.0), (2, "Bram", 2750.5)],
                 [(3, "Chidi", 4125.25), (4, "Dara", 1980.75)],
                 [(5, "Aroha", 2600.0)], [(6, "Emre", 5050.5)]):
        t.append(spark.createDataFrame(rows, EMP))
    t.update(F.col("name").startswith("A"), {"salary": F.col("salary") + 100})
    t.delete()
    t.restore(5)
    t.compact()
    expected = [(0, 0, None), (1, 2, 5850.5), (2, 4, 11956.5), (3, 5, 14556.5),
                (4, 6, 19607.0), (5, 6, 19807.0), (6, 0, None), (7, 6, 19807.0),
                (8, 6, 19807.0)]
    for version, rows, total in expected:
        df = t.read(version)
        assert df.count() == rows
        got = salary_sum(df)
        assert (got is None and total is None) or got == pytest.approx(total)
    ops = [r["operation"] for r in t.history().orderBy("version").collect()]
    assert ops == ["CREATE TABLE", "WRITE", "WRITE", "WRITE", "WRITE", "UPDATE", "DELETE",
                   "RESTORE", "OPTIMIZE"]
    assert t.entry(5)["num_updated_rows"] == 2
    # a second handle sees the same history from storage
    assert VersionedTable(spark, t.path).version == 8


def test_persons_update_and_delete(spark, tmp_path):
    t = fresh(spark, tmp_path)
    t.create_as(spark.createDataFrame(
        [(1, "Ines", 31), (2, "Jonas", 22), (3, "Kofi", 47), (4, "Lena", 39),
         (5, "Marek", 55), (6, "Nour", 26)], "id INT, name STRING, age INT"))
    t.update(F.col("id") == 1, {"age": F.col("age") + 10})
    t.delete(F.col("name") == "Marek")
    rows = {r["id"]: r["age"] for r in t.read().collect()}
    assert len(rows) == 5 and rows[1] == 41 and sum(rows.values()) == 175


def test_null_predicates_keep_rows_and_assignments_see_old_row(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 5.0, "y")], "id INT, v DOUBLE, s STRING")
    kept = changes.delete_where(df, F.col("v") < 10).collect()
    assert [r["id"] for r in kept] == [1]
    swapped = changes.update_where(df.withColumn("w", F.col("v") * 2), F.lit(True),
                                   {"v": F.col("w"), "w": F.col("v")}).collect()
    assert [(r["v"], r["w"]) for r in swapped] == [(None, None), (10.0, 5.0)]
    upd = changes.update_where(df, F.col("v") > 1, {"s": F.lit("z")}).collect()
    assert [r["s"] for r in upd] == ["x", "z"]


def test_merge_upsert_null_keys_and_conditions(spark):
    target = spark.createDataFrame([("a", None, "p1", "u1"), ("b", "b@x", "p2", "u2"),
                                    ("c", None, "p3", "u3")],
                                   "customer_id STRING, email STRING, profile STRING, updated STRING")
    source = spark.createDataFrame([("a", "a@x", "q1", "v1"), ("b", "new@x", "q2", "v2"),
                                    ("c", None, "q3", "v3"), ("d", "d@x", "q4", "v4")],
                                   target.schema)
    merged = changes.merge_upsert(
        target, source, ["customer_id"],
        lambda t, s: t["email"].isNull() & s["email"].isNotNull(),
        {"email": lambda t, s: s["email"], "updated": lambda t, s: s["updated"]})
    rows = {r["customer_id"]: r for r in merged.collect()}
    assert rows["a"]["email"] == "a@x" and rows["a"]["updated"] == "v1" and rows["a"]["profile"] == "p1"
    assert rows["b"]["email"] == "b@x" and rows["b"]["updated"] == "u2"
    assert rows["c"]["email"] is None and rows["c"]["updated"] == "u3"
    assert rows["d"]["__inserted"] and rows["a"]["__updated"] and not rows["b"]["__updated"]


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([("k", None, "z"), ("k", "2024", None), ("k", "2024", "a"),
                                ("j", None, None)], "k STRING, updated STRING, email STRING")
    got = {r["k"]: (r["updated"], r["email"])
           for r in changes.latest_per_key(df, ["k"], ["updated", "email"]).collect()}
    assert got == {"k": ("2024", "a"), "j": (None, None)}


def test_merge_insert_only_null_keys_duplicates_and_rerun(spark, tmp_path):
    schema = "book_id STRING, title STRING, category STRING"
    t = fresh(spark, tmp_path)
    t.create_as(spark.createDataFrame([("B1", "T1", "CS"), ("B2", None, "CS")], schema))
    src = spark.createDataFrame([("B1", "T1", "CS"), ("B2", None, "CS"), ("B3", "T3", "CS"),
                                 ("B3", "T3", "CS"), ("B4", "T4", "cs")], schema)
    for _ in range(2):
        new = changes.merge_insert_only(t.read(), src, ["book_id", "title"],
                                        F.col("category") == "CS")
        t.append(new, operation="MERGE")
    ids = sorted(r["book_id"] for r in t.read().collect())
    # B2 has a NULL title, so it never matches and is appended on both runs.
    assert ids == ["B1", "B2", "B2", "B2", "B3", "B3"]


def test_schema_enforcement_leaves_table_unchanged(spark, tmp_path):
    t = fresh(spark, tmp_path)
    t.create_as(spark.createDataFrame([(1, "a")], "id INT, s STRING"))
    with pytest.raises(SchemaMismatchError):
        t.overwrite(spark.createDataFrame([(2, "b", 1)], "id INT, s STRING, x INT"))
    with pytest.raises(SchemaMismatchError):
        t.append(spark.createDataFrame([(2, 1)], "id INT, s INT"))
    assert t.version == 0 and t.read().count() == 1
    t.append(spark.createDataFrame([("c", 3)], "s STRING, id INT"))
    assert sorted(r["id"] for r in t.read().collect()) == [1, 3]


def test_compaction_and_clustering_keep_rows(spark, tmp_path):
    t = fresh(spark, tmp_path)
    t.create_as(spark.range(0, 2000).select(
        (F.col("id") % 37).cast("string").alias("k"), "id").repartition(20))
    before = t.data_files().count()
    t.compact()
    assert t.data_files().count() < before
    t.cluster_by("k", num_files=5)
    assert t.read().count() == 2000
    stats = sorted((r["min_value"], r["max_value"]) for r in t.file_stats("k").collect())
    for (lo1, hi1), (lo2, hi2) in zip(stats, stats[1:]):
        assert hi1 <= lo2
    assert sorted(r["id"] for r in t.read(2).collect()) == list(range(2000))


def test_vacuum_retention(spark, tmp_path):
    t = fresh(spark, tmp_path)
    t.create_as(spark.createDataFrame([(1,)], "id INT"))
    t.append(spark.createDataFrame([(2,)], "id INT"))
    t.overwrite(spark.createDataFrame([(3,)], "id INT"))
    assert t.vacuum() == []
    with pytest.raises(RetentionTooShortError):
        t.vacuum(0)
    removed = t.vacuum(0, retention_check=False)
    assert len(removed) == 2
    assert [r["id"] for r in t.read().collect()] == [3]
    with pytest.raises(Exception):
        t.read(1).collect()


def test_racing_writers_cannot_both_commit(spark, tmp_path):
    path = str(tmp_path / f"race-{uuid.uuid4().hex[:6]}")
    first = VersionedTable(spark, path)
    first.create_as(spark.createDataFrame([(1,)], "id INT"))
    second = VersionedTable(spark, path)
    first.append(spark.createDataFrame([(2,)], "id INT"))
    with pytest.raises(Exception):
        second.append(spark.createDataFrame([(3,)], "id INT"))
    fresh_view = VersionedTable(spark, path)
    assert fresh_view.version == 1
    assert sorted(r["id"] for r in fresh_view.read().collect()) == [1, 2]


def test_merge_refuses_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")

    def merged(rows):
        return changes.merge_upsert(target, spark.createDataFrame(rows, "id int, v string"), ["id"],
                                    lambda t, s: F.lit(True), {"v": lambda t, s: s["v"]}).collect()

    assert {r["id"]: r["v"] for r in merged([(1, "x"), (3, "y")])} == {1: "x", 2: "b", 3: "y"}
    assert len(merged([(3, "x"), (3, "y")])) == 4
    with pytest.raises(Exception, match="several source rows"):
        merged([(1, "x"), (1, "y")])


def test_clustering_spreads_one_value_over_all_files(spark, tmp_path):
    table = fresh(spark, tmp_path)
    table.create_as(spark.range(4000).withColumn("k", F.lit(7)))
    table.cluster_by("k", num_files=80)
    assert table.data_files().count() > 70
    assert table.read().distinct().count() == 4000


def test_insert_by_position_casts_or_refuses(spark, tmp_path):
    table = fresh(spark, tmp_path)
    table.create(spark.createDataFrame([], "id INT, price DOUBLE").schema)
    table.insert_by_position(spark.createDataFrame([("7", "1.5")], "price STRING, id STRING"))
    assert [tuple(r) for r in table.read().collect()] == [(7, 1.5)]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        table.insert_by_position(spark.createDataFrame([("x", "1.5")], "a STRING, b STRING"))
    with pytest.raises(SchemaMismatchError):
        table.insert_by_position(spark.createDataFrame([("7",)], "a STRING"))
    assert table.refresh().version == 1


def file_names(table):
    return {r["path"].split("/data/")[-1] for r in table.data_files().collect()}


def test_changes_rewrite_only_files_with_matching_rows(spark, tmp_path):
    table = fresh(spark, tmp_path)
    table.create_as(spark.range(0, 2000, numPartitions=20).withColumn("v", F.lit("old")))
    before = file_names(table)
    table.update(F.col("id") == 150, {"v": F.lit("new")})
    assert len(file_names(table) & before) == 19 and len(file_names(table)) == 20
    assert (table.entry()["num_updated_rows"], table.entry()["num_written_rows"], table.entry()["num_rows"]) == (1, 100, 2000)
    table.delete(F.col("id").between(1800, 1899))
    assert len(file_names(table)) == 19 and table.entry()["num_deleted_rows"] == 100
    updates = spark.createDataFrame([(5, "x"), (1805, "y"), (9999, "z"), (None, "n")], "id long, v string")
    table.upsert(updates, ["id"], lambda t, s: F.lit(True), {"v": lambda t, s: s["v"]})
    assert len(file_names(table) & before) == 17
    assert table.entry()["num_rows"] == table.read().count() == 1903
    rows = {r["id"]: r["v"] for r in table.read().collect()}
    assert [rows.get(i) for i in (5, 150, 1805, 1806, 9999, None)] == ["x", "new", "y", None, "z", "n"]
    unchanged = file_names(table)
    table.update(F.col("id") == -1, {"v": F.lit("none")})
    assert file_names(table) == unchanged and table.entry()["num_updated_rows"] == 0
    assert table.read(0).where("v = 'old'").count() == 2000


def test_compaction_leaves_large_files_alone(spark, tmp_path):
    table = fresh(spark, tmp_path)
    table.create_as(spark.range(0, 1000, numPartitions=1))
    large = file_names(table)
    for start in range(1000, 1700, 100):
        table.append(spark.range(start, start + 100, numPartitions=1))
    table.append(spark.range(3).limit(0))
    table.compact(target_file_rows=250)
    sizes = sorted(r["num_rows"] for r in table.file_stats("id").collect())
    assert large <= file_names(table) and sizes == [100, 300, 300, 1000]
    assert table.entry()["num_written_rows"] == 600
    assert sorted(r["id"] for r in table.read().collect()) == list(range(1700))
    table.compact(target_file_rows=250)
    assert table.entry()["num_written_rows"] == 0 and table.read().count() == 1700


def test_equal_rows_are_clustered_over_all_files(spark, tmp_path):
    table = fresh(spark, tmp_path)
    table.create_as(spark.range(4000).select(F.when(F.col("id") < 3000, 7).otherwise(F.col("id")).alias("k")))
    table.cluster_by("k", num_files=16)
    sizes = [r["num_rows"] for r in table.file_stats("k").collect()]
    assert sum(sizes) == 4000 and max(sizes) < 500


def test_parts_are_replaced_alone(spark, tmp_path):
    table = fresh(spark, tmp_path)
    table.create(spark.range(1).schema)
    tens = F.floor(F.col("id") / 10)
    table.replace_parts(spark.range(50), tens, range(5))
    before = file_names(table)
    table.replace_parts(spark.range(10, 13), tens, [1, 2])
    assert len(file_names(table) & before) == 3 and table.entry()["num_rows"] == 33
    assert sorted(r["id"] for r in table.read().collect()) == [*range(13), *range(30, 50)]
    assert sorted(r["id"] for r in table.read_parts([1, 2, 3]).collect()) == [*range(10, 13), *range(30, 40)]


def test_schema_grows_with_appended_rows(spark, tmp_path):
    table = fresh(spark, tmp_path)
    table.create_as(spark.createDataFrame([(1, [(5,)])], "id long, items array<struct<n: long>>"))
    wider = "id long, items array<struct<n: double, name: string>>, note string"
    table.append(spark.createDataFrame([(2, [(1.5, "a")], "x")], wider), grow_schema=True)
    table.append(spark.createDataFrame([(3, None)], "id long, items array<struct<n: long>>"), grow_schema=True)
    assert [(r.id, r["items"] and [tuple(i) for i in r["items"]], r.note) for r in table.read().orderBy("id").collect()] == [
        (1, [(5.0, None)], None), (2, [(1.5, "a")], "x"), (3, None, None)]
    assert table.read(0).columns == ["id", "items"]
    table.update(F.col("id") == 1, {"note": F.lit("late")})
    table.compact(target_file_rows=100)
    assert {r.id: r.note for r in table.read().collect()} == {1: "late", 2: "x", 3: None}
    table.restore(0)
    assert table.read().columns == ["id", "items"] and table.read().count() == 1


def test_vacuum_removes_single_files(spark, tmp_path):
    table = fresh(spark, tmp_path)
    table.create_as(spark.range(0, 100, numPartitions=4))
    table.delete(F.col("id") < 25)
    assert len(table.vacuum(0, retention_check=False)) == 1
    assert table.read().count() == 75


def test_recording_a_grant_without_principal_again_adds_nothing(spark, tmp_path):
    from lakeshore.plans.governance import record_grants
    requests = spark.createDataFrame([(None, ["select "], "TABLE", "t")],
                                     "principal string, privileges array<string>, object_kind string, object_name string")
    table = fresh(spark, tmp_path)
    for _ in range(2):
        record_grants(table, requests)
    assert [tuple(r) for r in table.read().collect()] == [(None, "SELECT", "TABLE", "t")]


def test_columns_may_have_any_name(spark, tmp_path):
    table = fresh(spark, tmp_path)
    rows = [(i, "n", "p", "k", "f") for i in range(20)]
    table.create_as(spark.createDataFrame(rows, "id long, name string, part string, pack string, file string").repartition(4))
    table.compact(target_file_rows=15)
    table.cluster_by("name", num_files=2)
    assert sorted(tuple(r) for r in table.read().collect()) == rows
    table.delete()
    table.replace_parts(table.read(0), F.col("id") % 3, range(3))
    assert sorted(tuple(r) for r in table.read().collect()) == rows


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    from lakeshore.tables.versioned import LISTING_TASKS
    rows = spark.range(60)
    table = VersionedTable(spark, str(tmp_path / "parts"))
    table.create(rows.schema)
    table.replace_parts(rows, F.col("id"), range(60))
    before, context = spark.conf.get(LISTING_TASKS), spark.sparkContext
    context.setJobGroup("many-folders", "read a table of many folders")
    try:
        found = table.read()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    tasks = [status.getStageInfo(s).numTasks for j in status.getJobIdsForGroup("many-folders")
             for s in status.getJobInfo(j).stageIds]
    assert tasks and max(tasks) <= 2 * context.defaultParallelism
    assert spark.conf.get(LISTING_TASKS) == before and found.count() == 60
