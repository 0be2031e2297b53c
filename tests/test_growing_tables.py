"""Streams that rebuild, grow or follow a table, and schemas set up from files.
All rows are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.plans.catalog import create_schema, publish_folder, schema_datasets
from lakeshore.plans.school_schema import course_sales, set_up_school
from lakeshore.sources.datasets import ENROLLMENT_SCHEMA
from lakeshore.sources.schemas import merge_schemas
from lakeshore.streaming.growing import follow_appends, ingest_growing
from lakeshore.streaming.medallion import OrdersMedallion
from lakeshore.streaming.tables import AppendTable, append_run, run
from lakeshore.tables.versioned import VersionedTable
from tests.helpers import multiset
from tests.test_streaming import BASE, CUSTOMERS, DAY, ORDERS, land

CUSTOMER_DDL = "customer_id STRING, email STRING, profile STRING, updated STRING"


def test_rebuild_counts_orders_of_late_customers(spark, tmp_path):
    landing = str(tmp_path / "landing")
    medallion = OrdersMedallion(spark, str(tmp_path / "work"), landing,
                                spark.createDataFrame(CUSTOMERS, CUSTOMER_DDL), days_per_part=1)
    land(spark, ORDERS[:6], landing)
    medallion.run_all()
    land(spark, ORDERS[6:], landing)
    medallion.run_all()
    first, version = medallion.gold_rows().collect(), medallion.gold.version
    late = spark.createDataFrame([*CUSTOMERS, ("zz", None, '{"first_name":"Zoe"}', "u")], CUSTOMER_DDL)
    for _ in range(2):
        medallion.rebuild(late)
        rebuilt = medallion.gold_rows().collect()
        new = multiset(rebuilt) - multiset(first)
        assert not multiset(first) - multiset(rebuilt)
        assert [row[1:] for row in new] == [("zz", "Zoe", None, dt.datetime(2023, 5, 4), 1)]
    assert multiset(medallion.gold.read(version).collect()) == multiset(first)
    assert medallion.bronze.history().agg(F.sum("num_input_rows")).first()[0] == len(ORDERS)
    # A new process goes on where the rebuilt tables stand.
    land(spark, [("o10", BASE + 40, "zz", 5, 1.0, [])], landing)
    again = OrdersMedallion(spark, medallion.workdir, landing, late, days_per_part=1)
    again.run_all()
    assert again.gold_rows().agg(F.sum("books_counts")).first()[0] == sum(r["books_counts"] for r in rebuilt) + 5


def test_a_late_order_rewrites_its_own_day(spark, tmp_path):
    landing = str(tmp_path / "landing")
    medallion = OrdersMedallion(spark, str(tmp_path / "work"), landing,
                                spark.createDataFrame(CUSTOMERS, CUSTOMER_DDL), days_per_part=1)
    land(spark, ORDERS, landing)
    medallion.run_all()
    land(spark, [("late", BASE + DAY + 9, "c1", 4, 4.0, [])], landing)
    medallion.run_all()
    table = medallion.gold
    assert table.changed_parts(table.version - 1) == {(BASE + DAY) // DAY} and len(table.parts()) > 2
    day = table.read().where(F.col("order_date") == dt.datetime(2023, 5, 2))
    assert {r["customer_id"]: r["books_counts"] for r in day.collect()} == {"c1": 4, "c2": 1}


def test_merged_schemas():
    old = T.StructType.fromDDL("a INT, b ARRAY<STRUCT<x: BIGINT>>, c STRING, d DATE")
    new = T.StructType.fromDDL("b ARRAY<STRUCT<x: DOUBLE, y: STRING>>, a BIGINT, d STRING, e DOUBLE")
    assert merge_schemas(old, new) == T.StructType.fromDDL(
        "a BIGINT, b ARRAY<STRUCT<x: DOUBLE, y: STRING>>, c STRING, d STRING, e DOUBLE")


def test_a_feed_grows_its_table(spark, tmp_path):
    landing, table = tmp_path / "in", VersionedTable(spark, str(tmp_path / "t"))
    landing.mkdir()
    drops = [[{"id": 1, "n": 2}, {"id": 2}], [{"id": 3, "n": 2.5, "items": []}], [{"id": 4, "items": [{"k": "a"}]}],
             [{"id": 5, "items": [{"k": "b", "q": 7}]}], [{"id": 1, "n": 2}]]
    for i, rows in enumerate(drops):
        (landing / f"{i}.json").write_text("\n".join(map(json.dumps, rows)))
        for _ in range(2):
            run(ingest_growing(spark, str(landing), table, str(tmp_path / "checkpoint")))
    got = {(r["id"], r["n"], r["items"] and tuple(map(tuple, r["items"]))) for r in table.refresh().read().collect()}
    assert got == {(1, 2.0, None), (2, None, None), (3, 2.5, None), (4, None, (("a", None),)), (5, None, (("b", 7),))}
    assert table.read().count() == 6
    added = [json.loads(e["parameters"]).get("added_fields") for e in table.entries()]
    assert added == [None, ["id", "n"], [], ["items"], ["items.q"], None]


def test_followers_see_each_appended_row_once(spark, tmp_path):
    table, seen = VersionedTable(spark, str(tmp_path / "t")), []
    table.create(spark.range(1).schema)
    for k in range(3):
        table.append(spark.range(10 * k, 10 * k + 10, numPartitions=2))
        table.compact(target_file_rows=1000)
        table.delete(F.col("id") == 10 * k)
        for _ in range(2):
            run(follow_appends(table, lambda rows, _: seen.extend(r.id for r in rows.collect()), str(tmp_path / "c")))
        assert sorted(seen) == list(range(10 * k + 10))


def test_published_tables_read_committed_files_alone(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.range(4).write.parquet(source)
    table = AppendTable(spark, str(tmp_path / "t"))
    append_run(table, spark.readStream.schema("id LONG").parquet(source))
    spark.range(50).write.mode("append").parquet(table.folder)        # files that no batch committed
    schema, _ = create_schema(spark, "published")
    session = spark.newSession()
    session.sql(f"USE {schema}")
    for _ in range(2):
        publish_folder(session, "numbers", table.folder, table.read().schema, "Numbers")
    session.sql("CREATE VIEW even AS SELECT * FROM numbers WHERE id % 2 = 0")
    assert {tuple(r) for r in schema_datasets(spark, schema).collect()} == {
        ("numbers", "TABLE", "Numbers", 4), ("even", "VIEW", None, 2)}


def school_files(spark, tmp_path, price):
    (tmp_path / "courses").mkdir()
    (tmp_path / "courses" / "1.csv").write_text(
        'course_id;title;instructor;category;price\nC1;" A; ""b""\n c ";x;;1.5\nC2;plain;y;"";\n' + f"C3;t;z;k;{price}\n")
    (tmp_path / "students").mkdir()
    (tmp_path / "students" / "1.json").write_text('{"student_id":"s1"}')
    enrollments = [("e1", 1, "s1", 2, 5.0, [("C1", 0, 2.5), ("C1", 0, None), ("C9", 0, 1.0)]), ("e2", 1, "s2", 1, 5.0, [("C1", 0, 9.0)]),
                   ("e3", 1, None, 1, 5.0, [("C1", 0, 9.0)]), ("e4", 1, "s1", 1, None, [("C3", 0, None)]), ("e5", 1, "s1", 0, 0.0, None)]
    spark.createDataFrame(enrollments, ENROLLMENT_SCHEMA).write.parquet(str(tmp_path / "enrollments"))
    return [str(tmp_path / n) for n in ("students", "enrollments", "courses")]


def test_school_from_mixed_files(spark, tmp_path):
    school = set_up_school(spark, *school_files(spark, tmp_path, "3"))
    assert {tuple(r) for r in course_sales(school).collect()} == {
        ("C1", ' A; "b"\n c ', None, 1.5, 2, 2.5), ("C2", "plain", None, None, 0, None), ("C3", "t", "k", 3.0, 1, None)}
    assert dict(school.table("courses").dtypes)["price"] == "double"


def test_text_that_is_no_number_rejects_the_insert(spark, tmp_path):
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        set_up_school(spark, *school_files(spark, tmp_path, "cheap"))
