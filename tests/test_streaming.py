"""Streams over small files written here: each file is read once across runs,
and the medallion's gold table equals the batch query however files arrive."""

import datetime as dt

from pyspark.sql import functions as F

from lakeshore.plans.bookstore import daily_books, silver_orders
from lakeshore.sources.datasets import ORDER_SCHEMA
from lakeshore.sources.ingest import ingest_stream, with_arrival
from lakeshore.streaming.medallion import OrdersMedallion
from lakeshore.streaming.tables import AppendTable, append_run, run
from tests.helpers import multiset

DAY = 86400
BASE = int(dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc).timestamp())

# Made-up orders: a NULL customer, NULL and zero quantities, an exact repeat,
# a late row for an early day, a NULL timestamp and an unknown customer.
ORDERS = [
    ("o1", BASE + 10, "c1", 3, 30.0, [("B01", 3, 30.0)]),
    ("o2", BASE + 20, "c1", 2, 20.0, [("B02", 2, 20.0)]),
    ("o2", BASE + 20, "c1", 2, 20.0, [("B02", 2, 20.0)]),
    ("o3", BASE + DAY + 5, "c2", 1, 10.0, [("B01", 1, None)]),
    ("o4", BASE + 2 * DAY, None, 4, 40.0, []),
    ("o5", BASE + 2 * DAY, "c2", None, None, None),
    ("o6", BASE + 2 * DAY, "c2", 0, 0.0, []),
    ("o7", None, "c3", 5, 50.0, [("B03", 5, 50.0)]),
    ("o8", BASE + 3 * DAY, "zz", 1, 1.0, [("B03", 1, 1.0)]),
    ("o9", BASE + 30, "c1", 7, 70.0, [("B04", 7, 70.0)]),
]
CUSTOMERS = [
    ("c1", "a@x.com", '{"first_name":"Ann","last_name":"Lee","address":{"country":"France"}}', "u"),
    ("c2", None, '{"first_name":"Bo","last_na', "u"),
    ("c3", "c@x.org", None, "u"),
]


def land(spark, rows, folder):
    spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_reads_each_file_once(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), AppendTable(spark, str(tmp_path / "bronze"))
    schemas = str(tmp_path / "schemas")

    def one_run():
        stream = with_arrival(ingest_stream(spark, landing, "parquet", schemas))
        return run(table.write_stream(stream))

    land(spark, ORDERS[:4], landing)
    table.record(one_run())
    land(spark, ORDERS[4:], landing)
    table.record(one_run())
    table.record(one_run())
    got = table.read()
    assert got.count() == len(ORDERS)
    assert got.where(F.col("source_file").endswith(".parquet")).count() == len(ORDERS)
    assert table.history().agg(F.sum("num_input_rows")).first()[0] == len(ORDERS)


def test_medallion_gold_equals_batch_however_files_arrive(spark, tmp_path):
    customers = spark.createDataFrame(CUSTOMERS, "customer_id STRING, email STRING, "
                                      "profile STRING, updated STRING")
    landing = str(tmp_path / "landing")
    medallion = OrdersMedallion(spark, str(tmp_path / "work"), landing, customers)
    for part in (ORDERS[:3], ORDERS[3:8], ORDERS[8:]):
        land(spark, part, landing)
        medallion.run_all()
    medallion.run_all()
    expected = daily_books(silver_orders(spark.createDataFrame(ORDERS, ORDER_SCHEMA), customers))
    assert multiset(medallion.gold_rows().collect()) == multiset(expected.collect())
    by_key = {(r["customer_id"], r["order_date"]): r for r in medallion.gold_rows().collect()}
    day0 = dt.datetime(2023, 5, 1)
    assert by_key[("c1", day0)]["books_counts"] == 3 + 2 + 2 + 7
    assert by_key[("c1", day0)]["f_name"] == "Ann"
    assert by_key[("c2", day0 + dt.timedelta(days=1))]["f_name"] is None
    assert by_key[("c3", None)]["books_counts"] == 5
    assert ("zz", day0 + dt.timedelta(days=3)) not in by_key


def test_new_checkpoint_over_an_existing_table_loses_nothing(spark, tmp_path):
    from lakeshore.streaming.tables import replace_each_trigger, run
    from lakeshore.tables.versioned import VersionedTable
    source, table = str(tmp_path / "in"), VersionedTable(spark, str(tmp_path / "out"))
    for turn, total in ((1, 5), (2, 12)):
        spark.range(5 if turn == 1 else 7).write.mode("append").parquet(source)
        counts = spark.readStream.schema("id long").parquet(source).groupBy().count()
        run(replace_each_trigger(counts, table, str(tmp_path / f"checkpoint-{turn}")))
        assert table.refresh().read().first()[0] == total
    versions = table.version
    assert table.batch_written(0)
    run(replace_each_trigger(counts, table, str(tmp_path / "checkpoint-2")))
    assert table.refresh().version == versions


def test_history_holds_every_batch_of_a_long_run(spark, tmp_path):
    source, table = str(tmp_path / "in"), AppendTable(spark, str(tmp_path / "out"))
    spark.range(12).repartition(6).write.parquet(source)
    key = "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(key, "2")
    try:
        stream = (spark.readStream.schema("id long").option("maxFilesPerTrigger", "1").parquet(source)
                  .observe("seen", F.count(F.lit(1)).alias("n")))
        batches = table.record(run(table.write_stream(stream)))
    finally:
        spark.conf.unset(key)
    assert len(batches) == 6 and table.num_rows() == 12
    assert tuple(table.history().agg(F.sum("num_input_rows"), F.sum(F.get_json_object(
        "observed", "$.seen.n").cast("long"))).first()) == (12, 12)


def test_category_sales_read_the_same_from_tables_and_streams(spark, tmp_path):
    from lakeshore.streaming.category_sales import category_sales, run_category_sales
    from lakeshore.tables.versioned import VersionedTable
    books = spark.createDataFrame([("B01", "Art"), ("B02", None), ("B04", "Art")],
                                  "book_id string, category string")
    landing, table = str(tmp_path / "in"), VersionedTable(spark, str(tmp_path / "out"))
    for part in (ORDERS[:5], ORDERS[5:]):
        land(spark, part, landing)
        stream = spark.readStream.schema(ORDER_SCHEMA).parquet(landing)
        run(run_category_sales(spark, stream, books, table, str(tmp_path / "checkpoint")))
    day = dt.datetime(2023, 5, 1)
    expected = {("Art", day, 10, 100.0), (None, day, 4, 40.0), ("Art", day + dt.timedelta(days=1), 1, None)}
    assert {tuple(r) for r in table.refresh().read().collect()} == expected
    batch = category_sales(spark, spark.createDataFrame(ORDERS, ORDER_SCHEMA), books)
    assert {tuple(r) for r in batch.collect()} == expected


def test_append_table_keeps_its_comment(spark, tmp_path):
    source = str(tmp_path / "in")
    spark.range(3).write.parquet(source)
    table = AppendTable(spark, str(tmp_path / "t"), "Numbers, as landed")
    append_run(table, spark.readStream.schema("id LONG").parquet(source))
    again = AppendTable(spark, table.path)
    assert again.comment() == "Numbers, as landed" and again.num_rows() == 3
