"""Erasing customers from all tables and versions. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from lakeshore.plans.bookstore import daily_books, silver_orders
from lakeshore.sources import fs
from lakeshore.sources.datasets import ORDER_SCHEMA
from lakeshore.streaming.erasable import ErasableOrders
from lakeshore.tables import versioned
from lakeshore.tables.versioned import ErasedVersionError, VersionedTable
from tests.helpers import multiset
from tests.test_growing_tables import CUSTOMER_DDL
from tests.test_streaming import BASE, CUSTOMERS, DAY, ORDERS, land


def ids_on_disk(spark, table):
    files = spark.read.schema("customer_id string").option("recursiveFileLookup", "true").parquet(f"{table.path}/data")
    return {r[0] for r in files.distinct().collect()}


def test_erased_customers_leave_no_trace(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    customers = VersionedTable(spark, str(tmp_path / "customers"))
    customers.create_as(spark.createDataFrame(CUSTOMERS, CUSTOMER_DDL).repartition(3, "customer_id"))

    def orders():
        return ErasableOrders(spark, work, landing, customers, days_per_part=1)

    for rows in (ORDERS[:4], ORDERS[4:]):
        land(spark, rows, landing)
        orders().refresh()
    shop = orders()
    before = daily_books(silver_orders(spark.createDataFrame(ORDERS, ORDER_SCHEMA), customers.read()))
    assert multiset(shop.gold.read().collect()) == multiset(before.collect())
    expected = multiset(before.where("customer_id <> 'c1'").collect())

    asked = spark.createDataFrame([("c1",), ("c1",), ("zz",), ("unknown",), (None,)], "customer_id string")
    receipts, left = shop.erase(asked)
    assert {tuple(r) for r in receipts.collect()} == {("c1", 1, 4, 4, 1), ("zz", 0, 1, 0, 0), ("unknown", 0, 0, 0, 0)}
    assert not left
    for table, gone in ((customers, 1), (shop.bronze, 5), (shop.silver, 4), (shop.gold, 1)):
        last = table.refresh().entry()
        assert (last["operation"], last["num_deleted_rows"]) == ("ERASE", gone)
        assert table.read().count() == last["num_rows"]
        assert not ids_on_disk(spark, table) & {"c1", "zz"}
        with pytest.raises(ErasedVersionError):
            table.read(0)
    assert None in ids_on_disk(spark, shop.bronze)
    assert multiset(shop.gold.read().collect()) == expected

    again, _ = shop.erase(asked)
    assert again.agg(F.sum(F.expr("customer_rows + bronze_rows + silver_rows + gold_rows"))).first()[0] == 0

    # Who comes back starts from nothing, and the streams go on where they stood.
    customers.append(spark.createDataFrame(CUSTOMERS[:1], CUSTOMER_DDL))
    land(spark, [("new", BASE + 60, "c1", 1, 1.0, []), ("new2", BASE + DAY, "c2", 5, 1.0, [])], landing)
    shop = orders()
    shop.refresh()
    totals = {(r.customer_id, r.order_date and r.order_date.day): r.books_counts for r in shop.gold.read().collect()}
    assert totals == {("c1", 1): 1, ("c2", 2): 6, ("c3", None): 5}


def test_files_without_an_erased_row_stay(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.create_as(spark.range(40, numPartitions=4))
    table.append(spark.range(100, 110, numPartitions=1))
    table.delete(F.col("id") == 11)
    old = {f.path for f in fs.list_files(spark, f"{table.path}/data")}
    assert table.erase("id", spark.createDataFrame([(11,), (105,)], "id int")) == []
    now = {f.path for f in fs.list_files(spark, f"{table.path}/data")}
    # The second file as first written, which only older versions read, and the appended one.
    assert len(old - now) == 2 and table.entry()["num_deleted_rows"] == 1
    assert sorted(r.id for r in table.read().collect()) == [i for i in [*range(40), *range(100, 110)] if i not in (11, 105)]

    # What another process wrote is reported instead of removed.
    monkeypatch.setattr(versioned, "_WRITTEN_HERE", set())
    left = table.erase("id", spark.createDataFrame([(0,)], "id long"))
    assert len(left) == 1 and table.read().where("id = 0").isEmpty()
