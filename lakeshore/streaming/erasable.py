"""Orders per customer in tables from which customers can be erased.

A request to be forgotten covers every table that names the customer, and every
older version of it. Here all hops are versioned tables, each following the
appends of the one before. No hop keeps state beside its table: a stream's own
state would remember erased totals and bring them back with the next order.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import SECONDS_PER_DAY
from lakeshore.plans.bookstore import daily_books, silver_orders
from lakeshore.sources.ingest import ingest_stream, with_arrival
from lakeshore.streaming.growing import follow_appends
from lakeshore.streaming.tables import run
from lakeshore.tables.versioned import VersionedTable


class ErasableOrders:
    """Order files → ``bronze`` → ``silver`` with customers' names → ``gold``, daily books per customer.

    ``customers`` is the table of known customers; silver looks them up as they are
    when an order arrives.
    """

    def __init__(self, spark: SparkSession, workdir: str, landing_dir: str, customers: VersionedTable,
                 file_format: str = "parquet", days_per_part: int = 30):
        self.spark = spark
        self.workdir = workdir.rstrip("/")
        self.landing_dir = landing_dir
        self.file_format = file_format
        self.days_per_part = days_per_part
        self.customers = customers
        self.bronze, self.silver, self.gold = (
            VersionedTable(spark, f"{self.workdir}/{name}") for name in ("bronze", "silver", "gold"))

    def _checkpoint(self, name: str) -> str:
        return f"{self.workdir}/_checkpoints/{name}"

    def _append(self, table: VersionedTable, name: str, rows: DataFrame, batch_id: int) -> None:
        table.fed_by(self._checkpoint(name)).refresh()
        if table.batch_written(batch_id):
            return
        if not table.exists():
            table.create(rows.schema)
        table.append(rows, "STREAMING APPEND", batch_id)

    def _add_totals(self, silver: DataFrame, batch_id: int) -> None:
        """Add a batch's books to the totals of the days that it touches."""
        self.gold.fed_by(self._checkpoint("gold")).refresh()
        if self.gold.batch_written(batch_id):
            return
        part = F.coalesce(F.floor(F.unix_seconds("order_date") / (self.days_per_part * SECONDS_PER_DAY)), F.lit(-1))
        added = daily_books(silver).persist()
        try:
            if not self.gold.exists():
                self.gold.create(added.schema)
            touched = [r[0] for r in added.select(part.cast("long")).distinct().collect()]
            totals = (self.gold.read_parts(touched).unionByName(added)
                      .groupBy("customer_id", "f_name", "l_name", "order_date")
                      .agg(F.sum("books_counts").alias("books_counts")))
            self.gold.replace_parts(totals, part, touched, "STREAMING UPDATE", batch_id)
        finally:
            added.unpersist()

    def refresh(self) -> None:
        """Take in the files that landed since the last run, through to gold."""
        orders = ingest_stream(self.spark, self.landing_dir, self.file_format, f"{self.workdir}/_schemas/orders")
        run(with_arrival(orders).writeStream.trigger(availableNow=True)
            .option("checkpointLocation", self._checkpoint("bronze"))
            .foreachBatch(lambda rows, batch_id: self._append(self.bronze, "bronze", rows, batch_id)).start())
        if self.bronze.refresh().exists():
            known = self.customers.refresh().read()
            run(follow_appends(self.bronze, lambda rows, batch_id: self._append(
                self.silver, "silver", silver_orders(rows, known), batch_id), self._checkpoint("silver")))
        if self.silver.refresh().exists():
            run(follow_appends(self.silver, self._add_totals, self._checkpoint("gold")))
        self.gold.refresh()

    def erase(self, requests: DataFrame) -> tuple[DataFrame, list[str]]:
        """Erase the customers named in ``requests.customer_id`` from all four tables.

        Returns a receipt per requested customer, with the rows that each table held
        of it, and the files that ``VersionedTable.erase`` had to leave. Landed files
        are the sender's and stay. Orders that landed before are taken in first, so
        that none is still under way between two tables.
        """
        self.refresh()
        tables = {"customer": self.customers, "bronze": self.bronze, "silver": self.silver, "gold": self.gold}
        there = {name: table for name, table in tables.items() if table.exists()}
        held = reduce(DataFrame.unionByName, [
            table.read().groupBy("customer_id").agg(F.count(F.lit(1)).alias("held")).withColumn("of", F.lit(name))
            for name, table in there.items()])
        asked = requests.where("customer_id IS NOT NULL").select("customer_id").distinct()
        receipts = asked.join(held, "customer_id", "left").groupBy("customer_id").agg(
            *[F.coalesce(F.sum(F.when(F.col("of") == name, F.col("held"))), F.lit(0)).alias(f"{name}_rows")
              for name in tables])
        # Written before the first row goes: the counts can't be worked out afterwards.
        path = f"{self.workdir}/_receipts/{uuid.uuid4().hex}"
        receipts.write.parquet(path)
        receipts = self.spark.read.schema(receipts.schema).parquet(path)
        left = [f for table in there.values() for f in table.erase("customer_id", receipts.select("customer_id"))]
        return receipts, left
