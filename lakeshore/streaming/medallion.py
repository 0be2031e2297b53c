"""Bronze, silver and gold streams for the bookstore orders and school enrollments.

Each hop is its own streaming query with its own checkpoint, and the tables
between them are the hand-off: bronze is an append table of raw files, silver
an append table of cleaned or enriched rows, gold a table holding the complete
aggregate. Hops run one after another with a drain-and-stop trigger, so a run
processes exactly the files that landed since the last run and results are
repeatable; the same queries also run on a timer.

Gold is a streaming aggregation: its per-key state lives in the checkpoint's
state store (RocksDB when configured), no watermark evicts it, so a late order
still adds to its own old day. The orders' gold table is kept in spans of days,
of which a trigger rewrites only those with changed totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.dates import SECONDS_PER_DAY
from lakeshore.plans.bookstore import daily_books, silver_orders
from lakeshore.sources.ingest import ingest_stream, with_arrival
from lakeshore.streaming.keyed import update_by_part
from lakeshore.streaming.tables import AppendTable, replace_each_trigger, run
from lakeshore.tables.versioned import VersionedTable


class OrdersMedallion:
    """Order files → bronze → customer-enriched silver → daily books per customer."""

    def __init__(self, spark: SparkSession, workdir: str, landing_dir: str,
                 customers: DataFrame, file_format: str = "parquet",
                 state_partitions: int | None = None, days_per_part: int = 30):
        self.spark = spark
        self.days_per_part = days_per_part
        self.state_partitions = state_partitions
        self.workdir = workdir.rstrip("/")
        self.landing_dir = landing_dir
        self.customers = customers
        self.file_format = file_format
        self.bronze = AppendTable(spark, f"{self.workdir}/orders_bronze")
        self.silver = AppendTable(spark, f"{self.workdir}/orders_silver")
        self.gold = VersionedTable(spark, f"{self.workdir}/daily_customer_books")

    def run_bronze(self) -> list[dict]:
        stream = ingest_stream(self.spark, self.landing_dir, self.file_format,
                               f"{self.workdir}/_schemas/orders")
        q = run(self.bronze.write_stream(with_arrival(stream)))
        return self.bronze.record(q)

    def run_silver(self) -> list[dict]:
        """Stream-static inner join with the customer lookup; keeps no join state."""
        stream = self.bronze.read_stream().drop("arrival_time", "source_file")
        q = run(self.silver.write_stream(silver_orders(stream, self.customers)))
        return self.silver.record(q)

    def run_gold(self) -> None:
        """Totals per customer and day; rows without a time share one part."""
        part = F.coalesce(F.floor(F.unix_seconds("order_date") / (self.days_per_part * SECONDS_PER_DAY)), F.lit(-1))
        run(update_by_part(daily_books(self.silver.read_stream()), self.gold,
                           f"{self.workdir}/_checkpoints/gold-{len(self.silver.runs)}",
                           ["customer_id", "f_name", "l_name", "order_date"], part, self.state_partitions))
        self.gold.refresh()

    def run_all(self) -> None:
        self.run_bronze()
        self.run_silver()
        self.run_gold()

    def rebuild(self, customers: DataFrame) -> None:
        """Work out silver and gold again from all bronze rows, with other customers.

        Orders that silver had dropped for an unknown customer get another chance.
        No file is ingested again. Earlier gold versions stay readable.
        """
        self.customers = customers
        self.silver.start_over()
        self.run_silver()
        self.run_gold()

    def gold_rows(self) -> DataFrame:
        return self.gold.refresh().read()


class EnrollmentsMedallion:
    """Enrollment JSON files → bronze → cleansed silver → enrollments per student."""

    def __init__(self, spark: SparkSession, workdir: str, landing_dir: str,
                 state_partitions: int | None = None):
        self.spark = spark
        self.state_partitions = state_partitions
        self.workdir = workdir.rstrip("/")
        self.landing_dir = landing_dir
        self.bronze = AppendTable(spark, f"{self.workdir}/enrollments_bronze")
        self.silver = AppendTable(spark, f"{self.workdir}/enrollments_silver")
        self.gold = VersionedTable(spark, f"{self.workdir}/student_enrollments")

    def run_bronze(self) -> list[dict]:
        stream = ingest_stream(self.spark, self.landing_dir, "json",
                               f"{self.workdir}/_schemas/enrollments")
        return self.bronze.record(run(self.bronze.write_stream(stream)))

    def run_silver(self) -> list[dict]:
        stream = self.bronze.read_stream()
        return self.silver.record(run(self.silver.write_stream(cleanse_enrollments(stream))))

    def run_gold(self) -> None:
        run(replace_each_trigger(enrollments_per_student(self.silver.read_stream()), self.gold,
                                 f"{self.workdir}/_checkpoints/gold",
                                 state_partitions=self.state_partitions))
        self.gold.refresh()

    def run_all(self) -> None:
        self.run_bronze()
        self.run_silver()
        self.run_gold()


def cleanse_enrollments(enrollments: DataFrame) -> DataFrame:
    """Enrollments with a positive course count, stamped with the processing time."""
    return (enrollments.where(F.col("quantity") > 0)
            .select("*", F.current_timestamp().alias("processing_time")))


def enrollments_per_student(enrollments: DataFrame) -> DataFrame:
    """Count of non-NULL enroll ids per student; NULL student ids form one group."""
    return enrollments.groupBy("student_id").agg(F.count("enroll_id").alias("enrollments_count"))
