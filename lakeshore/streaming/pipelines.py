"""Pipelines of streaming and recomputed tables, refreshed as one update.

A pipeline object owns its tables, checkpoints and event log under one folder.
``refresh()`` runs every dataset in dependency order: streaming tables take
only the files that landed since the last update (each has its own
checkpoint), recomputed tables are rebuilt from their inputs, and one event-log
row per dataset and per rule records what the update wrote and dropped.

Bookstore datasets::

    order JSON files -> orders_raw -+-> orders_cleaned -+-> <country>_daily_customer_books
    customer JSON files -> customers+                   +-> books_sales (view)
    book change JSON files -> books_bronze -> books_silver -+-> author_counts
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions import profile
from lakeshore.functions.dates import timestamp_day_start
from lakeshore.functions.measures import exact_sum
from lakeshore.operators import cdc
from lakeshore.operators.history import apply_to_history, versions
from lakeshore.operators.quality import keep_valid, violates
from lakeshore.plans.bookstore import cleaned_orders
from lakeshore.plans.catalog import publish_folder
from lakeshore.sources import fs
from lakeshore.sources.datasets import (BOOK_CHANGE_SCHEMA, BOOK_COLUMNS, BOOK_SCHEMA, ENROLLMENT_SCHEMA,
                                        ORDER_COLUMNS, ORDER_SCHEMA)
from lakeshore.sources.files import read_json
from lakeshore.sources.ingest import ingest_json_rescued, ingest_stream
from lakeshore.streaming.keyed import apply_by_key, store_counts
from lakeshore.streaming.tables import AppendTable, run
from lakeshore.tables.versioned import VersionedTable

EVENT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("expectation", T.StringType()),
    T.StructField("output_rows", T.LongType()),
    T.StructField("failed_records", T.LongType()),
])

VALID_ORDER_NUMBER = "valid_order_number"
VALID_EMAIL = "valid_email"


class EventLog:
    """Append-only Parquet log of pipeline updates, readable from any session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def append(self, rows: list[tuple]) -> None:
        (self.spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write
         .mode("errorifexists").parquet(f"{self.path}/{uuid.uuid4().hex}"))

    def read(self) -> DataFrame:
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], EVENT_SCHEMA)
        return (self.spark.read.schema(EVENT_SCHEMA)
                .option("recursiveFileLookup", "true").parquet(self.path))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _observed(batches: list[dict], name: str, field: str) -> int:
    total = 0
    for b in batches:
        metrics = json.loads(b["observed"]) if isinstance(b["observed"], str) else b["observed"]
        total += int((metrics.get(name) or {}).get(field) or 0)
    return total


def observe_rule(df: DataFrame, name: str, rule) -> DataFrame:
    """Count input and failing rows of a rule in the stream's progress reports."""
    return df.observe(name, F.count(F.lit(1)).alias("input_rows"),
                      F.count_if(violates(rule)).alias("failed_records"))


def daily_books_by_country(cleaned: DataFrame, countries: list[str]) -> DataFrame:
    """Books per country, customer and UTC day over cleaned orders of the countries."""
    return (cleaned.where(F.col("country").isin(*countries))
            .groupBy("country", "customer_id", "f_name", "l_name",
                     timestamp_day_start("order_timestamp").alias("order_date"))
            .agg(F.sum("quantity").alias("books_counts")))


BOOK_PAYLOAD = {f.name: f.dataType for f in BOOK_SCHEMA.fields if f.name != "book_id"}


def book_changes(batch: DataFrame) -> DataFrame:
    """Typed book changes: a status of exactly 'DELETE' deletes."""
    return cdc.normalize(batch, ["book_id"], "row_time", F.col("row_status") == "DELETE",
                         BOOK_PAYLOAD)


def apply_book_changes(state: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Apply one batch of raw book changes to the current state of the books.

    The touched buckets are written anew anyway, so their rows and the changes are
    simply grouped together.
    """
    def apply(rows: DataFrame | None, changes: DataFrame) -> DataFrame:
        both = changes if rows is None else rows.unionByName(changes)
        return cdc.apply_changes(None, both, ["book_id"], "row_time")

    apply_by_key(state, book_changes(batch), ["book_id"], apply, batch_id)


def apply_to_book_versions(history: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Apply one batch of raw book changes to the history of all past states."""
    apply_by_key(history, book_changes(batch), ["book_id"],
                 lambda rows, changes: apply_to_history(rows, changes, ["book_id"], "row_time"), batch_id)


def current_books(state: VersionedTable) -> DataFrame:
    return cdc.current_rows(state.read(), "row_time").select(*BOOK_COLUMNS)


def sales_items(cleaned: DataFrame, books: DataFrame) -> DataFrame:
    """Items of cleaned orders joined to the current books."""
    items = cleaned.select("order_id", F.col("quantity").alias("order_quantity"),
                           F.explode("books").alias("item"))
    return (items.join(books.select("book_id", "title"),
                       items["item"]["book_id"] == books["book_id"], "inner")
            .select(items["order_id"], books["book_id"], books["title"], "order_quantity",
                    F.col("item.quantity").alias("item_quantity")))


def store(table: VersionedTable, rows: DataFrame, comment: str | None = None) -> int:
    """The rows of a recomputed table as its next version."""
    if table.exists():
        return table.overwrite(rows, check_schema=False)
    return table.create_as(rows, comment=comment)


# Short names of countries in the names of their tables.
COUNTRY_CODES = {"China": "cn", "France": "fr"}

BOOKS_SALES_VIEW = """
CREATE OR REPLACE VIEW books_sales AS
SELECT o.order_id, b.book_id, b.title, o.order_quantity, o.item.quantity AS item_quantity
FROM (SELECT order_id, quantity AS order_quantity, explode(books) AS item FROM orders_cleaned) o
JOIN books_silver b ON o.item.book_id = b.book_id
"""


class BookstorePipeline:
    """The bookstore pipeline: orders, customers, per-country gold, and books by CDC."""

    def __init__(self, spark: SparkSession, workdir: str, orders_landing: str,
                 customers_dir: str, changes_landing: str | None = None,
                 countries: tuple[str, ...] = ("China", "France")):
        self.spark = spark
        self.workdir = workdir.rstrip("/")
        self.orders_landing = orders_landing
        self.customers_dir = customers_dir
        self.changes_landing = changes_landing
        self.countries = list(countries)
        w = self.workdir
        self.orders_raw = AppendTable(spark, f"{w}/orders_raw",
                                      "The raw books orders, ingested from orders-raw")
        self.customers = VersionedTable(spark, f"{w}/customers")
        self.orders_cleaned = AppendTable(spark, f"{w}/orders_cleaned",
                                          "The cleaned books orders with valid order_id")
        self.country_tables = {c: VersionedTable(spark, f"{w}/{self.country_table_name(c)}")
                               for c in self.countries}
        self.books_bronze = AppendTable(spark, f"{w}/books_bronze",
                                        "The raw books data, ingested from CDC feed")
        self.books_state = VersionedTable(spark, f"{w}/books_state")
        self.books_history = VersionedTable(spark, f"{w}/books_history")
        self.author_counts = VersionedTable(spark, f"{w}/author_counts_state")
        self.author_changes = VersionedTable(spark, f"{w}/author_counts_changes")
        self.events = EventLog(spark, f"{w}/system/events")

    @staticmethod
    def country_table_name(country: str) -> str:
        return f"{COUNTRY_CODES.get(country, country.lower())}_daily_customer_books"

    # ---------------------------------------------------------------- datasets
    def refresh_orders_raw(self) -> list[dict]:
        """Streaming table: new order JSON files; values that fit no column are kept aside."""
        stream = ingest_json_rescued(self.spark, self.orders_landing,
                                     f"{self.workdir}/_schemas/orders_raw", ORDER_SCHEMA)
        return self.orders_raw.record(run(self.orders_raw.write_stream(stream)))

    def refresh_customers(self) -> int:
        """Recomputed table: the customers JSON files as they are now."""
        customers = read_json(self.spark, self.customers_dir).select(
            "customer_id", "email", "profile", "updated")
        return store(self.customers, customers, "The customers lookup table, ingested from customers-json")

    def refresh_orders_cleaned(self) -> list[dict]:
        """Streaming table: orders left-joined to customers, NULL order ids dropped.

        The rule's failing rows are counted in the same pass (observed metrics)
        before they are dropped.
        """
        stream = self.orders_raw.read_stream().select(*ORDER_COLUMNS)
        joined = cleaned_orders(stream, self.customers.read())
        rule = F.col("order_id").isNotNull()
        checked = keep_valid(observe_rule(joined, VALID_ORDER_NUMBER, rule),
                             {VALID_ORDER_NUMBER: rule})
        return self.orders_cleaned.record(run(self.orders_cleaned.write_stream(checked)))

    def refresh_country_tables(self) -> dict[str, int]:
        """Recomputed tables: daily books per customer, one per country."""
        daily = daily_books_by_country(self.orders_cleaned.read(), self.countries).persist()
        try:
            versions = {}
            for c, table in self.country_tables.items():
                versions[c] = store(table, daily.where(F.col("country") == c).drop("country"),
                                    f"Daily number of books per customer in {c}")
            return versions
        finally:
            daily.unpersist()

    def refresh_books_bronze(self) -> None:
        """Streaming table: new book change files, every value as text."""
        stream = ingest_stream(self.spark, self.changes_landing, "json",
                               f"{self.workdir}/_schemas/books_bronze", infer_types=False,
                               declared=BOOK_CHANGE_SCHEMA)
        self.books_bronze.record(run(self.books_bronze.write_stream(stream)))

    def _apply_changes(self, table: VersionedTable, apply, name: str) -> None:
        checkpoint = f"{self.workdir}/_checkpoints/{name}"
        query = (self.books_bronze.read_stream().writeStream
                 .foreachBatch(lambda batch, batch_id: apply(table.fed_by(checkpoint), batch, batch_id))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        run(query)
        table.refresh()

    def refresh_books(self) -> None:
        """Book changes: bronze as text, then their current state, then counts per author."""
        if self.changes_landing is None:
            return
        self.refresh_books_bronze()
        self._apply_changes(self.books_state, apply_book_changes, "books_silver")
        if self.books_state.exists():
            store_counts(self.books_state, self.author_counts, self.author_changes, "author",
                         "books_count", ~F.col(cdc.DELETED), "Number of books per author")

    def refresh_book_versions(self) -> None:
        """Book changes: bronze as text, then every past state with its time."""
        self.refresh_books_bronze()
        self._apply_changes(self.books_history, apply_to_book_versions, "books_history")

    def refresh(self) -> str:
        """One pipeline update over all datasets; returns its run id."""
        run_id = uuid.uuid4().hex
        self.refresh_orders_raw()
        self.refresh_customers()
        cleaned_batches = self.refresh_orders_cleaned()
        self.refresh_country_tables()
        self.refresh_books()
        failed = _observed(cleaned_batches, VALID_ORDER_NUMBER, "failed_records")
        now = utc_now()
        rows = [(run_id, now, "orders_raw", None, self.orders_raw.num_rows(), None),
                (run_id, now, "customers", None, self.customers.entry()["num_rows"], None),
                (run_id, now, "orders_cleaned", None, self.orders_cleaned.num_rows(), None),
                (run_id, now, "orders_cleaned", VALID_ORDER_NUMBER, None, failed)]
        for c, table in self.country_tables.items():
            rows.append((run_id, now, self.country_table_name(c), None,
                         table.refresh().entry()["num_rows"], None))
        if self.changes_landing is not None and self.books_state.exists():
            rows.append((run_id, now, "books_bronze", None, self.books_bronze.num_rows(), None))
            rows.append((run_id, now, "author_counts_state", None,
                         self.author_counts.refresh().entry()["num_rows"], None))
        self.events.append(rows)
        return run_id

    def publish(self, session: SparkSession) -> None:
        """Make every dataset readable by name in the current schema of ``session``.

        Tables are external: they read the pipeline's own files. Call it after each
        refresh, since recomputed tables then lie in new folders.
        """
        books = VersionedTable(self.spark, f"{self.workdir}/books_silver")
        store(books, self.books_silver())
        tables = {"customers": self.customers, "books_silver": books, "author_counts_state": self.author_counts,
                  **{self.country_table_name(c): t for c, t in self.country_tables.items()}}
        for name, table in tables.items():
            e = table.refresh().entry()
            publish_folder(session, name, e["data_paths"][0], table.schema, e["comment"])
        for name in ("orders_raw", "orders_cleaned", "books_bronze"):
            stream = getattr(self, name)
            publish_folder(session, name, stream.folder, stream.read().schema, stream.comment())
        session.sql(BOOKS_SALES_VIEW)

    # ---------------------------------------------------------------- results
    def country_daily_books(self) -> DataFrame:
        """All country tables as one result with a country column."""
        parts = [t.refresh().read().select(F.lit(c).alias("country"), "*")
                 for c, t in self.country_tables.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def books_silver(self) -> DataFrame:
        return current_books(self.books_state.refresh())

    def book_versions(self) -> DataFrame:
        """Every state of every book, with the time for which it held."""
        return versions(self.books_history.refresh().read()).select(*BOOK_COLUMNS, "valid_from", "valid_to")

    def books_sales(self, view_name: str | None = None) -> DataFrame:
        """Sold items of cleaned orders with current book titles, as an unstored view."""
        view = sales_items(self.orders_cleaned.read(), self.books_silver())
        if view_name:
            view.createOrReplaceTempView(view_name)
        return view


def enrollments_cleaned(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Enrollments left-joined to their student's email and country."""
    lookup = students.select("student_id", "email", profile.country().alias("country"))
    return (enrollments.join(lookup, "student_id", "left")
            .select("enroll_id", "total", "email", "country"))


def sales_per_country(cleaned: DataFrame) -> DataFrame:
    """Enrollment count and amount per country."""
    return cleaned.groupBy("country").agg(F.count("enroll_id").alias("enrollments_count"),
                                          exact_sum("total").alias("enrollments_amount"))


class SchoolPipeline:
    """Enrollments joined to students, emails required, sales per country."""

    def __init__(self, spark: SparkSession, workdir: str, enrollments_landing: str,
                 students_dir: str):
        self.spark = spark
        self.workdir = workdir.rstrip("/")
        self.enrollments_landing = enrollments_landing
        self.students_dir = students_dir
        w = self.workdir
        self.enrollments_bronze = AppendTable(spark, f"{w}/enrollments_bronze")
        self.students = VersionedTable(spark, f"{w}/students")
        self.enrollments_cleaned = AppendTable(spark, f"{w}/enrollments_cleaned")
        self.gold = VersionedTable(spark, f"{w}/course_sales_per_country")
        self.events = EventLog(spark, f"{w}/system/events")

    def refresh(self) -> str:
        run_id = uuid.uuid4().hex
        stream = ingest_json_rescued(self.spark, self.enrollments_landing,
                                     f"{self.workdir}/_schemas/enrollments", ENROLLMENT_SCHEMA)
        self.enrollments_bronze.record(run(self.enrollments_bronze.write_stream(stream)))
        students = read_json(self.spark, self.students_dir)
        store(self.students, students, "Students from JSON")
        joined = enrollments_cleaned(self.enrollments_bronze.read_stream(), self.students.read())
        rule = F.col("email").isNotNull()
        checked = keep_valid(observe_rule(joined, VALID_EMAIL, rule), {VALID_EMAIL: rule})
        batches = self.enrollments_cleaned.record(
            run(self.enrollments_cleaned.write_stream(checked)))
        gold = sales_per_country(self.enrollments_cleaned.read())
        store(self.gold, gold, "Enrollment count and amount per country")
        now = utc_now()
        self.events.append([
            (run_id, now, "enrollments_bronze", None, self.enrollments_bronze.num_rows(), None),
            (run_id, now, "students", None, self.students.entry()["num_rows"], None),
            (run_id, now, "enrollments_cleaned", VALID_EMAIL, None,
             _observed(batches, VALID_EMAIL, "failed_records")),
            (run_id, now, "course_sales_per_country", None,
             self.gold.refresh().entry()["num_rows"], None),
        ])
        return run_id
