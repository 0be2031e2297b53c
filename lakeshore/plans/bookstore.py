"""Batch queries over the bookstore datasets.

The DataFrame functions (``silver_orders``, ``daily_books`` and friends) are the
building blocks the streaming pipelines reuse; the functions taking
``(spark, root)`` read the tables under ``root`` and return one result each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import profile, sql_functions
from lakeshore.functions.arrays import discounted, field_values, items_where
from lakeshore.functions.dates import epoch_to_timestamp, timestamp_day_start
from lakeshore.operators import nested, sets
from lakeshore.session import new_run_dir
from lakeshore.sources.datasets import BOOK_COLUMNS, ORDER_COLUMNS, read_table
from lakeshore.tables.versioned import VersionedTable

# The twelve best-selling book ids that get their own pivot column.
TOP_BOOK_IDS = ["B01", "B02", "B03", "B04", "B05", "B06",
                "B07", "B08", "B09", "B10", "B11", "B12"]


# ---------------------------------------------------------------- building blocks

def customer_names(customers: DataFrame, with_country: bool = False) -> DataFrame:
    """customer_id with first and last name (and country) from the profile JSON."""
    cols = [F.col("customer_id"),
            profile.first_name().alias("f_name"),
            profile.last_name().alias("l_name")]
    if with_country:
        cols.append(profile.country().alias("country"))
    return customers.select(*cols)


def silver_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a known customer and a positive quantity, with names and a timestamp.

    The quantity filter sits below the join so it reaches the Parquet scan, and
    names are extracted on the customer side before the join so the JSON text
    is never shuffled. Works on batch and streaming ``orders`` alike (a
    stream-static inner join keeps no state).
    """
    return (orders.where(F.col("quantity") > 0)
            .join(customer_names(customers), "customer_id", "inner")
            .select("order_id", "quantity", "customer_id", "f_name", "l_name",
                    epoch_to_timestamp("order_timestamp").alias("order_timestamp"),
                    "books"))


def daily_books(silver: DataFrame) -> DataFrame:
    """Books bought per customer and UTC day; NULL timestamps form their own day."""
    return (silver.groupBy("customer_id", "f_name", "l_name",
                           timestamp_day_start("order_timestamp").alias("order_date"))
            .agg(F.sum("quantity").alias("books_counts")))


def cleaned_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order left-joined to its customer's names and country.

    The order-id rule is applied by the caller (see ``lakeshore.operators.quality``)
    so that the dropped rows can be counted first.
    """
    return (orders.join(customer_names(customers, with_country=True), "customer_id", "left")
            .select("order_id", "quantity", "customer_id", "f_name", "l_name",
                    epoch_to_timestamp("order_timestamp").alias("order_timestamp"),
                    "books", "country"))


def enriched_items(orders: DataFrame, books: DataFrame) -> DataFrame:
    """Order items joined to the catalog on the item's book id (inner)."""
    items = orders.select(*ORDER_COLUMNS, F.explode("books").alias("book"))
    return (items.join(books.select(*BOOK_COLUMNS),
                       items["book"]["book_id"] == books["book_id"], "inner")
            .select(*[items[c] for c in ORDER_COLUMNS], items["book"],
                    *[books[c] for c in BOOK_COLUMNS]))


def book_pivot(enriched: DataFrame) -> DataFrame:
    """Quantity bought per customer of each of the top books."""
    flat = enriched.select("customer_id", F.col("book.book_id").alias("item_book_id"),
                           F.col("book.quantity").alias("item_quantity"))
    return nested.pivot_sum(flat, "customer_id", "item_book_id", TOP_BOOK_IDS, "item_quantity")


# ---------------------------------------------------------------- queries

def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_orders")


def _customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_customers")


def daily_customer_books(spark: SparkSession, root: str) -> DataFrame:
    """Daily books per customer: the batch form of the medallion gold table.

    Orders are summed by customer and day before the join, so that the rows of a
    customer with very many orders shrink before they are shuffled.
    """
    day = timestamp_day_start(epoch_to_timestamp("order_timestamp"))
    daily = (_orders(spark, root).where(F.col("quantity") > 0)
             .groupBy("customer_id", day.alias("order_date"))
             .agg(F.sum("quantity").alias("books_counts")))
    return (daily.join(customer_names(_customers(spark, root)), "customer_id")
            .select("customer_id", "f_name", "l_name", "order_date", "books_counts"))


def orders_silver_batch(spark: SparkSession, root: str) -> DataFrame:
    """Orders enriched with customer names, positive quantities only (batch form)."""
    return silver_orders(_orders(spark, root), _customers(spark, root))


def customer_order_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the set of order ids and the set of per-order book-id lists."""
    return (_orders(spark, root).groupBy("customer_id")
            .agg(nested.sorted_set("order_id").alias("orders_set"),
                 nested.sorted_set(field_values("books", "book_id")).alias("books_set")))


def customer_distinct_books(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, the per-order book-id lists and every distinct book id."""
    per_customer = (_orders(spark, root).groupBy("customer_id")
                    .agg(F.collect_set(field_values("books", "book_id")).alias("lists")))
    return per_customer.select(
        "customer_id",
        F.sort_array("lists").alias("before_flatten"),
        F.sort_array(F.array_distinct(F.flatten("lists"))).alias("after_flatten"))


def orders_enriched_books(spark: SparkSession, root: str) -> DataFrame:
    """Order items joined to the book catalog."""
    return enriched_items(_orders(spark, root), read_table(spark, root, "catalog_books"))


def customer_book_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer, one column per top book with the quantity bought,
    stored as the ``transactions`` table and read back from it."""
    pivot = book_pivot(enriched_items(_orders(spark, root),
                                      read_table(spark, root, "catalog_books")))
    table = VersionedTable(spark, f"{new_run_dir(spark, 'customer_book_pivot')}/transactions")
    table.create_as(pivot, comment="Quantity bought per customer of each top book")
    return table.read()


def orders_union_distinct(spark: SparkSession, root: str) -> DataFrame:
    return sets.set_union(_orders(spark, root), read_table(spark, root, "new_orders"))


def orders_intersect(spark: SparkSession, root: str) -> DataFrame:
    return sets.set_intersect(_orders(spark, root), read_table(spark, root, "new_orders"))


def orders_minus(spark: SparkSession, root: str) -> DataFrame:
    return sets.set_minus(_orders(spark, root), read_table(spark, root, "new_orders"))


def multiple_copy_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with items bought in two or more copies, with those items."""
    return (_orders(spark, root)
            .select("order_id", items_where("books", "quantity", lambda q: q >= 2)
                    .alias("multiple_copies"))
            .where(F.size("multiple_copies") > 0))


def discounted_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Item subtotals after a 20% discount, truncated to whole numbers."""
    return _orders(spark, root).select(
        "order_id", "books",
        discounted("books", "subtotal", 0.8).alias("subtotal_after_discount"))


def order_items_exploded(spark: SparkSession, root: str) -> DataFrame:
    """One row per ordered item with its order and customer."""
    return nested.explode_items(_orders(spark, root), "books", "book",
                                ["order_id", "customer_id"])


def customer_email_url(spark: SparkSession, root: str) -> DataFrame:
    """Web address of each customer's email domain, through the SQL function get_url.

    The function body is inlined when the query is analyzed, so the function
    can be dropped once the plan exists.
    """
    sql_functions.register(spark, "get_url")
    result = _customers(spark, root).selectExpr("email", "get_url(email) AS domain")
    sql_functions.drop(spark, "get_url")
    return result


def customer_site_type(spark: SparkSession, root: str) -> DataFrame:
    """Kind of site behind each customer's email, through the SQL function site_type."""
    sql_functions.register(spark, "site_type")
    return _customers(spark, root).selectExpr("email", "site_type(email) AS domain_category")


def customer_profile_paths(spark: SparkSession, root: str) -> DataFrame:
    """First name and country read straight from the profile JSON text."""
    return _customers(spark, root).select(
        "customer_id", profile.first_name().alias("first_name"),
        profile.country().alias("country"))


def customer_profile_struct(spark: SparkSession, root: str) -> DataFrame:
    """Profile parsed into typed columns with a schema taken from a sample document."""
    parsed = _customers(spark, root).select(
        "customer_id", profile.parse_with_sample(spark, "profile").alias("p"))
    return parsed.select("customer_id", "p.*")
