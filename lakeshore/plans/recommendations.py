"""Reports across orders and books: books bought together, and sales by the author of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.dates import epoch_to_date, epoch_to_timestamp
from lakeshore.functions.measures import exact_sum
from lakeshore.operators.cdc import DELETED
from lakeshore.operators.history import apply_to_history
from lakeshore.sources.datasets import read_table
from lakeshore.streaming.pipelines import book_changes

COMPANIONS = 5


def companions(orders: DataFrame, k: int = COMPANIONS) -> DataFrame:
    """The ``k`` books most often bought in the same order as each book.

    Pairs are formed inside each order, so no order is joined with another, and
    are counted once for both directions. Ranking keeps ``k`` rows a book in every
    task before it shuffles.
    """
    ids = F.array_sort(F.array_distinct(F.filter(F.col("books.book_id"), lambda b: b.isNotNull())))
    baskets = orders.select(ids.alias("ids"))
    sold = baskets.select(F.explode("ids").alias("book_id")).groupBy("book_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (baskets.select("ids", F.posexplode("ids").alias("place", "a"))
             .select("a", F.explode(F.slice("ids", F.col("place") + 2, F.size("ids"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together")))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("pair"), "orders_together")
    best = Window.partitionBy("book_id").orderBy(F.desc("orders_together"), "companion_id")
    ranked = (both.select(F.col("pair.a").alias("book_id"), F.col("pair.b").alias("companion_id"), "orders_together")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return ranked.join(sold, "book_id").select(
        "book_id", F.col("rank").cast("long").alias("rank"), "companion_id", "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("share"))


def books_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return companions(read_table(spark, root, "book_orders"))


def book_states(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Each book's author with the time for which it held; NULL bounds are open.

    Until its first change, deletes included, a book is as the catalog has it.
    """
    history = apply_to_history(None, book_changes(changes), ["book_id"], "row_time")
    changed = history.where(~F.col(DELETED)).select("book_id", "author", "valid_from", "valid_to")
    first = history.groupBy("book_id").agg(F.min("valid_from").alias("valid_to"))
    before = catalog.join(first, "book_id", "left").select(
        "book_id", "author", F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return changed.unionByName(before)


def author_sales(orders: DataFrame, states: DataFrame) -> DataFrame:
    """Books and amount per author and month, by the author each book had when it was ordered."""
    items = orders.select("order_timestamp", F.explode("books").alias("item")).select(
        F.col("item.book_id").alias("sold_id"), epoch_to_timestamp("order_timestamp").alias("sold_at"),
        F.trunc(epoch_to_date("order_timestamp"), "month").alias("order_month"), "item.quantity", "item.subtotal")
    held = ((F.col("sold_id") == F.col("book_id")) & F.col("sold_at").isNotNull()
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("sold_at")))
            & (F.col("valid_to").isNull() | (F.col("sold_at") < F.col("valid_to"))))
    return (items.join(states, held, "left").groupBy("author", "order_month")
            .agg(F.sum("quantity").alias("books_sold"), exact_sum("subtotal").alias("sales_amount")))


def author_sales_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    states = book_states(read_table(spark, root, "catalog_books"), read_table(spark, root, "book_changes"))
    return author_sales(read_table(spark, root, "book_orders"), states)
