"""Running sales per book category and day, stated as SQL on the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakeshore.streaming.tables import replace_each_trigger
from lakeshore.tables.versioned import VersionedTable

# Days are cut in epoch seconds, so they do not depend on the session's time zone.
# Amounts are added as decimals: their sum is the same however rows arrive.
CATEGORY_SALES = """
SELECT b.category,
       timestamp_seconds(o.order_timestamp - pmod(o.order_timestamp, 86400)) AS order_date,
       sum(o.item.quantity) AS books_sold,
       CAST(sum(CAST(o.item.subtotal AS DECIMAL(28, 8))) AS DOUBLE) AS sales_amount
FROM (SELECT order_timestamp, explode(books) AS item FROM order_stream) o
JOIN sold_books b ON o.item.book_id = b.book_id
GROUP BY ALL
"""

# The same totals over the whole tables, for DuckDB.
CATEGORY_SALES_REFERENCE = """
SELECT b.category,
       make_timestamp((o.order_timestamp - o.order_timestamp % 86400) * 1000000) AS order_date,
       CAST(sum(o.item.quantity) AS BIGINT) AS books_sold, sum(o.item.subtotal) AS sales_amount
FROM (SELECT order_timestamp, unnest(books) AS item FROM book_orders) o
JOIN catalog_books b ON o.item.book_id = b.book_id
GROUP BY ALL
"""


def category_sales(spark: SparkSession, orders: DataFrame, books: DataFrame) -> DataFrame:
    """The totals of ``orders``, a stream or a table, over the books of the catalog."""
    orders.createOrReplaceTempView("order_stream")
    books.createOrReplaceTempView("sold_books")
    return spark.sql(CATEGORY_SALES)


def run_category_sales(spark: SparkSession, orders: DataFrame, books: DataFrame,
                       table: VersionedTable, checkpoint: str,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Replace ``table`` by the totals so far on every trigger, until the stream is drained."""
    return replace_each_trigger(category_sales(spark, orders, books), table, checkpoint,
                                state_partitions=state_partitions)
