"""Writes to the orders table: inserts, overwrites and replacement.

Each job keeps the table's history, so every earlier version stays readable by
number and a rejected write leaves the current version as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.sets import set_minus
from lakeshore.session import new_run_dir
from lakeshore.sources.datasets import ORDER_COLUMNS, read_table, table_path
from lakeshore.tables.versioned import SchemaMismatchError, VersionedTable


def _orders_table(spark: SparkSession, name: str, first: DataFrame) -> VersionedTable:
    table = VersionedTable(spark, f"{new_run_dir(spark, name)}/orders")
    table.create_as(first.select(*ORDER_COLUMNS))
    return table


def try_write(write, df: DataFrame) -> bool:
    """Run a write; False when it was rejected for its schema."""
    try:
        write(df)
        return True
    except SchemaMismatchError:
        return False


def orders_insert_append(spark: SparkSession, root: str) -> DataFrame:
    """The orders table after ``INSERT INTO orders SELECT * FROM new_orders``.

    A second insert whose query carries an extra column is refused and leaves
    the table unchanged.
    """
    table = _orders_table(spark, "orders_insert_append", read_table(spark, root, "book_orders"))
    new_orders = read_table(spark, root, "new_orders")
    table.append(new_orders.select(*ORDER_COLUMNS))
    if try_write(table.append, new_orders.withColumn("extra", F.lit(1))):
        raise AssertionError("a write with an extra column was accepted")
    return table.read()


def schema_enforced_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The orders table after ``INSERT OVERWRITE`` with the new drop.

    An overwrite with an extra column is refused; the table keeps the drop.
    """
    table = _orders_table(spark, "schema_enforced_overwrite",
                          read_table(spark, root, "book_orders"))
    new_orders = read_table(spark, root, "new_orders").select(*ORDER_COLUMNS)
    table.overwrite(new_orders)
    if try_write(table.overwrite, new_orders.withColumn("extra", F.current_timestamp())):
        raise AssertionError("an overwrite with an extra column was accepted")
    return table.read()


def replace_table_as_select(spark: SparkSession, root: str) -> DataFrame:
    """``CREATE OR REPLACE TABLE orders AS SELECT * FROM parquet.`<book_orders>```.

    The table first holds the new drop; the replacement is a new version and
    the earlier one stays readable.
    """
    table = _orders_table(spark, "replace_table_as_select", read_table(spark, root, "new_orders"))
    table.replace(spark.read.parquet(table_path(root, "book_orders")))
    return table.read()


def table_history(spark: SparkSession, root: str) -> DataFrame:
    """``DESCRIBE HISTORY`` of the orders table after a create, an insert of the
    new drop, a refused write, an overwrite and a replacement: one row per
    version with its operation and row counts, newest first."""
    table = _orders_table(spark, "table_history", read_table(spark, root, "book_orders"))
    new_orders = read_table(spark, root, "new_orders").select(*ORDER_COLUMNS)
    table.append(new_orders)
    try_write(table.append, new_orders.withColumn("extra", F.lit(1)))
    table.overwrite(new_orders)
    table.replace(spark.read.parquet(table_path(root, "book_orders")))
    return table.history()


def drop_outcomes(loaded: DataFrame, drop: DataFrame) -> DataFrame:
    """The distinct rows of an order drop, each with its ``outcome``.

    ``skipped``: the orders loaded so far hold the same row. ``quarantined``: the
    row has no order id, or another row, loaded or new, has the same one.
    ``loaded``: every other row. One grouping by all columns compares the two
    tables; a second one by order id finds the contradictions.
    """
    rows = (loaded.select(*ORDER_COLUMNS, F.lit(True).alias("known"), F.lit(False).alias("dropped"))
            .union(drop.select(*ORDER_COLUMNS, F.lit(False), F.lit(True)))
            .groupBy(*ORDER_COLUMNS).agg(F.max("known").alias("known"), F.max("dropped").alias("dropped")))
    contradicted = (rows.where("order_id IS NOT NULL").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select(F.col("order_id").alias("repeated_id")))
    return (rows.where("dropped").join(contradicted, F.col("order_id") == F.col("repeated_id"), "left")
            .select(*ORDER_COLUMNS, F.when(F.col("known"), "skipped")
                    .when(F.col("order_id").isNull() | F.col("repeated_id").isNotNull(), "quarantined")
                    .otherwise("loaded").alias("outcome")))


def load_drop(orders: VersionedTable, quarantine: VersionedTable, drop: DataFrame) -> DataFrame:
    """Append a drop's new rows to ``orders`` and its contradictions to ``quarantine``.

    Loading the same drop again adds nothing to either. Returns the outcomes.
    """
    spark = orders.spark
    path = f"{new_run_dir(spark, 'drop_outcomes')}/outcomes"
    drop_outcomes(orders.read(), drop).write.parquet(path)
    outcomes = spark.read.parquet(path)
    held = outcomes.where("outcome = 'quarantined'").select(*ORDER_COLUMNS)
    quarantine.append(set_minus(held, quarantine.read()))
    orders.append(outcomes.where("outcome = 'loaded'").select(*ORDER_COLUMNS))
    return outcomes


def orders_drop_load(spark: SparkSession, root: str) -> DataFrame:
    """What became of each row of the new drop when it was loaded into the orders.

    The drop is then loaded once more, which must add nothing.
    """
    orders = _orders_table(spark, "orders_drop_load", read_table(spark, root, "book_orders"))
    quarantine = VersionedTable(spark, f"{new_run_dir(spark, 'orders_drop_load')}/quarantine")
    quarantine.create(orders.schema)
    drop = read_table(spark, root, "new_orders")
    outcomes = load_drop(orders, quarantine, drop)
    load_drop(orders, quarantine, drop)
    if orders.entry()["num_inserted_rows"] or quarantine.entry()["num_inserted_rows"]:
        raise AssertionError("loading the same drop again added rows")
    return outcomes


def clustered_file_stats(spark: SparkSession, root: str, files: int = 16) -> DataFrame:
    """The customer range and row counts of each file after clustering the orders.

    Files are numbered in the order of their ranges, NULL first. A customer with
    very many orders fills several files, whose ranges then hold this one id.
    """
    table = _orders_table(spark, "clustered_file_stats", read_table(spark, root, "book_orders"))
    table.cluster_by("customer_id", max(1, min(files, table.entry()["num_rows"])))
    in_order = Window.orderBy(F.asc_nulls_first("min_value"), F.asc_nulls_first("max_value"),
                              F.desc("num_nulls"), "file_path")
    return table.file_stats("customer_id").select(
        F.row_number().over(in_order).cast("long").alias("file_no"),
        F.col("min_value").alias("min_customer_id"), F.col("max_value").alias("max_customer_id"),
        "num_rows", F.col("num_nulls").alias("null_rows"))
