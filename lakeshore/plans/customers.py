"""Customer table maintenance: merging a drop of customer updates.

The merge fills a missing email (and its ``updated`` time) of existing
customers and inserts customers not seen before. Rerunning it with the same
updates changes nothing, which makes retries of a failed job safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import changes
from lakeshore.session import new_run_dir
from lakeshore.sources.datasets import CUSTOMER_COLUMNS, read_table
from lakeshore.tables.versioned import VersionedTable


def latest_customer_updates(updates: DataFrame) -> DataFrame:
    """One update per customer: greatest ``updated``, then email, then profile."""
    return changes.latest_per_key(updates.where(F.col("customer_id").isNotNull())
                                  .select(*CUSTOMER_COLUMNS),
                                  ["customer_id"], ["updated", "email", "profile"])


def merge_customer_updates(table: VersionedTable, updates: DataFrame) -> int:
    """Upsert ``updates`` into the customer ``table``; returns the new version."""
    return table.upsert(
        latest_customer_updates(updates), ["customer_id"],
        matched_condition=lambda t, s: t["email"].isNull() & s["email"].isNotNull(),
        matched_set={"email": lambda t, s: s["email"], "updated": lambda t, s: s["updated"]})


def _customer_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    table = VersionedTable(spark, f"{new_run_dir(spark, name)}/customers")
    table.create_as(read_table(spark, root, "shop_customers").select(*CUSTOMER_COLUMNS))
    return table


def customers_merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The customer table after one merge of ``customer_updates``."""
    table = _customer_table(spark, root, "customers_merge_upsert")
    merge_customer_updates(table, read_table(spark, root, "customer_updates"))
    return table.read()


def customer_merge_rerun(spark: SparkSession, root: str) -> DataFrame:
    """The customer table after the same merge ran twice.

    The second run must update and insert nothing; a run that did would signal
    a merge that is not idempotent, so it raises.
    """
    table = _customer_table(spark, root, "customer_merge_rerun")
    updates = read_table(spark, root, "customer_updates")
    merge_customer_updates(table, updates)
    merge_customer_updates(table, updates)
    second = table.entry()
    if second["num_updated_rows"] or second["num_inserted_rows"]:
        raise AssertionError(f"rerun changed rows: {second}")
    return table.read()
