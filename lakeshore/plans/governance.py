"""Grants recorded as data: an entitlement table and a report of who holds what.

Privileges are not enforced here (Spark's file sources do not check them); the
tables document access decisions and can drive enforcement elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.changes import merge_insert_only
from lakeshore.session import new_run_dir
from lakeshore.sources.datasets import read_table
from lakeshore.tables.versioned import VersionedTable

ENTITLEMENT_KEYS = ["principal", "privilege", "object_kind", "object_name"]
ENTITLEMENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ENTITLEMENT_KEYS])


def entitlements(requests: DataFrame) -> DataFrame:
    """One row per principal, privilege and object; privilege words trimmed and
    upper-cased ('ALL PRIVILEGES' stays one value); repeats removed."""
    exploded = requests.select("principal", F.explode("privileges").alias("p"),
                               "object_kind", "object_name")
    return (exploded.where(F.col("p").isNotNull())
            .select("principal", F.upper(F.trim("p")).alias("privilege"),
                    "object_kind", "object_name").distinct())


def record_grants(table: VersionedTable, requests: DataFrame) -> int:
    """Append entitlements not yet in ``table``; recording the same requests
    again appends nothing."""
    if not table.exists():
        table.create(ENTITLEMENT_SCHEMA)
    new = merge_insert_only(table.read(), entitlements(requests), ENTITLEMENT_KEYS, null_safe=True)
    return table.append(new, operation="GRANT")


def grant_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """The entitlement table after recording every access request, twice."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'grant_entitlements')}/entitlements")
    requests = read_table(spark, root, "grant_requests")
    record_grants(table, requests)
    record_grants(table, requests)
    return table.read()


def grant_report(ents: DataFrame) -> DataFrame:
    """Per object: its own grants (inherited false) and, for views and tables,
    the grants on the schema named before the first '.' (inherited true)."""
    objects = ents.select("object_kind", "object_name").distinct()
    direct = ents.select("object_kind", "object_name", "principal", "privilege",
                         F.lit(False).alias("inherited"))
    on_schemas = ents.where(F.col("object_kind") == "SCHEMA").select(
        F.col("object_name").alias("schema_name"), "principal", "privilege")
    children = objects.where(F.col("object_kind").isin("VIEW", "TABLE")).withColumn(
        "schema_name", F.substring_index("object_name", ".", 1))
    inherited = children.join(on_schemas, "schema_name").select(
        "object_kind", "object_name", "principal", "privilege", F.lit(True).alias("inherited"))
    return direct.unionByName(inherited).distinct()


def grant_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Who holds which privilege on each requested object."""
    return grant_report(entitlements(read_table(spark, root, "grant_requests")))
