"""Schemas, managed and external tables, views and SQL functions in Spark's catalog.

Every job creates its own uniquely named schema at a location under the run
folder, so jobs sharing a session never collide.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.functions import sql_functions
from lakeshore.session import new_run_dir
from lakeshore.sources import fs
from lakeshore.sources.datasets import BOOK_COLUMNS, STAFF_COLUMNS, read_table, table_path


def create_schema(spark: SparkSession, prefix: str, comment: str | None = None) -> tuple[str, str]:
    """``CREATE SCHEMA <prefix>_<id> [COMMENT ...] LOCATION <run folder>``."""
    name = f"{prefix}_{uuid.uuid4().hex[:8]}"
    location = f"{new_run_dir(spark, prefix)}/{name}.db"
    text = f" COMMENT '{comment}'" if comment else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}{text} LOCATION '{location}'")
    return name, location


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(
        F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def describe_schema(spark: SparkSession, schema: str) -> dict[str, str]:
    """The catalog's own record of a schema: name, comment, location, owner."""
    return {r[0]: r[1] for r in spark.sql(f"DESCRIBE SCHEMA EXTENDED {schema}").collect()}


def publish_folder(session: SparkSession, name: str, folder: str, columns: T.StructType,
                   comment: str | None = None) -> None:
    """Make the Parquet files of ``folder`` the table ``name`` of the session's current schema.

    No file is copied. A table of that name is pointed to the new folder.
    """
    if session.catalog.tableExists(name):
        session.sql(f"DROP TABLE {name}")
    session.catalog.createTable(name, path=folder, source="parquet", schema=columns, description=comment)


def schema_datasets(spark: SparkSession, schema: str) -> DataFrame:
    """The stored tables and views of a schema: dataset, kind, comment, num_rows."""
    found = [t for t in spark.catalog.listTables(schema) if not t.isTemporary]
    counts = [spark.table(f"{schema}.{t.name}").agg(
        F.lit(t.name).alias("dataset"), F.lit("VIEW" if t.tableType == "VIEW" else "TABLE").alias("kind"),
        F.lit(t.description or None).cast("string").alias("comment"), F.count(F.lit(1)).alias("num_rows"))
        for t in found]
    return reduce(DataFrame.unionByName, counts)


def managed_external_drop(spark: SparkSession, root: str) -> DataFrame:
    """A managed and an external staff table, both dropped: only the external
    table's files survive. Returns the external files read back."""
    schema, _ = create_schema(spark, "hr", "HR tables")
    staff = read_table(spark, root, "staff").select(*STAFF_COLUMNS)
    external_path = f"{new_run_dir(spark, 'staff_external')}/staff"
    staff.write.saveAsTable(f"{schema}.staff_managed")
    staff.write.option("path", external_path).saveAsTable(f"{schema}.staff_external")
    managed_path = table_location(spark, f"{schema}.staff_managed")
    spark.sql(f"DROP TABLE {schema}.staff_managed")
    spark.sql(f"DROP TABLE {schema}.staff_external")
    if fs.exists(spark, managed_path):
        raise AssertionError("managed table files survived DROP TABLE")
    spark.sql(f"DROP SCHEMA {schema} CASCADE")
    return spark.read.parquet(external_path)


def catalog_views(spark: SparkSession, root: str) -> DataFrame:
    """Stored, session and global views over the book catalog.

    The stored view keeps Computer Science books; the session view lists
    distinct categories; the global view lists books over 50 by price. The
    session view must be invisible to a second session and the global one
    visible. Views are dropped at the end; the returned frame was analyzed
    while the stored view existed, so it still reads the underlying table.
    """
    schema, _ = create_schema(spark, "bookstore")
    suffix = uuid.uuid4().hex[:8]
    read_table(spark, root, "catalog_books").select(*BOOK_COLUMNS).write.saveAsTable(
        f"{schema}.books")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.cs_books AS "
              f"SELECT * FROM {schema}.books WHERE category = 'Computer Science'")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW book_categories_{suffix} AS "
              f"SELECT DISTINCT category FROM {schema}.books")
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMP VIEW expensive_books_{suffix} AS "
              f"SELECT * FROM {schema}.books WHERE price > 50 ORDER BY price DESC")
    listed = {r["tableName"] for r in spark.sql(f"SHOW TABLES IN {schema}").collect()}
    if "cs_books" not in listed:
        raise AssertionError("stored view not listed in its schema")
    other = spark.newSession()
    if other.catalog.tableExists(f"book_categories_{suffix}"):
        raise AssertionError("session view visible to another session")
    other.table(f"global_temp.expensive_books_{suffix}").limit(1).collect()
    result = spark.table(f"{schema}.cs_books")
    spark.sql(f"DROP VIEW {schema}.cs_books")
    spark.catalog.dropTempView(f"book_categories_{suffix}")
    spark.catalog.dropGlobalTempView(f"expensive_books_{suffix}")
    return result


def catalog_metadata_report(spark: SparkSession, root: str) -> DataFrame:
    """Schemas, tables, views and their columns as rows: kind, name, column,
    type, provider, location, temporary flag and comment.

    The tables are created in a session of their own whose current schema is the
    new one, so the caller's current schema stays as it was.
    """
    schema, _ = create_schema(spark, "bookstore", "Bookstore datasets")
    suffix = uuid.uuid4().hex[:8]
    books = read_table(spark, root, "catalog_books").select(*BOOK_COLUMNS)
    books.createOrReplaceTempView(f"catalog_source_{suffix}")
    own = spark.newSession()
    own.sql(f"USE {schema}")
    own.sql("CREATE TABLE books USING parquet COMMENT 'Book catalog' "
            "AS SELECT * FROM parquet.`" + table_path(root, "catalog_books") + "`")
    own.sql("CREATE OR REPLACE VIEW cheap_books COMMENT 'Books under 20' AS "
            "SELECT book_id, title, price FROM books WHERE price < 20")
    about = describe_schema(spark, schema)
    rows = [("SCHEMA", about["Namespace Name"], None, None, None, about["Location"], False,
             about["Comment"])]
    for t in spark.catalog.listTables(schema):
        if t.isTemporary:
            continue
        full = f"{schema}.{t.name}"
        kind = "VIEW" if t.tableType == "VIEW" else "TABLE"
        extended = {r["col_name"]: r["data_type"]
                    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
        for c in spark.catalog.listColumns(full):
            rows.append((kind, full, c.name, c.dataType, extended.get("Provider"),
                         extended.get("Location"), bool(t.isTemporary), t.description))
    for c in spark.catalog.listColumns(f"catalog_source_{suffix}"):
        rows.append(("TEMP VIEW", f"catalog_source_{suffix}", c.name, c.dataType, None, None,
                     True, None))
    spark.catalog.dropTempView(f"catalog_source_{suffix}")
    return spark.createDataFrame(rows, "object_kind string, object_name string, "
                                 "column_name string, data_type string, provider string, "
                                 "location string, is_temporary boolean, comment string")


def sql_function_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Describe each registered SQL function, count its non-NULL results over
    its table, then drop it and confirm it is gone."""
    uses = {"get_url": ("shop_customers", "email"), "site_type": ("shop_customers", "email"),
            "get_letter_grade": ("students", "gpa")}
    parts = []
    for name, (table, column) in uses.items():
        sql_functions.register(spark, name)
        info = [r[0] for r in sql_functions.describe(spark, name).collect()]
        usage = read_table(spark, root, table).select(
            F.count(F.expr(f"{name}({column})")).alias("non_null_results"),
            F.count(F.lit(1)).alias("rows_evaluated"))
        parts.append(usage.select(
            F.lit(name).alias("function_name"),
            F.lit(" | ".join(info)).alias("description"),
            "non_null_results", "rows_evaluated"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counted = out.collect()
    sql_functions.drop(spark, *uses)
    for name in uses:
        if spark.catalog.functionExists(name):
            raise AssertionError(f"function {name} still registered")
    return spark.createDataFrame(counted, out.schema)


def restricted_staff_view(spark: SparkSession, root: str) -> DataFrame:
    """Paris staff published as a view, with SELECT on it recorded as a grant."""
    from lakeshore.plans.governance import record_grants
    from lakeshore.tables.versioned import VersionedTable
    schema, location = create_schema(spark, "hr")
    read_table(spark, root, "staff").select(*STAFF_COLUMNS).write.saveAsTable(f"{schema}.staff")
    view = f"{schema}.paris_staff"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {schema}.staff WHERE city = 'Paris'")
    grants = VersionedTable(spark, f"{location}/_entitlements")
    record_grants(grants, spark.createDataFrame(
        [("hr_staff", ["SELECT"], "VIEW", view)],
        "principal string, privileges array<string>, object_kind string, object_name string"))
    return spark.table(view)
