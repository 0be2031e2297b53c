"""Data-quality reports: rule pass and fail counts without dropping rows, and
an update that fails as a whole when a fail-on-violation rule is broken."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.quality import ExpectationFailed, check_or_fail, rule_counts
from lakeshore.session import new_run_dir
from lakeshore.sources.datasets import ORDER_COLUMNS, ORDER_SCHEMA, read_table
from lakeshore.streaming.pipelines import VALID_EMAIL, VALID_ORDER_NUMBER, EventLog, utc_now
from lakeshore.tables.versioned import VersionedTable


def expectation_report(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed records per rule; every row is kept downstream. The
    counts are also appended to an event log."""
    orders = read_table(spark, root, "book_orders")
    enrollments = read_table(spark, root, "enrollments").join(
        read_table(spark, root, "students").select("student_id", "email"), "student_id", "left")
    report = rule_counts(orders, {VALID_ORDER_NUMBER: F.col("order_id").isNotNull()},
                         "book_orders").unionByName(
        rule_counts(enrollments, {VALID_EMAIL: F.col("email").isNotNull()}, "enrollments"))
    rows = report.collect()
    log = EventLog(spark, f"{new_run_dir(spark, 'expectation_report')}/system/events")
    run_id, now = uuid.uuid4().hex, utc_now()
    log.append([(run_id, now, r["dataset"], r["rule"], None, r["failed_records"]) for r in rows])
    return spark.createDataFrame(rows, report.schema)


def expectation_fail_run(spark: SparkSession, root: str) -> DataFrame:
    """An update of the cleaned orders table under a fail-on-violation rule.

    book_orders holds orders without an id, so the update fails before
    writing and the target keeps its version and rows. Returns one row saying
    what happened.
    """
    target = VersionedTable(spark, f"{new_run_dir(spark, 'expectation_fail_run')}/orders")
    target.create(ORDER_SCHEMA)
    orders = read_table(spark, root, "book_orders").select(*ORDER_COLUMNS)
    rules = {VALID_ORDER_NUMBER: F.col("order_id").isNotNull()}
    failed, message = False, None
    try:
        check_or_fail(orders, rules, "book_orders")
        target.append(orders)
    except ExpectationFailed as exc:
        failed, message = True, str(exc)
    violations = rule_counts(orders, rules, "book_orders").first()["failed_records"]
    return spark.createDataFrame(
        [(VALID_ORDER_NUMBER, failed, message, violations, target.refresh().version,
          target.read().count())],
        "rule string, update_failed boolean, message string, failed_records bigint, "
        "target_version bigint, target_rows bigint")
