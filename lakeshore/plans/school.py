"""Batch queries over the school datasets: students, courses and enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import profile, sql_functions
from lakeshore.functions.arrays import items_where
from lakeshore.functions.dates import epoch_to_date
from lakeshore.functions.measures import exact_sum
from lakeshore.sources.datasets import read_table


def _students(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "students")


def _enrollments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "enrollments")


def student_letter_grades(spark: SparkSession, root: str) -> DataFrame:
    """Letter grade of every student through the SQL function get_letter_grade."""
    sql_functions.register(spark, "get_letter_grade")
    return _students(spark, root).selectExpr(
        "student_id", "gpa", "get_letter_grade(gpa) AS letter_grade")


def student_profile_fields(spark: SparkSession, root: str) -> DataFrame:
    """Surname and city of every student from the profile JSON."""
    return _students(spark, root).select(
        "student_id", "email", profile.last_name().alias("student_surname"),
        profile.city().alias("student_city"))


def large_course_totals(spark: SparkSession, root: str) -> DataFrame:
    """Course items of each enrollment whose subtotal exceeds 40."""
    return _enrollments(spark, root).select(
        "enroll_id", "courses",
        items_where("courses", "subtotal", lambda s: s > 40).alias("large_totals"))


def enrollment_amount_per_day(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Amount per UTC calendar day over enrollments of known students.

    Student ids are unique, so the inner join is a semi join: only the key of
    the student table is read and no student column is carried.
    """
    known = enrollments.join(students.select("student_id"), "student_id", "left_semi")
    return (known.groupBy(epoch_to_date("enroll_timestamp").alias("enroll_timestamp"))
            .agg(exact_sum("total").alias("enrollments_amount")))


def daily_enrollment_sales(spark: SparkSession, root: str) -> DataFrame:
    return enrollment_amount_per_day(_enrollments(spark, root), _students(spark, root))


def top_student_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with most students; ties by country, NULL first.

    Sort plus limit plans as a top-k (each task keeps ``k`` rows), not a full sort.
    """
    counts = (_students(spark, root).groupBy(profile.country().alias("country"))
              .agg(F.count(F.lit(1)).alias("students_count")))
    return counts.orderBy(F.desc("students_count"), F.asc_nulls_first("country")).limit(k)
