"""The school's schema, set up from the files in which its tables land.

Students come as JSON lines, enrollments as Parquet, and courses as CSV, whose
text is inserted into a table of declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans import reference_sql
from lakeshore.plans.catalog import create_schema
from lakeshore.sources.datasets import STUDENT_SCHEMA

COURSE_COLUMNS = "course_id STRING, title STRING, instructor STRING, category STRING, price DOUBLE"


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon CSV with a header as text: quoted values may hold semicolons,
    doubled quotes, line breaks and outer spaces."""
    return spark.read.csv(path, sep=";", header=True, multiLine=True, escape='"',
                          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def insert_text(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Insert text by position, cast to the types that the catalog has for ``table``.

    Empty text becomes NULL. A value that cannot be cast fails the insert, which
    then adds nothing.
    """
    columns = spark.catalog.listColumns(table)
    if len(columns) != len(rows.columns):
        raise ValueError(f"{len(rows.columns)} values for the {len(columns)} columns of {table}")
    named = rows.toDF(*(c.name for c in columns))
    named.select(*(F.nullif(F.col(c.name), F.lit("")).cast(c.dataType).alias(c.name) for c in columns)
                 ).write.insertInto(table)


def set_up_school(spark: SparkSession, students_dir: str, enrollments_dir: str, courses_dir: str) -> SparkSession:
    """Create the schema and its tables; returns a session in which it is current."""
    schema, _ = create_schema(spark, "school", "Students, courses and enrollments")
    school = spark.newSession()
    school.conf.set("spark.sql.ansi.enabled", "true")
    school.sql(f"USE {schema}")
    school.read.schema(STUDENT_SCHEMA).json(students_dir).write.saveAsTable("students")
    school.sql(f"CREATE TABLE enrollments USING parquet AS SELECT * FROM parquet.`{enrollments_dir}`")
    school.sql(f"CREATE TABLE courses ({COURSE_COLUMNS}) USING parquet")
    insert_text(school, "courses", read_quoted_csv(school, courses_dir))
    return school


def course_sales(school: SparkSession) -> DataFrame:
    """Enrollments and sales per course, counting enrollments of known students only.

    Items are summed per course before the join, so a popular course is one row in it.
    """
    return school.sql("""
        SELECT c.course_id, c.title, c.category, c.price,
               coalesce(s.enrollments_count, 0) AS enrollments_count, s.sales_amount
        FROM courses c LEFT JOIN (
            SELECT item.course_id, count(*) AS enrollments_count,
                   CAST(sum(CAST(item.subtotal AS DECIMAL(28, 8))) AS DOUBLE) AS sales_amount
            FROM (SELECT explode(e.courses) AS item
                  FROM enrollments e LEFT SEMI JOIN students s ON e.student_id = s.student_id)
            GROUP BY item.course_id) s
        ON c.course_id = s.course_id""")


# The same figures over the tables themselves, for DuckDB.
COURSE_SALES_REFERENCE = reference_sql("school_course_sales")
