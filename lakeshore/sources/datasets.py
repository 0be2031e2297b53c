"""Named datasets: one Parquet file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_ITEM = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("subtotal", T.DoubleType()),
])

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_timestamp", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("books", T.ArrayType(BOOK_ITEM)),
])

ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]

BOOK_SCHEMA = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

BOOK_COLUMNS = [f.name for f in BOOK_SCHEMA.fields]

# The book change feed as it lands: text, whatever a field means.
BOOK_CHANGE_SCHEMA = T.StructType([T.StructField(n, T.StringType())
                                   for n in (*BOOK_COLUMNS, "row_status", "row_time")])

CUSTOMER_COLUMNS = ["customer_id", "email", "profile", "updated"]

STAFF_COLUMNS = ["id", "name", "salary", "city"]

STUDENT_SCHEMA = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gpa", T.DoubleType()),
    T.StructField("profile", T.StringType()),
    T.StructField("updated", T.StringType()),
])

ENROLLMENT_SCHEMA = T.StructType([
    T.StructField("enroll_id", T.StringType()),
    T.StructField("enroll_timestamp", T.LongType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("courses", T.ArrayType(T.StructType([
        T.StructField("course_id", T.StringType()),
        T.StructField("discount_percent", T.LongType()),
        T.StructField("subtotal", T.DoubleType()),
    ]))),
])

ENROLLMENT_COLUMNS = [f.name for f in ENROLLMENT_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read dataset ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
