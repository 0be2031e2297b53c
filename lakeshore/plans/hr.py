"""HR staff table: in-place updates and deletes on a versioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import new_run_dir
from lakeshore.sources.datasets import STAFF_COLUMNS, read_table
from lakeshore.tables.versioned import VersionedTable


def staff_table(spark: SparkSession, root: str, name: str) -> VersionedTable:
    table = VersionedTable(spark, f"{new_run_dir(spark, name)}/staff")
    table.create_as(read_table(spark, root, "staff").select(*STAFF_COLUMNS))
    return table


def raise_a_names(table: VersionedTable, amount: float = 100) -> int:
    """``UPDATE staff SET salary = salary + amount WHERE name LIKE 'A%'``."""
    return table.update(F.col("name").startswith("A"),
                        {"salary": F.col("salary") + F.lit(amount)})


def staff_salary_update(spark: SparkSession, root: str) -> DataFrame:
    """Staff after raising the salary of names starting with 'A' by 100."""
    table = staff_table(spark, root, "staff_salary_update")
    raise_a_names(table)
    return table.read()


def staff_delete_where(spark: SparkSession, root: str) -> DataFrame:
    """Staff after ``DELETE FROM staff WHERE salary < 3000``; NULL salaries stay."""
    table = staff_table(spark, root, "staff_delete_where")
    table.delete(F.col("salary") < 3000)
    return table.read()
