"""SQL scalar functions registered in the session catalog.

They are SQL bodies (``CREATE FUNCTION ... RETURN``), so Spark inlines them into
the calling plan and whole-stage code generation covers them; no Python runs
per row. ``get`` is used instead of ``[i]`` so a missing element gives NULL
rather than an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Web address of the domain after the first '@' of an email.
GET_URL = """
CREATE OR REPLACE TEMPORARY FUNCTION get_url(email STRING)
RETURNS STRING
RETURN concat('https://www.', get(split(email, '@'), 1))
"""

# Category of an email by its ending; the labels are fixed output values.
SITE_TYPE = """
CREATE OR REPLACE TEMPORARY FUNCTION site_type(email STRING)
RETURNS STRING
RETURN CASE
  WHEN email LIKE '%.com' THEN 'Commercial business'
  WHEN email LIKE '%.org' THEN 'Non-profits organization'
  WHEN email LIKE '%.edu' THEN 'Educational institution'
  ELSE concat('Unknow extenstion for domain: ', get(split(email, '@'), 1))
END
"""

# Letter grade of a grade point average: A from 3.5, B from 2.75, C from 2.
GET_LETTER_GRADE = """
CREATE OR REPLACE TEMPORARY FUNCTION get_letter_grade(gpa DOUBLE)
RETURNS STRING
RETURN CASE
  WHEN gpa >= 3.5 THEN 'A'
  WHEN gpa >= 2.75 THEN 'B'
  WHEN gpa >= 2 THEN 'C'
  ELSE 'F'
END
"""

FUNCTIONS = {"get_url": GET_URL, "site_type": SITE_TYPE, "get_letter_grade": GET_LETTER_GRADE}


def register(spark: SparkSession, *names: str) -> None:
    """Register the named functions (all when none are named) for this session."""
    for name in names or FUNCTIONS:
        spark.sql(FUNCTIONS[name])


def drop(spark: SparkSession, *names: str) -> None:
    """Drop the named session functions; missing ones are ignored."""
    for name in names or FUNCTIONS:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")


def describe(spark: SparkSession, name: str, extended: bool = True):
    """``DESCRIBE FUNCTION [EXTENDED]`` as a DataFrame of text lines."""
    return spark.sql(f"DESCRIBE FUNCTION {'EXTENDED ' if extended else ''}{name}")
