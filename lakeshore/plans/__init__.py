"""Query plans of the bookstore, school and HR datasets, each callable as
``fn(spark, root)`` where ``root`` is the folder holding the tables."""

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what query ``name`` returns, read from
    ``<name>.sql`` beside the query code. The tests run it over the same tables
    (registered as views under their table names) and compare results."""
    return (_HERE / f"{name}.sql").read_text()
