"""Physical plans: filters and column pruning reach the Parquet scan, and no
batch query runs Python per row."""

import contextlib
import io

import pytest

from lakeshore.plans import bookstore, school

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_daily_books_pushes_filter_and_prunes_columns(spark, sf001):
    text = plan_text(bookstore.daily_customer_books(spark, sf001))
    assert "GreaterThan(quantity,0)" in text
    assert "ReadSchema: struct<order_timestamp:bigint,customer_id:string,quantity:bigint>" in text
    assert "partial_sum" in text


@pytest.mark.parametrize("fn", [
    bookstore.daily_customer_books, bookstore.customer_order_sets,
    bookstore.customer_distinct_books, bookstore.orders_enriched_books,
    bookstore.customer_book_pivot, bookstore.orders_union_distinct, bookstore.orders_intersect,
    bookstore.orders_minus, bookstore.multiple_copy_orders, bookstore.discounted_subtotals,
    bookstore.customer_email_url, bookstore.customer_site_type, bookstore.customer_profile_struct,
    school.student_letter_grades, school.daily_enrollment_sales, school.top_student_countries,
])
def test_no_python_in_plan(spark, sf001, fn):
    text = plan_text(fn(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_k_is_not_a_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(school.top_student_countries(spark, sf001))
