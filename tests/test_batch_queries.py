"""Batch queries agree with their reference SQL run by DuckDB over the same tables."""

import pytest

from lakeshore.plans import (bookstore, catalog, customers, hr, orders_tables, recommendations,
                             school)

BATCH = {
    "daily_customer_books": bookstore.daily_customer_books,
    "customer_order_sets": bookstore.customer_order_sets,
    "customer_distinct_books": bookstore.customer_distinct_books,
    "orders_enriched_books": bookstore.orders_enriched_books,
    "customer_book_pivot": bookstore.customer_book_pivot,
    "orders_union_distinct": bookstore.orders_union_distinct,
    "orders_intersect": bookstore.orders_intersect,
    "orders_minus": bookstore.orders_minus,
    "multiple_copy_orders": bookstore.multiple_copy_orders,
    "discounted_subtotals": bookstore.discounted_subtotals,
    "order_items_exploded": bookstore.order_items_exploded,
    "customer_email_url": bookstore.customer_email_url,
    "customer_site_type": bookstore.customer_site_type,
    "customer_profile_paths": bookstore.customer_profile_paths,
    "customer_profile_struct": bookstore.customer_profile_struct,
    "student_letter_grades": school.student_letter_grades,
    "student_profile_fields": school.student_profile_fields,
    "large_course_totals": school.large_course_totals,
    "daily_enrollment_sales": school.daily_enrollment_sales,
    "top_student_countries": school.top_student_countries,
    "staff_salary_update": hr.staff_salary_update,
    "staff_delete_where": hr.staff_delete_where,
    "customers_merge_upsert": customers.customers_merge_upsert,
    "customer_merge_rerun": customers.customer_merge_rerun,
    "orders_insert_append": orders_tables.orders_insert_append,
    "schema_enforced_overwrite": orders_tables.schema_enforced_overwrite,
    "replace_table_as_select": orders_tables.replace_table_as_select,
    "orders_drop_load": orders_tables.orders_drop_load,
    "books_bought_together": recommendations.books_bought_together,
    "author_sales_at_order_time": recommendations.author_sales_at_order_time,
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_clustered_files_cut_the_sorted_customers(spark, request, which):
    root = request.getfixturevalue(which)
    files = orders_tables.clustered_file_stats(spark, root).orderBy("file_no").collect()
    ids = sorted((r[0] for r in spark.read.parquet(f"{root}/book_orders.parquet")
                  .select("customer_id").collect()), key=lambda c: (c is not None, c or ""))
    assert len(files) == min(16, len(ids))
    at = 0
    for number, file in enumerate(files, 1):
        part = ids[at:at + file.num_rows]
        known = [c for c in part if c is not None]
        assert tuple(file) == (number, min(known, default=None), max(known, default=None),
                               len(part), len(part) - len(known))
        assert 0 < len(part) <= -(-2 * len(ids) // len(files))
        at += file.num_rows
    assert at == len(ids)


def test_metadata_report_asks_the_catalog(spark, sf001):
    before = spark.catalog.currentDatabase()
    rows = catalog.catalog_metadata_report(spark, sf001).collect()
    schema = next(r for r in rows if r.object_kind == "SCHEMA")
    assert schema.comment == "Bookstore datasets" and schema.object_name in schema.location
    books = {r.column_name: r.data_type for r in rows if r.object_name == f"{schema.object_name}.books"}
    assert books == {"book_id": "string", "title": "string", "author": "string",
                     "category": "string", "price": "double"}
    assert spark.catalog.currentDatabase() == before
