"""Change feeds kept by key: the history of all states, buckets, counts that take
back old values, and feeds whose first files lack fields. All rows are made up."""

import datetime as dt
import json
import random
from lakeshore.streaming.pipelines import (BookstorePipeline, apply_book_changes, apply_to_book_versions,
                                           )
from lakeshore.tables.versioned import VersionedTable
from tests.test_operators import CHANGE_DDL, T0


def feed(n, books, seed):
    """Random changes with ties, replays, deletes and NULLs; one book holds half of them."""
    r = random.Random(seed)
    rows = []
    for _ in range(n):
        book = "hot" if r.random() < .5 else f"B{r.randrange(books)}"
        status = r.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "delete"])
        payload = [None] * 4 if status == "DELETE" else [r.choice(["t", "u", None]), r.choice(["x", "y", None]), "c", 1.0]
        rows.append((book, *payload, status, T0 + dt.timedelta(days=r.randrange(0, 400, 7))))
    return rows + r.sample(rows, n // 10)


def all_states(rows):
    """(id, payload, from, to) of every state by sorting each key's changes."""
    best = {}
    for row in rows:
        if row[0] is None or row[6] is None:
            continue
        rank = (row[5] == "DELETE", *[(v is not None, v) for v in row[1:5]])
        if (row[0], row[6]) not in best or rank > best[row[0], row[6]][0]:
            best[row[0], row[6]] = (rank, row)
    points = sorted(best)
    after = {a: b[1] for a, b in zip(points, points[1:]) if a[0] == b[0]}
    return {(*best[p][1][:5], p[1], after.get(p)) for p in points if best[p][1][5] != "DELETE"}


def test_a_change_to_one_book_rewrites_one_bucket(spark, tmp_path):
    for apply in (apply_book_changes, apply_to_book_versions):
        table = VersionedTable(spark, str(tmp_path / apply.__name__))
        apply(table, spark.createDataFrame(feed(200, 60, 3), CHANGE_DDL), 0)
        late = spark.createDataFrame([("B7", "late", "x", "c", 2.0, "UPDATE", T0 + dt.timedelta(days=999))], CHANGE_DDL)
        apply(table, late, 1)
        assert len(table.changed_parts(table.version - 1)) == 1 < len(table.parts())
        version = table.version
        apply(table, late, 1)
        assert table.refresh().version == version


def test_a_feed_that_starts_with_deletes(spark, tmp_path):
    """The first file holds keys alone, the second all fields and a quantity that is no number."""
    def land(folder, name, rows):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_text("\n".join(map(json.dumps, rows)))

    land("customers", "1.json", [{"customer_id": "c", "email": "a@b.c", "profile": "{}", "updated": "u"}])
    pipeline = BookstorePipeline(spark, str(tmp_path / "work"), str(tmp_path / "orders"), str(tmp_path / "customers"),
                                 str(tmp_path / "changes"))
    land("changes", "1.json", [{"book_id": "A", "row_status": "DELETE", "row_time": "2024-01-02T00:00:00.000000Z"}])
    land("orders", "1.json", [{"order_id": "1"}])
    pipeline.refresh()
    land("changes", "2.json", [
        {"book_id": b, "title": "t", "author": "x", "category": "c", "price": 1.5, "row_status": "INSERT",
         "row_time": "2024-01-01T00:00:00.000000Z"} for b in ("A", "B")])
    land("orders", "2.json", [{"order_id": "2", "quantity": "many", "total": 3.5, "books": [{"book_id": "B"}]}])
    pipeline.refresh()
    pipeline.refresh_book_versions()
    assert [tuple(r) for r in pipeline.books_silver().collect()] == [("B", "t", "x", "c", 1.5)]
    assert {(r.book_id, r.valid_to) for r in pipeline.book_versions().collect()} == {
        ("A", dt.datetime(2024, 1, 2)), ("B", None)}
    orders = {r.order_id: r for r in pipeline.orders_raw.read().collect()}
    assert orders["1"].total is None and orders["2"].total == 3.5 and orders["2"].quantity is None
    assert [tuple(x) for x in orders["2"].rescued] == [("quantity", "many")]
