"""Operators against brute-force answers on small rows built here, odd rows included."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lakeshore.operators import sets
from lakeshore.operators.ordering import even_batches, with_row_index
from lakeshore.operators.quality import ExpectationFailed, check_or_fail, keep_valid, rule_counts

T0 = dt.datetime(2024, 1, 1)
CHANGE_DDL = ("book_id STRING, title STRING, author STRING, category STRING, price DOUBLE, "
              "row_status STRING, row_time TIMESTAMP")

# Made-up change feed: out-of-order rows, a tie broken by a delete, an older
# update after a delete, an insert after a delete, a delete of an unknown key,
# a lower-case 'delete', NULL keys and NULL sequence values, and a replay.
FEED = [
    ("A", "t1", "x", "c", 1.0, "INSERT", T0),
    ("A", "t2", "x", "c", 2.0, "UPDATE", T0 + dt.timedelta(hours=2)),
    ("A", None, None, None, None, "DELETE", T0 + dt.timedelta(hours=2)),
    ("B", "b1", "y", "c", 3.0, "INSERT", T0),
    ("B", None, None, None, None, "DELETE", T0 + dt.timedelta(hours=1)),
    ("B", "b0", "y", "c", 0.5, "UPDATE", T0 + dt.timedelta(minutes=30)),
    ("C", "c1", "z", None, 4.0, "INSERT", T0),
    ("C", None, None, None, None, "DELETE", T0 + dt.timedelta(hours=1)),
    ("C", "c2", "z", "d", 5.0, "INSERT", T0 + dt.timedelta(hours=3)),
    ("D", None, None, None, None, "DELETE", T0),
    ("E", "e1", None, None, None, "delete", T0),
    ("F", "f1", "w", "c", 1.0, "UPDATE", T0),
    ("F", "f2", "w", "c", 1.0, "UPDATE", T0),
    (None, "n", "n", "n", 9.0, "INSERT", T0),
    ("G", "g", "g", "g", 9.0, "INSERT", None),
    ("C", "c2", "z", "d", 5.0, "INSERT", T0 + dt.timedelta(hours=3)),
]


def brute_force(rows):
    best = {}
    for r in rows:
        if r[0] is None or r[6] is None:
            continue
        key = (r[6], r[5] == "DELETE", *[(v is not None, v) for v in r[1:5]])
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return {k: v[1][:5] for k, v in best.items() if v[1][5] != "DELETE"}


def test_set_operations_on_nested_rows_with_nulls(spark):
    ddl = "k STRING, items ARRAY<STRUCT<id: STRING, q: BIGINT>>"
    a_rows = [("x", [("b", 1)]), ("x", [("b", 1)]), (None, None), ("y", []), ("z", [("b", None)])]
    b_rows = [("x", [("b", 1)]), (None, None), ("y", [("b", 1)]), ("z", [("b", None)])]
    a, b = spark.createDataFrame(a_rows, ddl), spark.createDataFrame(b_rows, ddl)

    def keyset(df):
        return sorted(repr(tuple(r)) for r in df.collect())
    def norm(rows):
        return sorted({repr((k, None if v is None else [tuple(x) for x in v])) for k, v in rows})
    a_set = {repr((k, v)) for k, v in a_rows}
    b_set = {repr((k, v)) for k, v in b_rows}
    assert len(keyset(sets.set_union(a, b))) == len(a_set | b_set)
    assert len(keyset(sets.set_intersect(a, b))) == len(a_set & b_set) == 3
    assert len(keyset(sets.set_minus(a, b))) == len(a_set - b_set) == 1
    assert norm([(r[0], r[1]) for r in sets.set_minus(a, b).collect()]) == norm([("y", [])])


def test_row_index_is_consecutive_in_order(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("v")).repartition(5)
    got = with_row_index(df, ["v"]).collect()
    assert sorted((r["row_index"], r["v"]) for r in got) == [(i, i) for i in range(5000)]
    natural = with_row_index(spark.range(0, 1000, numPartitions=4)).collect()
    assert all(r["row_index"] == r["id"] for r in natural)


def test_even_batches_give_remainder_to_early_batches(spark):
    for total in (1, 4, 7, 10, 13):
        df = spark.range(total).withColumnRenamed("id", "i").withColumn(
            "b", even_batches("i", total, 4))
        sizes = [r["n"] for r in df.groupBy("b").agg(F.count("*").alias("n")).orderBy("b").collect()]
        q, r = divmod(total, 4)
        assert sizes == [s for s in [q + 1] * r + [q] * (4 - r) if s]
        order = [r["b"] for r in df.orderBy("i").collect()]
        assert order == sorted(order)


def test_rules_count_null_as_failure(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (None, None)], "id INT, s STRING")
    rules = {"has_s": F.col("s").isNotNull(), "id_pos": F.col("id") > 0}
    got = {r["rule"]: (r["passed_records"], r["failed_records"])
           for r in rule_counts(df, rules, "t").collect()}
    assert got == {"has_s": (1, 2), "id_pos": (2, 1)}
    assert keep_valid(df, rules).count() == 1
    try:
        check_or_fail(df, rules, "t")
        raised = False
    except ExpectationFailed:
        raised = True
    assert raised
