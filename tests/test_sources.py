"""File sources on small files written here: CSV values keep their spaces,
an external CSV table sees appended files after a refresh, JSON ingestion
without type inference keeps text, and inventories list every file."""

import uuid

from pyspark.sql import functions as F

from lakeshore.sources import files
from lakeshore.sources.ingest import stored_schema

BOOK_DDL = "book_id STRING, title STRING, author STRING, category STRING, price DOUBLE"
# Made-up books: a trailing space, a NULL category, a NULL price.
BOOKS = [("B01", "Title ", "Ann", "Computer Science", 10.5),
         ("B02", "Other", "Bo", None, None)]


def test_csv_round_trip_keeps_spaces_and_nulls(spark, tmp_path):
    path = str(tmp_path / "books")
    files.write_csv(spark.createDataFrame(BOOKS, BOOK_DDL), path)
    got = sorted(tuple(r) for r in files.read_csv(spark, path, BOOK_DDL).collect())
    assert got == sorted(BOOKS)
    raw = files.read_csv_raw(spark, path).collect()
    lines = {r["_c0"] for r in raw}
    assert {"book_id;title;author;category;price", "B01;Title ;Ann;Computer Science;10.5"} <= lines


def test_external_csv_table_needs_refresh(spark, tmp_path):
    path = str(tmp_path / "books_csv")
    files.write_csv(spark.createDataFrame(BOOKS[:1], BOOK_DDL), path)
    schema = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path / 'db'}'")
    table = f"{schema}.books"
    assert files.register_csv_table(spark, table, BOOK_DDL, path).count() == 1
    files.write_csv(spark.createDataFrame(BOOKS[1:], BOOK_DDL), path)
    files.refresh_table(spark, table)
    assert spark.table(table).count() == 2
    spark.sql(f"DROP SCHEMA {schema} CASCADE")
    assert files.read_csv(spark, path, BOOK_DDL).count() == 2


def test_json_without_inference_and_inventory(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([("B01", 10.5, 3)], "book_id STRING, price DOUBLE, n BIGINT").write.json(
        landing)
    schema = stored_schema(spark, landing, "json", str(tmp_path / "schema"), infer_types=False)
    assert {f.dataType.simpleString() for f in schema.fields} == {"string"}
    again = stored_schema(spark, landing, "json", str(tmp_path / "schema"))
    assert again == schema
    inventory = files.file_inventory(spark, landing, with_content=True).collect()
    assert inventory and all(r["length"] == len(r["content"]) for r in inventory)
    assert files.read_text(spark, landing).count() == 1
    tagged = files.with_source_file(files.read_json(spark, landing)).collect()
    assert tagged[0]["source_file"].endswith(".json")
    typed = files.read_json(spark, landing).select(F.col("price")).first()[0]
    assert typed == 10.5


def test_json_parsing_needs_a_schema(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from lakeshore.functions.profile import PROFILE_SAMPLE, parse_with_sample
    with pytest.raises(AnalysisException):
        spark.sql("SELECT from_json('{\"a\": 1}') AS p").collect()
    row = spark.createDataFrame([(PROFILE_SAMPLE,), ('{"first_name": "x", "address": {"c',)],
                                "profile STRING").select(
        parse_with_sample(spark, "profile").alias("p")).collect()
    assert row[0]["p"]["address"]["city"] == "Porto" and row[1]["p"] is None


def test_values_that_do_not_fit_the_schema_are_rescued(spark):
    from pyspark.sql.types import StructType

    from lakeshore.sources.ingest import parse_with_rescue
    lines = [  # made-up records, some of them damaged on purpose
        ('{"id":"a","n":1,"items":[{"q":2}]}', ("a", 1, [(2,)], [])),
        ('{"id":"b","n":2.5}', ("b", None, None, [("n", "2.5")])),
        ('{"id":"c","n":"3 pcs","z":{"x":1},"extra":true,"gone":null}',
         ("c", None, None, [("extra", "true"), ("n", "3 pcs"), ("z", '{"x":1}')])),
        ('{"id":"d","n":4,"items":"none"}', ("d", 4, None, [("items", "none")])),
        ("{}", (None, None, None, [])),
        ("not json", (None, None, None, [("_corrupt_record", "not json")])),
    ]
    schema = StructType.fromDDL("id string, n bigint, items array<struct<q: bigint>>")
    got = parse_with_rescue(spark.createDataFrame([(x,) for x, _ in lines] + [(" ",)], "value string")
                            .coalesce(1), schema).collect()
    assert [tuple(r) for r in got] == [x for _, x in lines]


def test_records_are_not_parsed_again_for_each_of_their_fields(spark):
    from lakeshore.sources.datasets import ORDER_SCHEMA
    from lakeshore.sources.ingest import parse_with_rescue
    rows = parse_with_rescue(spark.range(1).selectExpr("cast(id as string) AS value"), ORDER_SCHEMA)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    inside = plan.split("lambdafunction(")[1:]
    assert inside
    for text in inside:
        depth = 1
        for end, c in enumerate(text):
            depth += (c == "(") - (c == ")")
            if not depth:
                break
        assert "from_json" not in text[:end]


def test_every_value_of_a_repeated_field_is_rescued(spark):
    from pyspark.sql import types as T

    from lakeshore.sources.ingest import parse_with_rescue
    schema = T.StructType([T.StructField("n", T.LongType())])
    lines = spark.createDataFrame([('{"n": "x", "n": 3}',)], "value string")  # made up for the test
    got = parse_with_rescue(lines, schema).first()
    assert got.n == 3 and [tuple(x) for x in got.rescued] == [("n", "3"), ("n", "x")]
