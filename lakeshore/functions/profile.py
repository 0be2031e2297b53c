"""Fields of the JSON profile text held by customers and students.

Paths are read with ``get_json_object``: field names match case-sensitively and
a NULL, malformed or incomplete document gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The JSON layout of a profile, as one well-formed sample document.
PROFILE_SAMPLE = ('{"first_name":"Ines","last_name":"Duarte","gender":"Female",'
                  '"address":{"street":"14 Rua das Flores","city":"Porto",'
                  '"country":"Portugal"}}')

_CORRUPT = "_corrupt_record"


def json_path(text: Column | str, path: str) -> Column:
    """Value at ``$.a.b`` of a JSON string (``text:a.b`` in some SQL dialects)."""
    return F.get_json_object(F.col(text) if isinstance(text, str) else text, "$." + path)


def first_name(profile: str = "profile") -> Column:
    return json_path(profile, "first_name")


def last_name(profile: str = "profile") -> Column:
    return json_path(profile, "last_name")


def city(profile: str = "profile") -> Column:
    return json_path(profile, "address.city")


def country(profile: str = "profile") -> Column:
    return json_path(profile, "address.country")


def schema_from_sample(spark: SparkSession, sample: str = PROFILE_SAMPLE) -> T.StructType:
    """The schema ``schema_of_json`` derives from one sample document.

    Evaluated once on a one-row frame; only the schema reaches the driver.
    """
    found = spark.range(1).select(F.schema_of_json(F.lit(sample))).first()[0]
    return found if isinstance(found, T.StructType) else T.StructType.fromDDL(found)


def parse_json(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text into a struct; NULL for NULL or malformed text.

    Spark's parser keeps the fields it read before a syntax error (partial
    results). A corrupt-record field catches such documents so the whole
    struct becomes NULL instead, in the same single parse.
    """
    col = F.col(text) if isinstance(text, str) else text
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(col, with_corrupt, {"columnNameOfCorruptRecord": _CORRUPT})
    return F.when(parsed[_CORRUPT].isNull(), parsed.dropFields(_CORRUPT))


def parse_with_sample(spark: SparkSession, text: Column | str,
                      sample: str = PROFILE_SAMPLE) -> Column:
    """Parse JSON text with the schema taken from a sample document."""
    return parse_json(text, schema_from_sample(spark, sample))
