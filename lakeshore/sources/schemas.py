"""Schemas that grow: merging two schemas and reading rows of an older one under a newer one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def merge_types(old: T.DataType, new: T.DataType) -> T.DataType:
    """The type that holds the values of both, nested fields included.

    Whole numbers widen to LONG, and to DOUBLE where fractions arrive. Types
    without a common one become STRING.
    """
    if old == new or isinstance(new, T.NullType):
        return old
    if isinstance(old, T.NullType):
        return new
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        return merge_schemas(old, new)
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(merge_types(old.elementType, new.elementType))
    numbers = (*_WHOLE, T.FloatType, T.DoubleType)
    if isinstance(old, numbers) and isinstance(new, numbers):
        return T.LongType() if isinstance(old, _WHOLE) and isinstance(new, _WHOLE) else T.DoubleType()
    return T.StringType()


def merge_schemas(old: T.StructType, new: T.StructType) -> T.StructType:
    """The fields of ``old`` in their order, widened where needed, then those only ``new`` has."""
    later = {f.name: f.dataType for f in new.fields}
    fields = [T.StructField(f.name, merge_types(f.dataType, later.pop(f.name, f.dataType))) for f in old.fields]
    return T.StructType(fields + [T.StructField(n, t) for n, t in later.items()])


def added_fields(old: T.DataType, new: T.DataType, prefix: str = "") -> list[str]:
    """Dotted names of fields, nested ones too, that ``new`` has and ``old`` lacks."""
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return added_fields(old.elementType, new.elementType, prefix)
    if not (isinstance(old, T.StructType) and isinstance(new, T.StructType)):
        return []
    known = {f.name: f.dataType for f in old.fields}
    found = []
    for f in new.fields:
        found += (added_fields(known[f.name], f.dataType, f"{prefix}{f.name}.") if f.name in known
                  else [prefix + f.name])
    return found


def converted(value: Column, old: T.DataType, new: T.DataType) -> Column:
    """``value`` of type ``old`` as ``new``: fields matched by name, missing ones NULL."""
    if old == new:
        return value
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        known = {f.name: f.dataType for f in old.fields}
        parts = [(converted(value[f.name], known[f.name], f.dataType) if f.name in known
                  else F.lit(None).cast(f.dataType)).alias(f.name) for f in new.fields]
        return F.when(value.isNotNull(), F.struct(*parts))
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return F.transform(value, lambda x: converted(x, old.elementType, new.elementType))
    if isinstance(new, T.StringType) and isinstance(old, (T.StructType, T.ArrayType)):
        return F.to_json(value)
    return value.cast(new)


def under_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns and types of ``schema``; other columns of ``df`` are dropped."""
    known = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[(converted(F.col(f"`{f.name}`"), known[f.name], f.dataType) if f.name in known
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
