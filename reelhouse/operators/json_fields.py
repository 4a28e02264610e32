"""The fields of a collection of JSON documents and the types of their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage


def one_object(text: Column) -> Column:
    """The text's JSON object as a variant; NULL if it is anything else or has more after it.

    The parser stops after the first value.  Text that still parses inside an
    array and inside an object has nothing else behind that value.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    single = F.try_variant_get(in_array, "$[1]", "variant").isNull() & in_object.isNotNull()
    value = F.try_variant_get(in_array, "$[0]", "variant")
    return F.when(single & F.schema_of_variant(value).startswith("OBJECT<"), value)


def json_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    named = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    return F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in named.items()], F.lit("number"))


def field_profile(docs: DataFrame, body_col: str) -> DataFrame:
    """``(path, json_type, documents, share)`` for every field of the documents, nested ones included.

    A path joins the field names with dots and adds ``[]`` for the elements of
    an array.  A body that is not one JSON object, or that gives a name twice
    in one object and so has no single value for it, counts under the empty
    path as ``invalid``.  Each level of nesting is one step over the values
    that go deeper.
    """
    rows = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), one_object(F.col(body_col)).alias("value")))
    broken = rows.where(F.col("value").isNull()).select("row", F.lit("").alias("path"), F.lit("invalid").alias("json_type"))
    found, level = [broken], rows.where(F.col("value").isNotNull()).withColumn("path", F.lit(""))
    while not level.isEmpty():
        inner = level.sparkSession.sql(
            "select l.row, l.path as above, f.key, f.value from {level} l, lateral variant_explode(l.value) f", level=level)
        dot = F.when(F.col("above") == "", F.lit("")).otherwise(F.lit("."))
        path = F.when(F.col("key").isNull(), F.concat("above", F.lit("[]"))).otherwise(F.concat("above", dot, "key"))
        inner = cut_lineage(inner.select("row", path.alias("path"), json_type(F.col("value")).alias("json_type"), "value"))
        found.append(inner.select("row", "path", "json_type"))
        level = inner.where(F.col("json_type").isin("object", "array")).select("row", "value", "path")
    counts = reduce(DataFrame.unionByName, found).distinct().groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("documents"))
    return counts.withColumn("share", F.col("documents") / F.lit(rows.count()))
