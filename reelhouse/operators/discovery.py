"""Primary keys and references found from the values of tables alone.

References: every value is turned into the set of columns that hold it, in
one pass over all tables.  A column refers to another if each of its values
has that column in its set, which is a matter of counting pairs within the few
distinct sets.

Keys: column sets are tried from small to large.  A repeated combination
anywhere rules a set out for good, so sets are first tested on some rows, then
on all rows whose combination has a hash in one part of the range, and only the
few that are left on whole tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: rows that rule column sets out before the whole table is read
SAMPLE_ROWS = 20_000
#: the part of all combinations that is compared before the rest
PART = 64
#: column sets that one pass over a table tests
SETS_PER_PASS = 64

_BITS = 63  # columns that one number can mark

_KINDS = {"tinyint": "number", "smallint": "number", "int": "number", "bigint": "number", "string": "text", "date": "date",
          "timestamp": "time", "timestamp_ntz": "time", "boolean": "boolean", "binary": "bytes"}


def comparable_columns(table: DataFrame) -> dict[str, str]:
    """Columns that can be keys or references, with the kind of value they hold; floating-point ones cannot."""
    kinds = {f.name: "number" if f.dataType.typeName() == "decimal" else _KINDS.get(f.dataType.simpleString()) for f in table.schema}
    return {name: kind for name, kind in kinds.items() if kind}


def _digest(table: DataFrame, name: str) -> Column:
    """A value as a short string; equal values of one kind, and no others, have equal ones."""
    column = F.col(f"`{name}`")
    kind = table.schema[name].dataType.typeName()
    text = F.base64(column) if kind == "binary" else column.cast("string")
    if kind == "decimal":
        text = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(F.length(text) <= 32, F.concat(F.lit("="), text)).otherwise(F.concat(F.lit("#"), F.sha2(text, 256)))


def value_holders(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(places, n)``: how many values are held by exactly these columns, given by their places among all."""
    columns = [(table, name, kind) for table in tables.values() for name, kind in comparable_columns(table).items()]
    masks = [f"m{i}" for i in range(len(columns) // _BITS + 1)]
    parts = []
    for table in tables.values():
        cells = [F.struct(F.lit(kind).alias("kind"), _digest(table, name).alias("value"), *[
            F.lit(1 << place % _BITS if place // _BITS == i else 0).cast("long").alias(m) for i, m in enumerate(masks)])
            for place, (owner, name, kind) in enumerate(columns) if owner is table]
        if cells:
            parts.append(table.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where("value is not null"))
    held = F.array(*[F.when(F.getbit(masks[place // _BITS], F.lit(place % _BITS)) == 1, place) for place in range(len(columns))])
    return (reduce(DataFrame.unionByName, parts).groupBy("kind", "value").agg(*[F.bit_or(m).alias(m) for m in masks])
            .groupBy(*masks).agg(F.count(F.lit(1)).alias("n")).select(F.array_compact(held).alias("places"), "n"))


def discover_relations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Smallest keys of each table, and columns whose values all occur in one column of another table.

    Returns ``kind`` (key or reference), ``table_name``, ``column_names``
    (ascending, joined by commas), ``parent_table``, ``parent_column`` and
    ``parent_is_key``.  Keys hold no null.  Numbers are compared by value,
    text exactly, and values of different kinds are never equal.
    """
    spark = next(iter(tables.values())).sparkSession
    places = [(t, c) for t, table in tables.items() for c in comparable_columns(table)]
    # one row per pair of columns; a column shares all its values with itself
    shared = {(r.child, r.parent): r.n for r in value_holders(tables).select("n", F.explode("places").alias("child"), "places")
              .select("n", "child", F.explode("places").alias("parent")).groupBy("child", "parent").agg(F.sum("n").alias("n")).collect()}
    sizes = {t: table.agg(F.count(F.lit(1)), *[F.count(f"`{c}`") for c in comparable_columns(table)]).first() for t, table in tables.items()}
    rows_of = {t: size[0] for t, size in sizes.items()}
    full = {(t, c) for t, table in tables.items() for c, n in zip(comparable_columns(table), sizes[t][1:]) if n == rows_of[t]}

    found, single = [], set()
    for t, table in tables.items():
        filled = {c: shared[i, i] for i, (owner, c) in enumerate(places) if owner == t and (t, c) in full and (i, i) in shared}
        single |= {(t, c) for c, n in filled.items() if n == rows_of[t]}
        found += [("key", t, ",".join(sorted(key)), None, None, None) for key in smallest_keys(table, filled, rows_of[t])]

    for (i, j), n in shared.items():
        (t, c), (parent, p) = places[i], places[j]
        if t != parent and n == shared[i, i]:
            found.append(("reference", t, c, parent, p, (parent, p) in single))
    return spark.createDataFrame(found, "kind string, table_name string, column_names string, parent_table string, "
                                        "parent_column string, parent_is_key boolean")


def smallest_keys(table: DataFrame, filled: dict[str, int], rows: int) -> list[tuple[str, ...]]:
    """All smallest sets of columns without a repeated combination of values.

    ``filled`` has the columns without nulls and their numbers of distinct
    values.
    """
    if not rows or not filled:
        return []
    one = [(c,) for c, n in filled.items() if n == rows]
    if one or len(filled) == 1:
        return one
    digests = table.select(*[_digest(table, c).alias(f"c{i}") for i, c in enumerate(filled)])
    if not _unique(digests, [tuple(range(len(filled)))]):
        return []  # whole rows repeat, so every smaller set does
    names, counts = list(filled), list(filled.values())
    sample = digests.limit(SAMPLE_ROWS).toPandas()
    for size in range(2, len(names) + 1):
        # fewer combinations than rows cannot tell all rows apart
        left = [s for s in combinations(range(len(names)), size) if prod(counts[i] for i in s) >= rows
                and not sample.duplicated([f"c{i}" for i in s]).any()]
        keys = [s for at in range(0, len(left), SETS_PER_PASS) for s in _unique(digests, left[at: at + SETS_PER_PASS])]
        if keys:
            return [tuple(names[i] for i in s) for s in keys]
    return []


def _unique(digests: DataFrame, sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Those of the column sets that hold no combination twice."""
    for part in (PART, 1):
        if sets:
            repeated = _repeated(digests, sets, part)
            sets = [s for i, s in enumerate(sets) if i not in repeated]
    return sets


def _repeated(digests: DataFrame, sets: list[tuple[int, ...]], part: int) -> set[int]:
    """Places of the column sets with a repeated combination among one in ``part`` of all, in one pass over the table."""
    # 128 bits stand for a combination
    hashed = [F.struct(F.lit(i).alias("of"), F.xxhash64(*[f"c{c}" for c in s]).alias("a"),
                       F.xxhash64(F.lit("second"), *[f"c{c}" for c in s]).alias("b")) for i, s in enumerate(sets)]
    cells = digests.select(F.explode(F.array(*hashed)).alias("v")).select("v.*").where(F.pmod("a", F.lit(part)) == 0)
    return {r.of for r in cells.groupBy("of", "a", "b").count().where("count > 1").select("of").distinct().collect()}
