"""Member ids that stay when the catalogue is rebuilt.

A dimension built on its own numbers its members from the beginning, so one
new name shifts all later ids.  Here a stored registry keeps every number ever
given.  A rebuild looks its members up and numbers only the new ones, after
the greatest number of their dimension.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import NULL_MARKER, RAW_COLUMNS, split_tokens
from reelhouse.operators import modeling
from reelhouse.operators.changefeed import apply_updates
from reelhouse.operators.keys import format_key, ordered_positions
from reelhouse.operators.modeling import CATALOGUE_DIMENSIONS, Dimension
from reelhouse.plans.model import write_model
from reelhouse.plans.records import raw_records
from reelhouse.session import cut_lineage, new_work_dir, read_table
from reelhouse.sources.store import TableStore

REGISTRY = "member_registry"
#: the catalogue is rebuilt as it stood at the beginning of these years
REBUILDS = tuple(datetime.datetime(year, 1, 1) for year in (2022, 2023, 2024, 2025))


def members_of(raw: DataFrame, dimensions=CATALOGUE_DIMENSIONS) -> DataFrame:
    """Distinct ``(dimension, name)`` of the raw records that the model keeps, in one pass."""
    def named(d: Dimension) -> Column:
        return F.transform(split_tokens(d.source), lambda t: F.struct(F.lit(d.table).alias("dimension"), t.alias("name")))

    lists = F.concat(*[named(d) for d in dimensions])
    return modeling.clean_records(raw).select(F.explode(lists).alias("m")).select("m.*").distinct()


def without_texts(records: DataFrame) -> DataFrame:
    """``records`` with titles and descriptions emptied; missing ones stay missing, so they have the same members."""
    return records.withColumns({c: F.when(F.col(c) != F.lit(NULL_MARKER), F.lit("")).otherwise(F.col(c))
                                for c in ("title", "description")})


def extend_registry(registry: DataFrame | None, members: DataFrame, build: int) -> DataFrame:
    """The registry ``(dimension, name, number, builds)`` after one more build.

    Known names keep their number, whether or not the last build had them.
    New names take the next ones of their dimension in code-point order.
    """
    if registry is None:
        registry = members.sparkSession.createDataFrame([], "dimension string, name string, number bigint, builds array<int>")
    key = ["dimension", "name"]
    present = members.withColumn("_present", F.lit(True))
    known = registry.join(present, key, "left").select(*key, "number", F.when(
        F.col("_present"), F.array_append("builds", F.lit(build))).otherwise(F.col("builds")).alias("builds"))
    placed = ordered_positions(members.join(registry.select(*key), key, "left_anti"), key)
    # one row per dimension
    first = placed.groupBy("dimension").agg(F.min("position").alias("_first"))
    given = registry.groupBy("dimension").agg((F.max("number") + 1).alias("_next"))
    new = (placed.join(first, "dimension").join(given, "dimension", "left")
           .select(*key, (F.col("position") - F.col("_first") + F.coalesce("_next", F.lit(0))).alias("number"),
                   F.array(F.lit(build)).alias("builds")))
    return known.unionByName(new)


def with_ids(registry: DataFrame, dimensions=CATALOGUE_DIMENSIONS) -> DataFrame:
    """The registry with each number written as the id of its dimension."""
    named = F.lit(None).cast("string")
    for d in dimensions:
        named = F.when(F.col("dimension") == d.table, format_key(F.col("number"), d.prefix, d.pad)).otherwise(named)
    return registry.withColumn("id", named)


def rebuild_with_registry(store: TableStore, raw: DataFrame, build: int, publish: bool = True) -> DataFrame:
    """Extend the stored registry by the members of ``raw``; with ``publish`` write the nine tables with its ids."""
    known = store.read(REGISTRY) if store.exists(REGISTRY) else None
    registry = with_ids(store.overwrite(REGISTRY, extend_registry(known, cut_lineage(members_of(raw)), build)))
    if publish:
        tables = modeling.normalize(raw, cache=True)
        current = registry.where(F.array_contains("builds", build))
        for d in CATALOGUE_DIMENSIONS:
            tables.use(d.table, current.where(F.col("dimension") == d.table).select(F.col("name").alias(d.value), F.col("id").alias(d.id)))
        write_model(store, tables)
    return registry


def keep_member_ids(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                    rebuilds: tuple[datetime.datetime, ...] = REBUILDS) -> DataFrame:
    """Rebuild the catalogue after each year's changes; every member keeps the id it was first given.

    Returns all members of any build with their id and the builds that have
    them.  The nine tables of the last build are written with these ids.
    """
    store = store or TableStore(spark, new_work_dir(spark, "members"))
    raw, updates = raw_records(spark, data_dir), read_table(spark, data_dir, "title_updates")
    registry = rebuild_with_registry(store, raw, 0, publish=not rebuilds)
    for build, moment in enumerate(rebuilds, 1):
        if build < len(rebuilds):  # only the members are needed
            state = apply_updates(without_texts(raw), without_texts(updates), before=moment)
            registry = rebuild_with_registry(store, state, build, publish=False)
        else:
            state = store.overwrite("rebuilt_records", apply_updates(raw, updates, before=moment).select(*RAW_COLUMNS))
            registry = rebuild_with_registry(store, state, build)
    return registry.select("dimension", "name", "id", "builds")
