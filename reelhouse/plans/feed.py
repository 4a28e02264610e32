"""Jobs over the catalogue change feed (``title_updates``)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.operators import changefeed, modeling
from reelhouse.operators.asof import asof_lookup
from reelhouse.operators.selection import nearest_rank_values
from reelhouse.operators.analytics import top_k
from reelhouse.plans.model import rebuild_and_compare, validate_and_publish, write_model
from reelhouse.plans.records import raw_records
from reelhouse.session import new_work_dir, read_table
from reelhouse.sources.store import TableStore

# Moment of the catalogue_snapshot_as_of report.
SNAPSHOT_MOMENT = datetime.datetime(2023, 1, 1, 0, 0, 0)

MERGED_TABLE = "merged_catalogue"


def title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_updates")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change_id."""
    return changefeed.distinct_events(title_updates(spark, data_dir))


def apply_title_updates(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Merge the change feed into the snapshot and store it as the merged catalogue.

    Rerunning with the same feed gives the same table; re-delivered events
    apply once.
    """
    store = store or TableStore(spark, new_work_dir(spark, "merged"))
    merged = changefeed.apply_updates(raw_records(spark, data_dir), title_updates(spark, data_dir))
    return store.overwrite(MERGED_TABLE, merged)


def catalogue_snapshot_as_of(spark: SparkSession, data_dir: str,
                             moment: datetime.datetime = SNAPSHOT_MOMENT) -> DataFrame:
    """The catalogue as it stood at ``moment``: only events that happened before it."""
    return changefeed.apply_updates(raw_records(spark, data_dir), title_updates(spark, data_dir),
                                    before=moment)


def daily_live_catalogue_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live shows at each day's end with the day's upserts and deletes."""
    return changefeed.daily_live_counts(raw_records(spark, data_dir), title_updates(spark, data_dir))


def show_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval of every upserted version (a type-2 history)."""
    ev = events(spark, data_dir)
    ups = ev.where(F.col("op") == "upsert")
    nxt = asof_lookup(ups.withColumn("probe_id", F.col("change_id")), ev, "show_id", "changed_at",
                      ["changed_at", "change_id"], ["changed_at"], direction="after")
    return (ups.join(nxt.withColumnRenamed("changed_at", "valid_to")
                     .withColumnRenamed("probe_id", "change_id"), "change_id")
            .select("show_id", "change_id", "title", F.col("changed_at").alias("valid_from"),
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


def _seconds_between(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1_000_000.0)


def update_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of changed_at: events, and the nearest-rank median and 99th percentile delay.

    Delays are whole microseconds, so the percentiles are found exactly by
    distributed selection; no day's delays are gathered in one place.
    """
    ev = events(spark, data_dir).select(
        F.to_date("changed_at").alias("day"),
        F.timestamp_diff("MICROSECOND", F.col("changed_at"), F.col("received_at")).alias("delay_us"))
    picked = nearest_rank_values(ev, "day", "delay_us", {"p50": 0.5, "p99": 0.99})
    return picked.select("day", F.col("n").alias("events"),
                         (F.col("p50") / F.lit(1_000_000.0)).alias("p50_seconds"),
                         (F.col("p99") / F.lit(1_000_000.0)).alias("p99_seconds"))


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events received more than 24 hours after they happened."""
    ev = events(spark, data_dir).withColumn(
        "delay_hours", _seconds_between("changed_at", "received_at") / F.lit(3600.0))
    return (ev.where(F.col("delay_hours") > 24)
            .select("change_id", "show_id", "op", "changed_at", "received_at", "delay_hours"))


def duplicate_update_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change ids delivered more than once, with their number of copies."""
    return (title_updates(spark, data_dir).groupBy("change_id")
            .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))


def most_changed_shows(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` show ids with the most distinct change events."""
    counts = events(spark, data_dir).groupBy("show_id").agg(
        F.count(F.lit(1)).alias("changes"), F.max("changed_at").alias("last_changed_at"))
    return top_k(counts, "changes", k, ["show_id"])


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each image field differs between consecutive upserts of a show."""
    ups = events(spark, data_dir).where(F.col("op") == "upsert")
    prev = asof_lookup(ups.withColumn("probe_id", F.col("change_id")), ups, "show_id",
                       "changed_at", ["changed_at", "change_id"], ["change_id"])
    prev = prev.where(F.col("change_id").isNotNull())
    old = ups.select(F.col("change_id").alias("prev_id"),
                     *[F.col(c).alias("o_" + c) for c in RAW_COLUMNS[1:]])
    pairs = (prev.withColumnRenamed("change_id", "prev_id")
             .join(old, "prev_id")
             .join(ups.select(F.col("change_id").alias("probe_id"), *RAW_COLUMNS[1:]), "probe_id"))
    counts = pairs.agg(*[F.count_if(~F.col(c).eqNullSafe(F.col("o_" + c))).alias(c)
                         for c in RAW_COLUMNS[1:]])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("changes"))
                                  for c in RAW_COLUMNS[1:]]))
    return counts.select(stacked.alias("s")).select("s.field", "s.changes")


def orphan_title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed show ids with no record in the snapshot, with their event counts."""
    known = raw_records(spark, data_dir).select("show_id").distinct()
    orphans = events(spark, data_dir).join(known, "show_id", "left_anti")
    return orphans.groupBy("show_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
        F.min("changed_at").alias("first_changed_at"))


def incremental_normalize_after_updates(spark: SparkSession, data_dir: str,
                                        store: TableStore | None = None) -> DataFrame:
    """Rebuild, validate and publish the nine tables from the merged catalogue."""
    store = store or TableStore(spark, new_work_dir(spark, "rebuilt"))
    merged = changefeed.apply_updates(raw_records(spark, data_dir), title_updates(spark, data_dir))
    staged = TableStore(spark, f"{store.root}/_staging")
    merged = staged.overwrite(MERGED_TABLE, merged.select(*RAW_COLUMNS))
    tables = modeling.normalize(merged)
    validate_and_publish(tables, store)
    return modeling.long_form(tables)


def catalogue_rebuild_diff(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """What changes in the nine stored tables when the change feed is merged into the snapshot.

    The tables of the snapshot are stored first; those of the merged
    catalogue are compared with them before they take their place.
    """
    store = store or TableStore(spark, new_work_dir(spark, "republished"))
    write_model(store, modeling.normalize(raw_records(spark, data_dir), cache=True))
    merged = apply_title_updates(spark, data_dir).select(*RAW_COLUMNS)
    return rebuild_and_compare(store, modeling.normalize(merged, cache=True))


def resolve_replaced_show_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every id replacement in the delivered feed, the id that stands for the show today."""
    deliveries = read_table(spark, data_dir, "feed_deliveries")
    events = changefeed.first_arrivals(deliveries, ["show_id", "op", "new_show_id", "changed_at"])
    return changefeed.follow_replacements(events)
