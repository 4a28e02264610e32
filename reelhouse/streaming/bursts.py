"""Bursts of changes to a title, reported while they happen and corrected by late events.

A burst is a run of two or more changes of one title in which each follows
the one before it within ``GAP``.  Runs are found from one small row per
title and day, not from the events: changes of one day always belong
together, so a day is known by its number of changes, its first and last
change and its two earliest arrivals.  Counting combines map-side, and even a
title that receives a large share of all changes leaves one row per day.

Two arrivals are enough to tell when a burst could first be noticed.  Once two
changes of a day have arrived, the burst is known, and no later one can be
earlier.  Before that a day has one change only, its first arrival, which may
lie within ``GAP`` of the first arrival of a neighbouring day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators import changefeed
from reelhouse.streaming.jobs import _batch_path, _read_batches

# Longest time between neighbouring changes of a burst; the length of a day, on which the summaries rest.
GAP = datetime.timedelta(hours=24)

EVENT = "change_id long, show_id string, changed_at timestamp_ntz, received_at timestamp_ntz, delivery_id long"
ARRIVALS = "array<struct<received_at: timestamp_ntz, delivery_id: bigint, changed_at: timestamp_ntz>>"
DAY = f"show_id string, day date, changes long, first_at timestamp_ntz, last_at timestamp_ntz, arrivals {ARRIVALS}"
BURST = "show_id string, started_at timestamp_ntz, ended_at timestamp_ntz, changes long, noticed_at timestamp_ntz"


def _merge_days(parts: DataFrame) -> DataFrame:
    """One row per title and day from partial ones (a few per day, so their arrivals are few too)."""
    arrivals = F.array_sort(F.flatten(F.collect_list("arrivals")))
    return parts.groupBy("show_id", "day").agg(
        F.sum("changes").alias("changes"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.slice(arrivals, 1, 2).alias("arrivals"))


def _day_parts(events: DataFrame) -> DataFrame:
    """Partial day rows of ``events``: one with the counts, and one for each of the two earliest arrivals."""
    dated = events.withColumn("day", F.to_date("changed_at"))
    counts = dated.groupBy("show_id", "day").agg(
        F.count(F.lit(1)).alias("changes"), F.min("changed_at").alias("first_at"), F.max("changed_at").alias("last_at"))
    # Spark keeps two rows per day and task before it shuffles
    order = Window.partitionBy("show_id", "day").orderBy("received_at", "delivery_id")
    earliest = (dated.withColumn("place", F.row_number().over(order)).where(F.col("place") <= 2)
                .select("show_id", "day", F.lit(0).cast("long").alias("changes"),
                        F.array(F.struct("received_at", "delivery_id", "changed_at")).alias("arrivals")))
    return (counts.withColumn("arrivals", F.array().cast(ARRIVALS))
            .unionByName(earliest, allowMissingColumns=True))


def bursts_of(days: DataFrame) -> DataFrame:
    """The bursts that day rows add up to.  A title has one row per day, however many changes it gets."""
    order = Window.partitionBy("show_id").orderBy("day")
    first, before = F.col("arrivals")[0], F.lag(F.col("arrivals")[0]).over(order)
    joined = F.coalesce(F.col("first_at") <= F.lag("last_at").over(order) + F.lit(GAP), F.lit(False))
    across = F.when(first["changed_at"] <= before["changed_at"] + F.lit(GAP),
                    F.greatest(first["received_at"], before["received_at"]))
    marked = days.select("*", joined.alias("joined"), across.alias("across"),
                         F.get(F.col("arrivals"), F.lit(1))["received_at"].alias("within"))
    runs = marked.withColumn("run", F.count_if(~F.col("joined")).over(order))
    return (runs.groupBy("show_id", "run")
            .agg(F.min("first_at").alias("started_at"), F.max("last_at").alias("ended_at"),
                 F.sum("changes").alias("changes"), F.least(F.min("within"), F.min("across")).alias("noticed_at"))
            .where(F.col("changes") > 1).drop("run"))


def change_bursts(deliveries: DataFrame) -> DataFrame:
    """The bursts of a whole feed at once."""
    return bursts_of(_merge_days(_day_parts(_first_arrivals(deliveries))))


def _first_arrivals(deliveries: DataFrame) -> DataFrame:
    """The first delivered row of each change that names a title and a time; others belong to no burst."""
    dated = deliveries.where(F.col("show_id").isNotNull() & F.col("changed_at").isNotNull())
    return changefeed.first_arrivals(dated, ["show_id", "changed_at", "received_at", "delivery_id"])


def _days_before(spark: SparkSession, out_dir: str, batch_id: int, shows: DataFrame) -> DataFrame:
    """The day rows of ``shows`` as they stood before a batch."""
    state = F.struct("changes", "first_at", "last_at", "arrivals")
    return (_read_batches(spark, f"{out_dir}/days", f"{DAY}, batch int").where(F.col("batch") < batch_id)
            .join(shows, "show_id", "left_semi")
            .groupBy("show_id", "day").agg(F.max_by(state, "batch").alias("state")).select("show_id", "day", "state.*"))


def follow_bursts(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Report bursts from a feed that arrives as files, in order of arrival.

    Each batch writes what it changed: new, longer and joined bursts, and with
    ``withdrawn`` those that no longer begin where they were reported to.
    ``reported_bursts`` gives what stands.  Repeats of a change are ignored and
    late changes count, however late they come.  A batch recomputes only the
    titles it touches, from their day rows.  A batch replayed after a failure
    reads only what earlier ones wrote, and replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _read_batches(spark, f"{out_dir}/events", f"{EVENT}, batch int").where(F.col("batch") < batch_id)
        (_first_arrivals(batch).join(seen.select("change_id"), "change_id", "left_anti")
         .write.mode("overwrite").parquet(_batch_path(f"{out_dir}/events", batch_id)))
        fresh = spark.read.schema(EVENT).parquet(_batch_path(f"{out_dir}/events", batch_id))

        touched = fresh.select("show_id", F.to_date("changed_at").alias("day")).distinct()
        shows = touched.select("show_id").distinct()
        before = _days_before(spark, out_dir, batch_id, shows)
        (_merge_days(_day_parts(fresh).unionByName(before.join(touched, ["show_id", "day"], "left_semi")))
         .write.mode("overwrite").parquet(_batch_path(f"{out_dir}/days", batch_id)))

        old = bursts_of(before)
        new = bursts_of(_days_before(spark, out_dir, batch_id + 1, shows))
        gone = old.join(new, ["show_id", "started_at"], "left_anti").withColumn("withdrawn", F.lit(True))
        (new.exceptAll(old).withColumn("withdrawn", F.lit(False)).unionByName(gone)
         .write.mode("overwrite").parquet(_batch_path(f"{out_dir}/reports", batch_id)))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def burst_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every report written by ``follow_bursts``, with the batch that made it."""
    return _read_batches(spark, f"{out_dir}/reports", f"{BURST}, withdrawn boolean, batch int")


def reported_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bursts that stand after all reports so far."""
    last = F.max_by(F.struct("ended_at", "changes", "noticed_at", "withdrawn"), "batch").alias("last")
    return (burst_reports(spark, out_dir).groupBy("show_id", "started_at").agg(last)
            .select("show_id", "started_at", "last.*").where(~F.col("withdrawn")).drop("withdrawn"))
