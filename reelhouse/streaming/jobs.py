"""Streaming jobs: de-duplicated feed, hourly counts, live merged catalogue, file ingestion.

Every job reads a folder of Parquet files as a file stream, keeps its
progress in a checkpoint folder and writes idempotently: a micro-batch that
is replayed after a failure overwrites its own output folder
(``batch=<id>``) instead of appending twice.  Stopping and restarting with
the same checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.operators import changefeed
from reelhouse.operators.keys import running_max
from reelhouse.session import cut_lineage, new_work_dir, read_table
from reelhouse.sources import delivery

FEED_COLUMNS = ["change_id", "show_id", "op", "new_show_id", "changed_at", "received_at"]

# Windows that ended longer ago than this are taken as finished.
LATENESS = "61 days"

ARRIVAL_COUNTS = ["deliveries", "new_events", "late_events", "overtaken_events"]


def stream_table(spark: SparkSession, folder: str, pattern: str, schema) -> DataFrame:
    """Files under ``folder`` matching ``pattern`` as a stream (new files are picked up)."""
    return (spark.readStream.schema(schema).option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").parquet(folder))


def stream_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` as a stream, be it one file or a folder of part files."""
    schema = read_table(spark, data_dir, name).schema
    # a pattern, because a stream's plain path must be a folder
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .parquet(f"{data_dir.rstrip('/')}/{name}.[p]arquet"))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _read_batches(spark: SparkSession, root: str, empty_schema: str = "change_id long, batch int"):
    """All ``batch=<id>`` outputs under ``root`` (the id comes from the folder name)."""
    try:
        return spark.read.parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], empty_schema)
        raise


def _log_unseen(batch: DataFrame, batch_id: int, log_dir: str) -> DataFrame:
    """Append the batch's change ids that no earlier batch logged, and return them as stored."""
    spark = batch.sparkSession
    earlier = _read_batches(spark, log_dir).where(F.col("batch") < batch_id).select("change_id")
    fresh = changefeed.distinct_events(batch).join(earlier, "change_id", "left_anti")
    fresh.write.mode("overwrite").parquet(_batch_path(log_dir, batch_id))
    return spark.read.schema(batch.schema).parquet(_batch_path(log_dir, batch_id))


def dedupe_feed(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Write the feed without re-delivered copies of a change_id.

    The written events are themselves the record of what was seen, so a copy is
    recognised however late it comes, and no event is dropped for its age.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _log_unseen(batch, batch_id, out_dir)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hourly_counts(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Events per hour of event time and operation, however late or often they are delivered.

    Each batch logs its unseen events and writes how many of them fall into
    each window, with the newest event time it saw; the table is the sum over
    batches.  Windows that ended LATENESS or longer before the newest change
    are written to a table of their own, and again when a later event falls
    into one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = _log_unseen(batch, batch_id, f"{out_dir}/events")
        counts = (fresh.groupBy(F.date_trunc("hour", "changed_at").cast("timestamp_ntz").alias("window_start"), "op")
                  .agg(F.count(F.lit(1)).alias("events"), F.max("changed_at").alias("newest")))
        counts.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/counts", batch_id))
        so_far = _hourly_batches(batch.sparkSession, out_dir).where(F.col("batch") <= batch_id)
        newest, newest_before = so_far.agg(
            F.max("newest"), F.max(F.when(F.col("batch") < batch_id, F.col("newest")))).first()
        (so_far.groupBy("window_start", "op").agg(F.sum("events").alias("events"), F.max("batch").alias("changed_in"))
         .where(_finished_by(newest) & (~_finished_by(newest_before) | (F.col("changed_in") == batch_id)))
         .drop("changed_in").write.mode("overwrite").parquet(_batch_path(f"{out_dir}/finished", batch_id)))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _finished_by(newest) -> Column:
    """True for windows that ended LATENESS or longer before ``newest`` (a datetime or None)."""
    ended = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    return F.coalesce(ended <= F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {LATENESS}"), F.lit(False))


def _hourly_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_batches(spark, f"{out_dir}/counts",
                         "window_start timestamp_ntz, op string, events long, newest timestamp_ntz, batch int")


def current_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window's count so far (windows still open may grow)."""
    return _hourly_batches(spark, out_dir).groupBy("window_start", "op").agg(F.sum("events").alias("events"))


def finished_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written windows that ended LATENESS or longer before the newest change seen, as last corrected."""
    written = _read_batches(spark, f"{out_dir}/finished", "window_start timestamp_ntz, op string, events long, batch int")
    return written.groupBy("window_start", "op").agg(F.max_by("events", "batch").alias("events"))


def merge_feed(stream: DataFrame, snapshot: DataFrame, out_dir: str, checkpoint: str,
               available_now: bool = True):
    """Keep the merged catalogue under ``out_dir`` equal to the snapshot plus every event seen.

    Each batch appends its new change ids to the event log (copies logged by
    earlier batches are dropped) and writes catalogue version ``v=<batch>``:
    the previous version with only the affected ids recomputed from their
    full histories, so late, repeated and out-of-order events give the same
    result as a batch run.  A replayed batch rebuilds from the last version
    before it, so replays are harmless.
    """
    spark = snapshot.sparkSession
    log_dir, cat_dir = f"{out_dir}/event_log", f"{out_dir}/catalogue"

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = _log_unseen(batch, batch_id, log_dir)
        log = spark.read.parquet(log_dir).where(F.col("batch") <= batch_id).drop("batch")
        base = _latest_version(spark, cat_dir, before=batch_id)
        if base is None:
            previous = (snapshot.select(*RAW_COLUMNS).distinct()
                        .withColumn("last_changed_at", F.lit(None).cast("timestamp_ntz")))
        else:
            previous = spark.read.parquet(f"{cat_dir}/v={base}")
        merged = changefeed.merge_increment(previous, snapshot, fresh, log)
        merged.write.mode("overwrite").parquet(f"{cat_dir}/v={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _latest_version(spark: SparkSession, cat_dir: str, before: int | None = None) -> int | None:
    """Number of the newest complete catalogue version (below ``before`` if given)."""
    try:
        versions = spark.read.parquet(cat_dir).select("v").distinct()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if before is not None:
        versions = versions.where(F.col("v") < before)
    return versions.agg(F.max("v")).first()[0]


def current_catalogue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest merged catalogue written by ``merge_feed``."""
    v = _latest_version(spark, f"{out_dir}/catalogue")
    return spark.read.parquet(f"{out_dir}/catalogue/v={v}")


def ingest_files(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Parse each newly delivered file once; records and unreadable files go to their tables."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = delivery.parse_delivered_files(batch).persist()
        (delivery.records_of(parsed, with_member=False)
         .write.mode("overwrite").parquet(_batch_path(f"{out_dir}/staged_records", batch_id)))
        (delivery.unreadable_files(parsed)
         .write.mode("overwrite").parquet(_batch_path(f"{out_dir}/unreadable_files", batch_id)))
        parsed.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def account_arrivals(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Count per file of an arriving feed which events are new, late or overtaken.

    The first row to arrive with a ``change_id`` is the new event, and others
    repeat it.  It is late if it took more than a day, and overtaken if a
    newer change of its show had arrived before.  Rows are ordered by the time
    they were received, whatever the order of their files: every batch logs
    its rows, judges the shows they touch again and writes by how much the
    counts of each file change.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, log_dir = batch.sparkSession, f"{out_dir}/deliveries"
        (batch.select("delivery_id", "file_no", "received_at", "change_id", "show_id", "changed_at")
         .write.mode("overwrite").parquet(_batch_path(log_dir, batch_id)))
        log = spark.read.parquet(log_dir).where(F.col("batch") <= batch_id)
        own, earlier = F.col("batch") == batch_id, F.col("batch") < batch_id
        # shows that the batch touches, and every delivery of an event that any of their rows brought
        shows = cut_lineage(log.join(log.where(own).select("change_id").distinct(), "change_id", "left_semi")
                            .select("show_id").distinct())
        changes = log.join(shows, "show_id", "left_semi").select("change_id").distinct()
        known = cut_lineage(log.join(changes, "change_id", "left_semi"))
        parts = [log.where(own).groupBy("file_no").agg(F.count(F.lit(1)).alias("deliveries")),
                 _judged_arrivals(known, shows, 1), _judged_arrivals(known.where(earlier), shows, -1)]
        (parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
         .fillna(0).groupBy("file_no").agg(*[F.sum(c).alias(c) for c in ARRIVAL_COUNTS])
         .write.mode("overwrite").parquet(_batch_path(f"{out_dir}/counts", batch_id)))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _judged_arrivals(deliveries: DataFrame, shows: DataFrame, sign: int) -> DataFrame:
    """``sign`` times the new, late and overtaken events of ``shows``, per file."""
    events = (changefeed.first_arrivals(deliveries, ["delivery_id", "file_no", "received_at", "show_id", "changed_at"])
              .join(shows, "show_id", "left_semi").withColumn("version", F.struct("changed_at", "change_id")))
    judged = running_max(events, "show_id", ["received_at", "delivery_id"], "version", "newest_before")
    late = F.col("received_at") > F.col("changed_at") + F.expr("INTERVAL 24 HOURS")
    return judged.groupBy("file_no").agg(
        (F.count(F.lit(1)) * sign).alias("new_events"), (F.count_if(late) * sign).alias("late_events"),
        (F.count_if(F.col("newest_before") > F.col("version")) * sign).alias("overtaken_events"))


def arrival_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per file seen by ``account_arrivals``, with the counts of its rows."""
    changes = _read_batches(spark, f"{out_dir}/counts",
                            f"file_no long, {', '.join(f'{c} long' for c in ARRIVAL_COUNTS)}, batch int")
    return changes.groupBy("file_no").agg(*[F.sum(c).alias(c) for c in ARRIVAL_COUNTS])


def _run(query) -> None:
    query.awaitTermination()


def stream_dedupe_update_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed read as a stream, without re-delivered copies."""
    work = new_work_dir(spark, "dedupe-stream")
    _run(dedupe_feed(stream_stored(spark, data_dir, "title_updates"),
                     f"{work}/events", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/events").select(*FEED_COLUMNS)


def stream_hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event-time hour and operation, from the feed read as a stream."""
    work = new_work_dir(spark, "hourly-stream")
    _run(hourly_counts(stream_stored(spark, data_dir, "title_updates"),
                       f"{work}/hourly", f"{work}/checkpoint"))
    return current_hourly_counts(spark, f"{work}/hourly")


def stream_apply_title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged catalogue kept current from the change feed read as a stream."""
    work = new_work_dir(spark, "merge-stream")
    snapshot = read_table(spark, data_dir, "title_records").select(*RAW_COLUMNS)
    _run(merge_feed(stream_stored(spark, data_dir, "title_updates"), snapshot,
                    work, f"{work}/checkpoint"))
    return current_catalogue(spark, work)


def stream_ingest_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files ingested as a stream into the staging table."""
    work = new_work_dir(spark, "ingest-stream")
    _run(ingest_files(stream_stored(spark, data_dir, "delivery_files"),
                      work, f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/staged_records").drop("batch")
