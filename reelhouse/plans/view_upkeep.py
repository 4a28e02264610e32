"""Keeping the stored denormalized view current as changes are delivered.

A full refresh joins every show again.  Here a delivery of changes joins only
the shows whose content it changes, and appends their new rows.  Three stored
tables make up the view:

* the view of the first snapshot, as a full refresh gives it,
* ``<view>_rows``: the rows of changed shows, each with the batch it is of,
* ``<view>_shows``: which show changed in which batch.

A show's current rows are those of its last change, or of the first view if it
never changed.  Nothing stored is rewritten, and the view of any earlier batch
can still be read.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import RAW_COLUMNS, trim_spaces
from reelhouse.operators import modeling
from reelhouse.operators.changefeed import (
    EVENT_COLUMNS, IMAGE_COLUMNS, effective_touches, first_arrivals, resolve_moves,
)
from reelhouse.operators.modeling import CATALOGUE_DIMENSIONS
from reelhouse.plans.business import DENORMALIZED_VIEW, denormalize, refresh_view
from reelhouse.plans.records import raw_records
from reelhouse.session import cut_lineage, new_work_dir, read_table
from reelhouse.sources.store import TableStore

ROWS, SHOWS = f"{DENORMALIZED_VIEW}_rows", f"{DENORMALIZED_VIEW}_shows"
#: stands for the time before the first batch
BEGINNING = datetime.date(1900, 1, 1)
#: stands for the next change of a show that has none
NEVER = datetime.date(9999, 12, 31)
_TAG = 11  # length of each date and the sign after it in a tagged show id


def _last_content(known: DataFrame, events: DataFrame, within: tuple[str, ...]) -> DataFrame:
    """``(<within>, key, s)``: what the last of ``events`` to have an effect on an id left there."""
    moves = resolve_moves(known, events, within)
    return effective_touches(events, moves, within).groupBy(*within, "key").agg(
        F.max_by(F.struct("alive", "ptype", "pref"), F.struct("changed_at", "change_id", "sub")).alias("s"))


def show_states(snapshot: DataFrame, events: DataFrame, batches: list[datetime.date]) -> DataFrame:
    """What each id of a changed show holds, from which batch on: ``(show, batch, key, ptype, pref)``.

    ``events`` have a ``batch`` date.  Every id has a row for the first of
    ``batches`` and one for each later batch that may have changed it.
    ``ptype`` and ``pref`` name the content as in ``resolve_moves``, NULL for
    an id that holds nothing.

    A late event can change how earlier ones applied.  For an id that no
    replacement names, the last event so far decides, so one pass over the
    batches finds all its states.  Only ids that replacements name are
    evaluated anew for every batch, over all events up to it.  Both work on
    ids and times only.
    """
    first = F.lit(batches[0])
    known = snapshot.select("show_id").distinct()
    narrow = cut_lineage(events.where("batch is not null").select(
        "change_id", "show_id", "op", "new_show_id", "changed_at", F.greatest("batch", first).alias("batch")))
    named = narrow.select(F.explode(F.array("show_id", "new_show_id")).alias("key"), (F.col("op") == "rekey").alias("moved"))
    names = named.where("key is not null").groupBy("key").agg(F.max("moved").alias("moved"))
    # ids that differ only in outer spaces are one show of the view
    touched = names.select(trim_spaces("key").alias("show")).distinct()
    keys = cut_lineage(known.select(F.col("show_id").alias("key"), F.lit(True).alias("known"))
                       .join(names, "key", "full").withColumn("show", trim_spaces("key"))
                       .join(touched, "show", "left_semi"))
    moved = keys.where("moved")
    in_snapshot = F.when(F.col("known"), F.lit("snapshot")), F.when(F.col("known"), F.col("key"))

    # ids with replacements: all events so far, once per batch
    theirs = (narrow.join(moved.select(F.col("key").alias("show_id")), "show_id", "left_semi")
              .unionByName(narrow.where("show_id is null")))
    after = F.explode(F.filter(F.array(*[F.lit(b) for b in batches]), lambda b: b >= F.col("batch")))
    last = _last_content(known, cut_lineage(theirs.withColumn("batch", after)), ("batch",))
    grid = moved.withColumn("batch", F.explode(F.array(*[F.lit(b) for b in batches])))
    by_move = grid.join(last, ["batch", "key"], "left").select(
        "show", "batch", "key", *[F.when(F.col("s").isNull(), start).when(F.col("s.alive"), F.col(f"s.{c}")).alias(c)
                                  for c, start in zip(("ptype", "pref"), in_snapshot)])

    # the others: the latest of the events so far, all of which come after the snapshot
    own = keys.where(~F.coalesce("moved", F.lit(False)))
    position = ["changed_at", "change_id"]
    start = own.select("show", "key", first.alias("batch"), F.struct(
        F.lit(0).alias("event"), *[F.lit(None).cast(narrow.schema[c].dataType).alias(c) for c in position],
        *[c.alias(n) for n, c in zip(("ptype", "pref"), in_snapshot)]).alias("s"))
    upsert = F.col("op") == "upsert"
    changes = (narrow.where(F.col("op").isin("upsert", "delete")).withColumnRenamed("show_id", "key")
               .join(own.select("key", "show"), "key").select("show", "key", "batch", F.struct(
                   F.lit(1).alias("event"), *position, F.when(upsert, F.lit("image")).alias("ptype"),
                   F.when(upsert, F.col("change_id").cast("string")).alias("pref")).alias("s")))
    latest = start.unionByName(changes).groupBy("show", "key", "batch").agg(F.max("s").alias("s"))
    so_far = Window.partitionBy("key").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    by_event = latest.withColumn("s", F.max("s").over(so_far)).select("show", "batch", "key", "s.ptype", "s.pref")
    return by_move.unionByName(by_event)


def content_periods(states: DataFrame) -> DataFrame:
    """``states`` without those that repeat the one before, each with the batch that ends it as ``until``.

    An id has at most one row per batch, so the windows stay as short as the
    list of batches.
    """
    by_key = Window.partitionBy("key").orderBy("batch")
    content = F.struct("ptype", "pref")
    before = F.lag(content).over(by_key)
    fresh = states.withColumn("_new", before.isNull() | ~content.eqNullSafe(before)).where("_new").drop("_new")
    return fresh.withColumn("until", F.lead("batch").over(by_key))


def changed_versions(periods: DataFrame) -> DataFrame:
    """``(show, batch, next_batch)`` of each show that changes: the first batch and each one that changed it.

    ``next_batch`` is that of the show's next change.
    """
    by_show = Window.partitionBy("show")
    return (periods.select("show", "batch").distinct()
            .withColumns({"next_batch": F.lead("batch").over(by_show.orderBy("batch")),
                          "_versions": F.count(F.lit(1)).over(by_show)})
            .where("_versions > 1").drop("_versions"))


def _records(snapshot: DataFrame, events: DataFrame, periods: DataFrame, versions: DataFrame) -> DataFrame:
    """Raw records of every version, the show id tagged with the version's batch and the next one."""
    holding = periods.where(F.col("ptype").isNotNull()).withColumnRenamed("batch", "since")
    wanted = holding.join(versions, "show").where(
        (F.col("since") <= F.col("batch")) & (F.col("until").isNull() | (F.col("batch") < F.col("until"))))
    tag = F.concat_ws("/", "batch", F.coalesce("next_batch", F.lit(NEVER)), "show")
    tagged = wanted.select("ptype", "pref", tag.alias("_id"))
    images = events.where(F.col("op") == "upsert").select(F.col("change_id").cast("string").alias("pref"), *IMAGE_COLUMNS)
    stored = snapshot.select(F.col("show_id").alias("pref"), *IMAGE_COLUMNS)
    parts = [tagged.where(F.col("ptype") == kind).join(source, "pref").select(F.col("_id").alias("show_id"), *IMAGE_COLUMNS)
             for kind, source in (("image", images), ("snapshot", stored))]
    return parts[0].unionByName(parts[1])


def _untagged(df: DataFrame) -> DataFrame:
    tag = F.col("show_id")
    return df.withColumns({"batch": F.substring(tag, 1, _TAG - 1).cast("date"),
                           "next_batch": F.substring(tag, _TAG + 1, _TAG - 1).cast("date"),
                           "show_id": F.substring(tag, 2 * _TAG + 1, 1 << 30)})


def _row_changes(model: modeling.CatalogueModel) -> DataFrame:
    """Per batch the view rows added and removed, from what each show's versions have in common.

    A show's view rows are all combinations of its fact rows, directors,
    actors, genres and countries.  Two versions therefore share as many rows
    as the product of what they share of each of the five.
    """
    facts = model["shows"]
    columns = [c for c in facts.columns if c != "show_id"]
    parts = facts.select("show_id", F.lit("shows").alias("part"), F.sha2(F.to_json(F.struct(*columns)), 256).alias("item"))
    for d in CATALOGUE_DIMENSIONS:
        parts = parts.unionByName(model.members(d.table).select("show_id", F.lit(d.table).alias("part"), F.col(d.value).alias("item")))
    own = _untagged(parts).withColumnRenamed("show_id", "show")
    sides = F.explode(F.array(F.struct(F.col("batch").alias("at"), F.lit(1).alias("new"), F.lit(0).alias("old")),
                              F.struct(F.col("next_batch").alias("at"), F.lit(0).alias("new"), F.lit(1).alias("old"))))
    items = (own.select("show", "part", "item", sides.alias("s")).select("show", "part", "item", "s.*")
             .where(F.col("at") < F.lit(NEVER))
             .groupBy("show", "at", "part", "item").agg(F.max("new").alias("new"), F.max("old").alias("old")))
    sizes = items.groupBy("show", "at").pivot("part", ["shows", *[d.table for d in CATALOGUE_DIMENSIONS]]).agg(
        F.sum("new").alias("new"), F.sum("old").alias("old"), F.sum(F.col("new") * F.col("old")).alias("both"))

    def rows(side: str):
        product = F.lit(1).cast("long")
        for part in ("shows", *[d.table for d in CATALOGUE_DIMENSIONS]):
            product = product * F.coalesce(f"{part}_{side}", F.lit(0))
        return product

    return sizes.groupBy(F.col("at").alias("batch")).agg(
        F.sum(rows("new") - rows("both")).alias("rows_added"), F.sum(rows("old") - rows("both")).alias("rows_removed"))


def read_view(store: TableStore, batch: datetime.date | None = None) -> DataFrame:
    """The view's rows as they stand, or as they stood after ``batch``."""
    first = store.read(DENORMALIZED_VIEW)
    if not store.exists(SHOWS):
        return first
    upto = F.col("batch") <= F.lit(batch) if batch else F.lit(True)
    latest = store.read_all(SHOWS).where(upto).groupBy("show_id").agg(F.max("batch").alias("batch"))
    changed = store.read_all(ROWS).join(latest, ["show_id", "batch"], "left_semi").select(*first.columns)
    return first.join(latest, "show_id", "left_anti").select(*first.columns).unionByName(changed)


def cleaned_once(records: DataFrame) -> modeling.CatalogueModel:
    """The model of ``records``, whose cleaned rows are stored, as each of its tables starts from them."""
    return modeling.CatalogueModel(cut_lineage(modeling.clean_records(records)))


def update_view(store: TableStore, snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Bring the stored view up to date with the batches it does not have yet.

    ``events`` are all events so far, each once, with the ``batch`` that
    brought them.  Batches already in the view are not applied again.  Returns
    per new batch ``(batch, rows_added, rows_removed, view_rows)``.
    """
    done = store.read_all(SHOWS).agg(F.max("batch")).first()[0] if store.exists(SHOWS) else None
    done = done or BEGINNING
    # one date per delivery, not per event
    pending = sorted(r.batch for r in events.where(F.col("batch") > F.lit(done)).select("batch").distinct().collect())
    report = store.spark.createDataFrame([(b,) for b in pending], "batch date")
    before = read_view(store).count()
    if pending:
        periods = cut_lineage(content_periods(show_states(snapshot, events, [done, *pending])))
        versions = cut_lineage(changed_versions(periods))
        records = _records(snapshot.select(*RAW_COLUMNS).distinct(), events, periods, versions)
        model = cleaned_once(records)
        is_new = F.col("batch") > F.lit(done)
        changes = cut_lineage(_row_changes(model))
        store.append(ROWS, _untagged(denormalize(model)).where(is_new).drop("next_batch"))
        # the rows count only once their shows are listed
        store.append(SHOWS, versions.where(is_new).select(F.col("show").alias("show_id"), "batch"))
        report = report.join(changes, "batch", "left")
    else:
        report = report.withColumns({c: F.lit(0).cast("long") for c in ("rows_added", "rows_removed")})
    added, removed = (F.coalesce(c, F.lit(0)) for c in ("rows_added", "rows_removed"))
    # one row per batch
    total = F.lit(before) + F.sum(added - removed).over(Window.orderBy("batch"))
    return report.select("batch", added.alias("rows_added"), removed.alias("rows_removed"), total.alias("view_rows"))


def quarterly_events(deliveries: DataFrame) -> DataFrame:
    """Each delivered event once, as it first arrived; its batch is the quarter in which it did."""
    columns = [c for c in (*EVENT_COLUMNS, *IMAGE_COLUMNS) if c != "change_id"]
    return first_arrivals(deliveries, columns).withColumn("batch", F.trunc("received_at", "quarter"))


def maintain_denormalized_view(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the denormalized view and bring it up to date with each quarter's delivery of changes."""
    store = store or TableStore(spark, new_work_dir(spark, "views"))
    raw = raw_records(spark, data_dir)
    refresh_view(store, cleaned_once(raw))
    events = cut_lineage(quarterly_events(read_table(spark, data_dir, "feed_deliveries")))
    return update_view(store, raw, events).withColumnRenamed("batch", "quarter")
