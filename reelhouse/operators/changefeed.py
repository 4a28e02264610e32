"""Applying the catalogue change feed: upserts, deletes and id replacements.

Events apply per show id in order of (changed_at, change_id), whatever their
arrival order.  ``upsert`` makes the id's rows the event's image, ``delete``
removes them, and ``rekey`` moves them to ``new_show_id``, replacing what
was there; a delete or rekey of an absent id does nothing.

Only rekeys couple two ids: what a rekey moves is the state of its source
id just before it.  Those contents are resolved first: one as-of lookup finds
what each rekey depends on, and rounds of joins, whose number grows with the
logarithm of the longest chain, follow these links.  After that every
event's effect is known and an id's final state is simply its last
effective event -- a map-side-combined ``max_by`` per id, with no window
over a hot id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.operators.asof import asof_lookup
from reelhouse.session import cut_lineage

IMAGE_COLUMNS = RAW_COLUMNS[1:]
EVENT_COLUMNS = ["change_id", "show_id", "op", "new_show_id", "changed_at", "received_at"]


def distinct_events(updates: DataFrame) -> DataFrame:
    """One row per change_id (re-delivered copies are identical)."""
    return updates.dropDuplicates(["change_id"])


def _touches(events: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Each event's effect on each id it touches.

    Columns: those of ``within``, key, changed_at, change_id, sub (0 for the
    event's own id, 1 for a rekey's target, so a rekey onto itself applies
    out, then in), kind (upsert, delete, out, in) and src (a rekey's source
    id).  A rekey without a new id is ignored.
    """
    own = events.select(
        *within, F.col("show_id").alias("key"), "changed_at", "change_id", F.lit(0).alias("sub"),
        F.when(F.col("op") == "rekey", F.lit("out")).otherwise(F.col("op")).alias("kind"),
        F.lit(None).cast("string").alias("src"), F.col("new_show_id").alias("_new"))
    target = (events.where((F.col("op") == "rekey") & F.col("new_show_id").isNotNull())
              .select(*within, F.col("new_show_id").alias("key"), "changed_at", "change_id",
                      F.lit(1).alias("sub"), F.lit("in").alias("kind"),
                      F.col("show_id").alias("src")))
    # a rekey without a new id names no destination and is not applied
    usable = F.col("kind").isin("upsert", "delete") | (
        (F.col("kind") == "out") & F.col("_new").isNotNull())
    return own.where(usable).drop("_new").unionByName(target)


def _rekey_inputs(snapshot_keys: DataFrame, events: DataFrame, within: tuple[str, ...]) -> DataFrame:
    """What each rekey finds at its source and at its target just before it.

    One row per rekey: for ``source`` and ``target`` either the content
    itself (``<side>_content``, NULL if the id held nothing) or the rekey that
    left it there (``<side>_rekey``).
    """
    touches = _touches(events, within)
    arrivals = touches.where(F.col("kind") == "in")

    def probes(side: str, key: str, sub: int) -> DataFrame:
        return arrivals.select(
            F.struct(*within, "change_id", F.col(key).alias("key"), F.lit(side).alias("side")).alias("probe_id"),
            F.struct(*within, F.col(key).alias("key")).alias("place"), "changed_at", "change_id",
            F.lit(sub).alias("sub"))

    asked = probes("source", "src", 0).unionByName(probes("target", "key", 1))
    # only the histories of ids that a rekey moves from or to are looked at
    history = (touches.withColumn("place", F.struct(*within, "key"))
               .join(asked.select("place").distinct(), "place", "left_semi"))
    found = asof_lookup(asked, history, "place", "changed_at", ["changed_at", "change_id", "sub"],
                        ["kind", "change_id", "changed_at"]).select(
        "probe_id.*", "kind", F.col("change_id").alias("by"), "changed_at")
    known = snapshot_keys.select(F.col("show_id").alias("key"), F.lit(True).alias("_known")).distinct()
    content = F.when(F.col("kind") == "upsert", _content("image", F.col("by").cast("string"), F.col("changed_at"))).when(
        F.col("kind").isNull() & F.col("_known"), _content("snapshot", F.col("key"), F.lit(None)))
    sides = found.join(known, "key", "left").select(
        *within, "change_id", "side", content.alias("content"), F.when(F.col("kind") == "in", F.col("by")).alias("rekey"))
    return sides.groupBy(*within, "change_id").agg(*[
        F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{side}_{c}")
        for side in ("source", "target") for c in ("content", "rekey")])


def _content(ptype: str, pref: Column, last_changed_at: Column) -> Column:
    return F.struct(F.lit(ptype).alias("ptype"), pref.alias("pref"),
                    last_changed_at.cast("timestamp_ntz").alias("last_changed_at"))


def resolve_moves(snapshot_keys: DataFrame, events: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """What each rekey moved: ``(<within>, change_id, ptype, pref, last_changed_at)``.

    ptype is ``image`` (pref = the upsert's change_id as text), ``snapshot``
    (pref = the snapshot id whose rows moved) or NULL when the source was
    empty and the rekey had no effect.  Events apply separately for each
    value of the ``within`` columns.

    After a rekey its target holds what the source held or, if that was
    nothing, what the target held before.  Either may be the work of an
    earlier rekey.  What a rekey leaves is read by at most one other, so the
    open ones form trees.  Each round fills in the known ends and joins
    stretches in which only one input is open, so that a chain of n rekeys
    takes about log2(n) rounds.
    """
    ids = [*within, "change_id"]
    inputs = cut_lineage(_rekey_inputs(snapshot_keys, events, within))
    # what a target holds: the content left by ``first``, else that left by ``second``, else ``rest``
    first, second, rest = F.col("source_rekey"), F.col("target_rekey"), F.col("target_content")
    moved = F.col("source_content").isNotNull()
    held = inputs.select(
        *ids, F.when(~moved, F.coalesce(first, second)).alias("first"),
        F.when(~moved & first.isNotNull(), second).alias("second"),
        F.coalesce("source_content", rest).alias("rest"))
    settled = held.where(F.col("first").isNull()).select(*ids, "rest")
    open_ = held.where(F.col("first").isNotNull())
    while not open_.isEmpty():
        state = open_.unionByName(settled, allowMissingColumns=True)

        def left_by(name: str) -> DataFrame:
            return state.select(*within, F.col("change_id").alias(name), F.lit(True).alias(f"{name}_seen"), *[
                F.col(c).alias(f"{name}_{c}") for c in ("first", "second", "rest")])

        joined = (open_.join(left_by("first"), [*within, "first"], "left")
                  .join(left_by("second"), [*within, "second"], "left"))
        first_done, second_done = F.col("first_first").isNull(), F.col("second_first").isNull()
        has_second, single = F.col("second").isNotNull(), F.col("first_second").isNull()
        after_second = F.when(has_second & second_done, F.col("second_rest")).otherwise(F.col("rest"))
        step = joined.select(
            *ids,
            F.when(first_done, F.when(F.col("first_rest").isNull() & has_second & ~second_done, F.col("second")))
            .when(~has_second & single, F.col("first_first")).otherwise(F.col("first")).alias("first"),
            F.when(~first_done & has_second & ~second_done, F.col("second")).alias("second"),
            F.when(first_done, F.coalesce("first_rest", after_second))
            .when(~has_second & single, F.coalesce("first_rest", "rest"))
            .otherwise(after_second).alias("rest"))
        step = cut_lineage(step)
        settled = settled.unionByName(step.where(F.col("first").isNull()).select(*ids, "rest"))
        open_ = step.where(F.col("first").isNotNull())
    left = settled.select(*within, F.col("change_id").alias("source_rekey"), "rest")
    return inputs.join(left, [*within, "source_rekey"], "left").select(
        *ids, F.coalesce("source_content", "rest").alias("_c")).select(*ids, "_c.*")


def effective_touches(events: DataFrame, moves: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Touches that change an id's state, with the content they leave behind.

    Columns: those of ``within``, key, changed_at, change_id, sub, kind,
    alive, ptype, pref, last_changed_at.  Rekeys that moved nothing are
    dropped.
    """
    t = _touches(events, within).join(moves, [*within, "change_id"], "left")
    # a rekey of an absent id neither brings nor removes anything
    t = t.where((F.col("kind") != "in") | F.col("ptype").isNotNull())
    return t.select(
        *within, "key", "changed_at", "change_id", "sub", "kind",
        F.col("kind").isin("upsert", "in").alias("alive"),
        F.when(F.col("kind") == "upsert", F.lit("image"))
        .when(F.col("kind") == "in", F.col("ptype")).alias("ptype"),
        F.when(F.col("kind") == "upsert", F.col("change_id").cast("string"))
        .when(F.col("kind") == "in", F.col("pref")).alias("pref"),
        F.when(F.col("kind") == "upsert", F.col("changed_at"))
        .when(F.col("kind") == "in", F.col("last_changed_at")).alias("last_changed_at"))


def apply_updates(snapshot: DataFrame, updates: DataFrame, before=None) -> DataFrame:
    """The catalogue after applying the change feed to the snapshot.

    ``snapshot`` has the raw record columns (its distinct rows are the
    start); ``updates`` the change-feed columns.  With ``before`` only events
    whose changed_at is earlier count.  Returns the raw columns plus
    ``last_changed_at`` (the last event that set the row's content; NULL for
    untouched snapshot rows).
    """
    if before is not None:
        updates = updates.where(F.col("changed_at") < F.lit(before).cast("timestamp_ntz"))
    # which content an id holds is found from ids and times; the contents themselves are fetched once
    events = cut_lineage(distinct_events(updates.select("change_id", "show_id", "op", "new_show_id", "changed_at")))
    moves = resolve_moves(snapshot.select("show_id"), events)
    eff = effective_touches(events, moves)
    pos = F.struct("changed_at", "change_id", "sub")
    final = cut_lineage(eff.groupBy("key").agg(F.max_by(F.struct("alive", "ptype", "pref", "last_changed_at"),
                                                        pos).alias("s")).select("key", "s.*"))
    live = final.where("alive").select("ptype", "pref", "key", "last_changed_at")
    columns = [F.coalesce("key", "pref").alias("show_id"), *IMAGE_COLUMNS, "last_changed_at"]
    contents = distinct_events(updates.where(F.col("op") == "upsert").select("change_id", *IMAGE_COLUMNS))
    of_image = F.col("pref").cast(updates.schema["change_id"].dataType)
    images = (live.where(F.col("ptype") == "image").withColumn("change_id", of_image)
              .join(contents, "change_id").select(*columns))
    # rows of an id that events touched stay only where a replacement took them
    homes = live.where(F.col("ptype") == "snapshot").drop("ptype").unionByName(
        final.select(F.col("key").alias("pref")), allowMissingColumns=True).withColumn("_touched", F.lit(True))
    stored = (snapshot.select(*RAW_COLUMNS).distinct().withColumnRenamed("show_id", "pref").join(homes, "pref", "left")
              .where(F.col("_touched").isNull() | F.col("key").isNotNull()).select(*columns))
    return images.unionByName(stored)


def first_arrivals(deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """``change_id`` and ``columns`` of each event's first delivered row (ties to the smaller delivery_id)."""
    first = F.min_by(F.struct(*columns), F.struct("received_at", "delivery_id"))
    return deliveries.groupBy("change_id").agg(first.alias("_first")).select("change_id", "_first.*")


def follow_replacements(events: DataFrame) -> DataFrame:
    """Where each id replacement leads: ``(change_id, show_id, replaced_at, current_show_id, replacements)``.

    After a replacement the new id's next replacement in order of
    (changed_at, change_id) is taken, and so on to the last.  Each
    replacement thus has at most one successor; every round joins the known
    stretches end to end, so their length doubles and a chain of n
    replacements takes log2(n) rounds.  Later always follows earlier, so ids
    that come back in their own chain do no harm.
    """
    moves = cut_lineage(events.where((F.col("op") == "rekey") & F.col("new_show_id").isNotNull())
                        .select("change_id", "show_id", "new_show_id", "changed_at"))
    position = ["changed_at", "change_id"]
    probes = moves.select(F.col("change_id").alias("probe_id"), F.col("new_show_id").alias("key"), *position)
    following = asof_lookup(probes, moves.select(F.col("show_id").alias("key"), *position), "key",
                            "changed_at", position, ["change_id"], direction="after")
    following = following.select(F.col("probe_id").alias("change_id"), F.col("change_id").alias("next"))
    stretches = cut_lineage(moves.join(following, "change_id").select(
        "change_id", "next", F.col("new_show_id").alias("reached"), F.lit(1).cast("long").alias("taken")))
    while True:
        unfinished = stretches.where(F.col("next").isNotNull())
        if unfinished.isEmpty():
            break
        onward = stretches.select(F.col("change_id").alias("next"), F.col("next").alias("_next"),
                                  F.col("reached").alias("_reached"), F.col("taken").alias("_taken"))
        longer = unfinished.join(onward, "next").select(
            "change_id", F.col("_next").alias("next"), F.col("_reached").alias("reached"),
            (F.col("taken") + F.col("_taken")).alias("taken"))
        stretches = cut_lineage(stretches.where(F.col("next").isNull()).unionByName(longer))
    return moves.join(stretches, "change_id").select(
        "change_id", "show_id", F.col("changed_at").alias("replaced_at"),
        F.col("reached").alias("current_show_id"), F.col("taken").alias("replacements"))


def daily_live_counts(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Per day from the first to the last change: live ids at day end, upserts, deletes.

    Each id's liveness only changes at its effective events; the last one of
    each (id, day) decides the day's end state, and the day-to-day changes of
    all ids are summed and accumulated over the (few) days.
    """
    snap_keys = snapshot.select("show_id").distinct()
    events = cut_lineage(distinct_events(updates))
    moves = resolve_moves(snap_keys, events)
    eff = effective_touches(events, moves).withColumn("day", F.to_date("changed_at"))
    pos = F.struct("changed_at", "change_id", "sub")
    per_day = eff.groupBy("key", "day").agg(F.max_by("alive", pos).alias("alive"))
    start = snap_keys.select(F.col("show_id").alias("key"), F.lit(True).alias("initial"))
    w = Window.partitionBy("key").orderBy("day")
    delta = (per_day.join(start, "key", "left")
             .withColumn("prev", F.coalesce(F.lag("alive").over(w), F.col("initial"), F.lit(False)))
             .select("day", (F.col("alive").cast("int") - F.col("prev").cast("int")).alias("d"))
             .groupBy("day").agg(F.sum("d").alias("d")))
    ops = events.groupBy(F.to_date("changed_at").alias("day")).agg(
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"))
    bounds = events.agg(F.to_date(F.min("changed_at")).alias("lo"), F.to_date(F.max("changed_at")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    base = snap_keys.count()
    # one row per calendar day: bounded by the feed's time span, not its size
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(delta, "day", "left").join(ops, "day", "left")
            .select("day",
                    (F.lit(base) + F.sum(F.coalesce("d", F.lit(0))).over(running)).cast("long")
                    .alias("live_shows"),
                    F.coalesce("upserts", F.lit(0)).alias("upserts"),
                    F.coalesce("deletes", F.lit(0)).alias("deletes")))


def _reach(seeds: DataFrame, links: DataFrame, src: str, dst: str) -> DataFrame:
    """Ids reachable from ``seeds`` (column ``k``) along ``links`` from ``src`` to ``dst``."""
    reached = cut_lineage(seeds.select("k").distinct())
    while True:
        step = (links.join(reached.withColumnRenamed("k", src), src)
                .select(F.col(dst).alias("k")).distinct().join(reached, "k", "left_anti"))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(step))
    return reached


def affected_ids(new_events: DataFrame, all_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids whose merged rows may change with ``new_events``, and the ids needed to recompute them.

    The first set adds, to every id the new events touch, the targets of
    rekeys out of those ids (transitively): what they received may differ.
    The second adds the sources of rekeys into the first set (transitively),
    whose histories decide what was moved.
    """
    touched = (new_events.select(F.col("show_id").alias("k"))
               .unionByName(new_events.select(F.col("new_show_id").alias("k")))
               .where(F.col("k").isNotNull()))
    rekeys = (all_events.where((F.col("op") == "rekey") & F.col("new_show_id").isNotNull())
              .select("show_id", "new_show_id").distinct())
    changed = _reach(touched, rekeys, "show_id", "new_show_id")
    needed = _reach(changed, rekeys, "new_show_id", "show_id")
    return changed, needed


def merge_increment(previous: DataFrame, snapshot: DataFrame, new_events: DataFrame,
                    all_events: DataFrame) -> DataFrame:
    """The merged catalogue after ``new_events``, given the one before them.

    Only ids the new events can affect are recomputed, from their own and
    their rekey sources' full histories; every other row is carried over.
    Equal to ``apply_updates(snapshot, all_events)``.
    """
    changed, needed = affected_ids(new_events, all_events)
    ev = (all_events.join(needed.withColumnRenamed("k", "show_id"), "show_id", "left_semi")
          .unionByName(all_events.join(needed.withColumnRenamed("k", "new_show_id"),
                                       "new_show_id", "left_semi")))
    snap = snapshot.join(needed.withColumnRenamed("k", "show_id"), "show_id", "left_semi")
    fresh = apply_updates(snap, ev).join(changed.withColumnRenamed("k", "show_id"), "show_id",
                                         "left_semi")
    kept = previous.join(changed.withColumnRenamed("k", "show_id"), "show_id", "left_anti")
    return kept.unionByName(fresh)
