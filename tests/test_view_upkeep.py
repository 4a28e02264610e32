"""The view kept current by changes equals a full refresh after every batch."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import functions as F

from reelhouse.operators import modeling
from reelhouse.operators.changefeed import apply_updates
from reelhouse.plans import view_upkeep
from reelhouse.plans.business import denormalize, refresh_view
from reelhouse.plans.records import raw_records
from reelhouse.session import cut_lineage, read_table
from reelhouse.sources.store import TableStore


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_equals_full_refresh(spark, sf001, workdir):
    raw = raw_records(spark, sf001)
    events = cut_lineage(view_upkeep.quarterly_events(read_table(spark, sf001, "feed_deliveries")))
    quarters = sorted(r.batch for r in events.select("batch").distinct().collect())
    store = TableStore(spark, workdir)
    refresh_view(store, modeling.normalize(raw))
    previous = _rows(view_upkeep.read_view(store))
    # the first quarters one by one, the others together
    report = []
    for upto in (*quarters[:2], quarters[-1]):
        report += view_upkeep.update_view(store, raw, events.where(F.col("batch") <= F.lit(upto))).orderBy("batch").collect()
    assert [r.batch for r in report] == quarters
    assert view_upkeep.update_view(store, raw, events).count() == 0
    changed = 0
    for r in report:
        if r.batch in (quarters[1], quarters[-1]):
            merged = apply_updates(raw, events.where(F.col("batch") <= F.lit(r.batch)))
            assert _rows(view_upkeep.read_view(store, r.batch)) == _rows(denormalize(modeling.normalize(merged)))
        now = _rows(view_upkeep.read_view(store, r.batch))
        assert (r.rows_added, r.rows_removed, r.view_rows) == (
            (now - previous).total(), (previous - now).total(), now.total())
        changed += r.rows_added
        previous = now
    assert changed


def test_ids_are_evaluated_only_for_batches_that_may_change_them(spark):
    months = [datetime.date(2020, m, 1) for m in range(1, 13)]
    # change_id, show_id, op, new_show_id, day of the change, batch; change 3 comes late, 5 even after the id was replaced
    events = [(1, "a", "upsert", None, 10, 2), (2, "a", "delete", None, 30, 5), (3, "a", "upsert", None, 20, 7),
              (4, "b", "rekey", "c", 40, 3), (5, "b", "delete", None, 35, 9), (6, "new", "upsert", None, 50, 12)]
    changes = spark.createDataFrame(
        [(i, show, op, new, datetime.datetime(2020, 1, 1) + datetime.timedelta(days), months[m - 1]) for i, show, op, new, days, m in events],
        "change_id long, show_id string, op string, new_show_id string, changed_at timestamp_ntz, batch date")
    snapshot = spark.createDataFrame([("a",), ("b",), ("still",)], "show_id string")
    states = view_upkeep.show_states(snapshot, changes, months).collect()
    assert Counter(r.key for r in states) == {"a": 4, "new": 2, "b": 12, "c": 12}
    held = {(r.key, r.batch.month): r.pref for r in states}
    assert [held["a", m] for m in (1, 2, 5, 7)] == ["a", "1", None, None]
    assert [held["new", m] for m in (1, 12)] == [None, "6"]
    assert [held["b", m] for m in (2, 3, 9)] == ["b", None, None]
    assert [held["c", m] for m in (2, 3, 8, 9)] == [None, "b", "b", None]
