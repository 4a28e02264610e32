"""Change-feed merge on built rows: rekey chains, self and empty rekeys, ties and repeats."""

from __future__ import annotations

import datetime

import pandas as pd

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.operators import changefeed
from tests.feed_replay import replay
from tests.support import _norm

T0 = datetime.datetime(2022, 1, 1)
IMAGE = RAW_COLUMNS[1:]


def _image(title):
    return {c: (title if c == "title" else (2000 if c == "release_year" else "x")) for c in IMAGE}


def _event(cid, sid, op, minutes, new=None, title=None):
    row = {"change_id": cid, "show_id": sid, "op": op, "new_show_id": new,
           "changed_at": T0 + datetime.timedelta(minutes=minutes),
           "received_at": T0 + datetime.timedelta(minutes=minutes, seconds=5)}
    row.update(_image(title) if op == "upsert" else {c: None for c in IMAGE})
    return row


def test_chains_and_odd_rekeys(spark):
    # made-up snapshot and feed for the test
    snap = pd.DataFrame([{"show_id": s, **_image(f"orig {s}")} for s in ["a", "b", "c", "d"]]
                        + [{"show_id": "a", **_image("orig a v2")}])
    events = pd.DataFrame([
        _event(1, "a", "rekey", 10, new="b"),      # a's two rows replace b
        _event(2, "b", "rekey", 20, new="e"),      # chain: they move on to e
        _event(3, "e", "rekey", 30, new="f"),      # and again to f
        _event(4, "zz", "rekey", 15, new="c"),     # absent source: c keeps its row
        _event(5, "d", "rekey", 40, new="d"),      # onto itself: no change
        _event(6, "c", "rekey", 50, new=None),     # no target: ignored
        _event(7, "b", "upsert", 25, title="new b"),
        _event(8, "a", "upsert", 5, title="early a"),   # before a moves away
        _event(9, "g", "delete", 60),              # absent: nothing
        _event(11, "h", "upsert", 70, title="h1"),
        _event(10, "h", "upsert", 70, title="h0"),  # same time: change_id 11 wins
        _event(11, "h", "upsert", 70, title="h1"),  # re-delivered copy
        _event(12, "f", "rekey", 80, new="a"),     # f's rows go back to a
    ])
    sdf = spark.createDataFrame(snap[RAW_COLUMNS])
    schema = ("change_id long, show_id string, op string, new_show_id string, changed_at timestamp_ntz, "
              "received_at timestamp_ntz, " + ", ".join(
                  f"{c} {'long' if c == 'release_year' else 'string'}" for c in IMAGE))
    cols = ["change_id", "show_id", "op", "new_show_id", "changed_at", "received_at", *IMAGE]
    rows = [tuple(None if pd.isna(v) else v for v in r) for r in events[cols].astype(object).itertuples(
        index=False, name=None)]
    rows = [tuple(v.to_pydatetime() if isinstance(v, pd.Timestamp)
                  else int(v) if isinstance(v, float) else v for v in r) for r in rows]
    edf = spark.createDataFrame(rows, schema)
    got = sorted((tuple(_norm(v) for v in r) for r in changefeed.apply_updates(sdf, edf).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in replay(snap, events)), key=repr)
    assert got == want
    titles = {r[0][1]: r[2][1] for r in got}
    assert titles["h"] == "h1" and "e" not in titles and "f" not in titles
    assert titles["c"] == "orig c"


def test_daily_live_counts_match_replay(spark, sf001):
    import os
    from reelhouse.plans import feed
    recs = pd.read_parquet(os.path.join(sf001, "title_records.parquet"))
    ups = pd.read_parquet(os.path.join(sf001, "title_updates.parquet"))
    got = {r.day: (r.live_shows, r.upserts, r.deletes) for r in feed.daily_live_catalogue_size(spark, sf001).collect()}
    ev = ups.drop_duplicates("change_id")
    first, last = ev["changed_at"].min().normalize(), ev["changed_at"].max().normalize()
    days = pd.date_range(first, last, freq="D")
    assert len(got) == len(days)
    for day in days[:: max(1, len(days) // 40)]:
        midnight = day + pd.Timedelta(days=1)
        live = len({row[0] for row in replay(recs, ups, before=midnight)})
        today = ev[(ev["changed_at"] >= day) & (ev["changed_at"] < midnight)]
        want = (live, int((today["op"] == "upsert").sum()), int((today["op"] == "delete").sum()))
        assert got[day.date()] == want, day
