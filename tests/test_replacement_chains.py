"""Random feeds full of id replacements: the merge equals a sequential replay."""

from __future__ import annotations

import datetime
import random

import pandas as pd
import pytest

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.operators import changefeed
from reelhouse.session import cut_lineage
from tests.feed_replay import replay

T0 = datetime.datetime(2022, 1, 1)
IMAGE = RAW_COLUMNS[1:]
TYPES = {c: "long" if c == "release_year" else "string" for c in IMAGE}
EVENT_SCHEMA = ("change_id long, show_id string, op string, new_show_id string, changed_at timestamp_ntz, "
                "received_at timestamp_ntz, " + ", ".join(f"{c} {t}" for c, t in TYPES.items()))


def _image(title):
    return tuple(title if c == "title" else 2000 if c == "release_year" else "x" for c in IMAGE)


def _titles(spark, snapshot, events):
    snap = spark.createDataFrame([(s, *_image(f"first {s}")) for s in snapshot],
                                 "show_id string, " + ", ".join(f"{c} {t}" for c, t in TYPES.items()))
    feed = spark.createDataFrame(events, EVENT_SCHEMA)
    got = {(r.show_id, r.title) for r in changefeed.apply_updates(snap, feed).collect()}
    want = replay(snap.toPandas(), pd.DataFrame(events, columns=feed.columns))
    return got, {(r[0], r[2]) for r in want}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_feed(spark, seed):
    rng = random.Random(seed)
    names = [f"s{i}" for i in range(25)]
    events = []
    for i in range(400):
        op = rng.choices(["rekey", "upsert", "delete"], [8, 1, 2])[0]
        at = T0 + datetime.timedelta(minutes=rng.randrange(300))
        image = _image(f"t{i}") if op == "upsert" else (None,) * len(IMAGE)
        events.append((i, rng.choice(names), op, rng.choice(names) if op == "rekey" else None, at, at, *image))
    got, want = _titles(spark, names[:12], events)
    assert got == want


@pytest.mark.parametrize("start", ["s0", "elsewhere"])
def test_long_chain(spark, start):
    """A chain of 300 replacements, once of a show and once of an id that nothing has."""
    none = (None,) * len(IMAGE)
    events = [(i, f"s{i}", "rekey", f"s{i + 1}", T0 + datetime.timedelta(minutes=i), T0, *none) for i in range(300)]
    got, want = _titles(spark, [start], events)
    assert got == want == {("s300" if start == "s0" else start, f"first {start}")}


def test_contents_are_fetched_once(spark, monkeypatch):
    """What each id holds is settled on ids and times; no title or description is stored on the way."""
    stored = []

    def noted(df):
        stored.append(set(df.columns))
        return cut_lineage(df)

    monkeypatch.setattr(changefeed, "cut_lineage", noted)
    # made-up events, each delivered twice: s1 moves to s2 and s3 is new
    events = [(1, "s1", "rekey", "s2", T0, T0, *[None] * len(IMAGE)), (2, "s3", "upsert", None, T0, T0, *_image("new"))]
    got, want = _titles(spark, ["s1", "s4"], events * 2)
    assert got == want == {("s2", "first s1"), ("s3", "new"), ("s4", "first s4")}
    assert stored and not any({"title", "description"} & columns for columns in stored)
