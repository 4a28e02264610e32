"""Bursts of changes: equal to a plain pass over the events for any split of the feed."""

from __future__ import annotations

import datetime
import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelhouse.streaming import bursts, jobs

DAY = datetime.timedelta(hours=24)
COLUMNS = ["show_id", "started_at", "ended_at", "changes", "noticed_at"]


def _plain_bursts(rows):
    """Bursts by sorting each title's events and comparing all pairs of a run."""
    first = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["delivery_id"])):
        first.setdefault(r["change_id"], r)
    shows = {}
    for r in first.values():
        shows.setdefault(r["show_id"], []).append((r["changed_at"], r["received_at"]))
    out = []
    for show, events in shows.items():
        runs = []
        for event in sorted(events):
            if runs and event[0] - runs[-1][-1][0] <= DAY:
                runs[-1].append(event)
            else:
                runs.append([event])
        for run in runs:
            if len(run) > 1:
                noticed = min(max(a[1], b[1]) for i, a in enumerate(run) for b in run[:i] if a[0] - b[0] <= DAY)
                out.append((show, run[0][0], run[-1][0], len(run), noticed))
    return sorted(out)


def _random_feed(seed, n=400):
    """Made-up events on few titles, with gaps around 24 hours, equal times, late arrivals and repeats."""
    rng = random.Random(seed)
    start = datetime.datetime(2024, 2, 25)
    events = []
    for change_id in range(n):
        at = start + datetime.timedelta(hours=rng.choice([1, 6, 12]) * rng.randrange(200))
        delay = datetime.timedelta(hours=rng.choice([0, 0, 1, 30, 2000]), seconds=rng.randrange(3))
        show = "s1" if rng.random() < 0.1 else f"s{rng.randrange(2, 60)}"
        events.append({"change_id": change_id, "show_id": show, "changed_at": at, "received_at": at + delay})
    events += [e | {"received_at": e["received_at"] + datetime.timedelta(hours=rng.randrange(900))}
               for e in rng.sample(events, n // 10)]
    events.sort(key=lambda e: e["received_at"])
    return [e | {"delivery_id": i} for i, e in enumerate(events)]


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def _follow(spark, table, cuts, workdir):
    """Deliver the table in parts, stopping the stream after each."""
    done = 0
    os.makedirs(f"{workdir}/feed")
    for i, cut in enumerate(cuts):
        upto = int(cut * table.num_rows)
        pq.write_table(table.slice(done, upto - done), f"{workdir}/feed/{i}.parquet")
        done = upto
        stream = jobs.stream_table(spark, f"{workdir}/feed", "*.parquet", spark.read.parquet(f"{workdir}/feed").schema)
        bursts.follow_bursts(stream, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    return bursts.reported_bursts(spark, f"{workdir}/out")


@pytest.mark.parametrize("seed", range(4))
def test_whole_feed_matches_a_plain_pass(spark, workdir, seed):
    feed = _random_feed(seed)
    pq.write_table(pa.Table.from_pylist(feed), f"{workdir}/feed.parquet")
    want = _plain_bursts(feed)
    assert len(want) > 20
    assert _rows(bursts.change_bursts(spark.read.parquet(f"{workdir}/feed.parquet"))) == want


@pytest.mark.parametrize("cuts", [[1.0], [0.0, 0.3, 0.31, 0.7, 1.0]])
def test_reports_add_up_across_restarts(spark, workdir, cuts):
    feed = _random_feed(11)
    assert _rows(_follow(spark, pa.Table.from_pylist(feed), cuts, workdir)) == _plain_bursts(feed)


def test_stored_feed(spark, sf01, workdir):
    table = pq.read_table(f"{sf01}/feed_deliveries.parquet").sort_by("delivery_id")
    want = _plain_bursts(pd.DataFrame(table.to_pylist()).to_dict("records"))
    assert _rows(_follow(spark, table, [0.5, 1.0], workdir)) == want


def test_a_late_change_joins_two_reported_bursts(spark, workdir):
    """Made-up events: two bursts are reported at once, then one change between them arrives."""
    at = datetime.datetime(2024, 5, 1)
    hours = [0, 10, 50, 60, 30]
    feed = [{"change_id": i, "show_id": "s1", "changed_at": at + datetime.timedelta(hours=h),
             "received_at": at + datetime.timedelta(hours=100 + i), "delivery_id": i} for i, h in enumerate(hours)]
    standing = _follow(spark, pa.Table.from_pylist(feed), [0.8, 1.0], workdir)
    assert _rows(standing) == [("s1", at, at + datetime.timedelta(hours=60), 5, at + datetime.timedelta(hours=101))]
    reports = bursts.burst_reports(spark, f"{workdir}/out").orderBy("batch", "started_at").collect()
    assert [(r.batch, r.changes, r.withdrawn) for r in reports] == [(0, 2, False), (0, 2, False), (1, 5, False), (1, 2, True)]
