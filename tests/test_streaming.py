"""Streaming jobs: results equal the batch answers across stops, restarts and replays."""

from __future__ import annotations

import datetime
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.plans import duckdb_sql
from reelhouse.streaming import jobs
from tests.feed_replay import replay
from tests.support import _norm, assert_same


def _split(src: str, out_dir: str, name: str, parts: int, order: str | None = None):
    """The table's rows cut into ``parts`` files (in ``order`` if given), not yet written."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part{i}", f"{name}.parquet")
        paths.append(path)
    return [(p, table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts))
            for i, p in enumerate(paths)]


def _release(chunks, upto):
    for path, chunk in chunks[:upto]:
        if not os.path.exists(path):
            os.makedirs(os.path.dirname(path), exist_ok=True)
            pq.write_table(chunk, path)


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_dedupe_and_hourly_across_restart(spark, sf001, workdir):
    src = os.path.join(sf001, "title_updates.parquet")
    feed_dir = os.path.join(workdir, "feed")
    chunks = _split(src, feed_dir, "title_updates", 3)
    schema = spark.read.parquet(src).schema
    out = os.path.join(workdir, "out")
    for upto in (1, 3):
        _release(chunks, upto)
        stream = jobs.stream_table(spark, feed_dir, "title_updates.parquet", schema)
        jobs.dedupe_feed(stream, f"{out}/events", f"{out}/ck1").awaitTermination()
        stream = jobs.stream_table(spark, feed_dir, "title_updates.parquet", schema)
        jobs.hourly_counts(stream, f"{out}/hourly", f"{out}/ck2").awaitTermination()
    events = spark.read.parquet(f"{out}/events").select(*jobs.FEED_COLUMNS)
    assert_same(events, sf001, duckdb_sql.STREAM_DEDUPE_UPDATE_EVENTS)
    assert_same(jobs.current_hourly_counts(spark, f"{out}/hourly").select("window_start", "op", "events"),
                sf001, duckdb_sql.STREAM_HOURLY_CHANGE_COUNTS)
    finished = jobs.finished_hourly_counts(spark, f"{out}/hourly")
    newest = spark.read.parquet(src).agg(F.max("changed_at")).first()[0]
    ended = F.col("window_start") <= F.lit(newest - datetime.timedelta(days=61, hours=1)).cast("timestamp_ntz")
    current = jobs.current_hourly_counts(spark, f"{out}/hourly")
    assert _rows(finished) == _rows(current.where(ended))
    assert 0 < finished.count() < current.count()


def test_merge_stream_across_restart_matches_replay(spark, data_root, workdir):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    src = os.path.join(folder, "title_updates.parquet")
    feed_dir = os.path.join(workdir, "feed")
    chunks = _split(src, feed_dir, "title_updates", 3)
    schema = spark.read.parquet(src).schema
    snapshot = spark.read.parquet(os.path.join(folder, "title_records.parquet")).select(*RAW_COLUMNS)
    out = os.path.join(workdir, "merge")
    for upto in (1, 2, 3):
        _release(chunks, upto)
        stream = jobs.stream_table(spark, feed_dir, "title_updates.parquet", schema)
        jobs.merge_feed(stream, snapshot, out, f"{out}/ck").awaitTermination()
    # a second delivery of the last part changes nothing
    again = os.path.join(feed_dir, "again", "title_updates.parquet")
    os.makedirs(os.path.dirname(again))
    pq.write_table(chunks[-1][1], again)
    stream = jobs.stream_table(spark, feed_dir, "title_updates.parquet", schema)
    jobs.merge_feed(stream, snapshot, out, f"{out}/ck").awaitTermination()
    got = _rows(jobs.current_catalogue(spark, out))
    recs = pd.read_parquet(os.path.join(folder, "title_records.parquet"))
    ups = pd.read_parquet(src)
    want = sorted((tuple(_norm(v) for v in r) for r in replay(recs, ups)), key=repr)
    assert got == want


def _accounts(rows):
    """Per file the counts of a plain pass over all rows in order of arrival."""
    seen, newest, out = set(), {}, {}
    for r in rows.sort_values(["received_at", "delivery_id"]).itertuples():
        counts = out.setdefault(r.file_no, [0, 0, 0, 0])
        counts[0] += 1
        if r.change_id in seen:
            continue
        seen.add(r.change_id)
        version = (r.changed_at, r.change_id)
        counts[1] += 1
        counts[2] += r.received_at - r.changed_at > pd.Timedelta(hours=24)
        counts[3] += newest.get(r.show_id, version) > version
        newest[r.show_id] = max(newest.get(r.show_id, version), version)
    return sorted((file_no, *counts) for file_no, counts in out.items())


@pytest.mark.parametrize("cuts", [[1.0], [0.02, 0.5, 0.51, 1.0]])
def test_arrivals_are_accounted_across_restarts(spark, data_root, workdir, cuts):
    src = os.path.join(data_root, "sf0.01", "feed_deliveries.parquet")
    feed = pq.read_table(src).sort_by("delivery_id")
    schema = spark.read.parquet(src).schema
    done = 0
    for i, cut in enumerate(cuts):
        upto = int(cut * feed.num_rows)
        os.makedirs(f"{workdir}/feed", exist_ok=True)
        pq.write_table(feed.slice(done, upto - done), f"{workdir}/feed/{i}.parquet")
        done = upto
        stream = jobs.stream_table(spark, f"{workdir}/feed", "*.parquet", schema)
        jobs.account_arrivals(stream, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    got = sorted(tuple(r) for r in jobs.arrival_counts(spark, f"{workdir}/out").collect())
    assert got == _accounts(pd.read_parquet(src))
    # made up for the test: rows that come after newer ones, as repeats and as events of their own
    old = feed.slice(0, 60).to_pandas()
    old["delivery_id"] += 1_000_000
    old["file_no"] += 1_000
    old["received_at"] -= pd.Timedelta(minutes=1)
    old.loc[30:, "change_id"] += 1_000_000
    pq.write_table(pa.Table.from_pandas(old, feed.schema, preserve_index=False), f"{workdir}/feed/old.parquet")
    stream = jobs.stream_table(spark, f"{workdir}/feed", "*.parquet", schema)
    jobs.account_arrivals(stream, f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    got = sorted(tuple(r) for r in jobs.arrival_counts(spark, f"{workdir}/out").collect())
    assert got == _accounts(pd.concat([pd.read_parquet(src), old]))
