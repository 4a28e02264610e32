"""Exact distributed percentiles against sorting, with a hot group and repeated values."""

from __future__ import annotations

import math
import random

from reelhouse.operators.selection import nearest_rank_values


def _nearest_rank(xs, p):
    xs = sorted(xs)
    return xs[max(1, math.ceil(p * len(xs))) - 1]


def test_matches_sorting(spark):
    rng = random.Random(7)
    rows = [("hot", rng.randint(0, 10**12)) for _ in range(3000)]
    rows += [("dups", rng.choice([5, 5, 5, 9, 10**9])) for _ in range(500)]
    rows += [("one", 42), ("neg", -5), ("neg", -7), ("neg", 3), ("nulls", None), ("nulls", 1)]
    df = spark.createDataFrame(rows, "g string, x long")
    fractions = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p0": 0.0, "p100": 1.0}
    got = {r.g: r for r in nearest_rank_values(df, "g", "x", fractions, buckets=16).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g].n == len(xs)
        for name, p in fractions.items():
            assert got[g][name] == _nearest_rank(xs, p), (g, name)


def test_positions_split_into_ranges(spark):
    from reelhouse.operators.keys import ordered_positions
    rng = random.Random(3)
    rows = [("hot", rng.choice(["a", "b", None, "c"]), i, rng.randint(1, 3)) for i in range(400)]
    rows += [(None, "z", 1, 2), ("cold", None, None, 1), ("cold", "a", 5, 4)]
    df = spark.createDataFrame(rows, "k string, s string, i long, w long")
    got = ordered_positions(df, ["k", "s", "i"], "w", "pos", ranges=9)
    got = {(r.k, r.s, r.i): r.pos for r in got.collect()}

    def key(r):
        return tuple((v is not None, v) for v in r[:3])

    want, run = {}, 0
    for r in sorted(rows, key=key):
        want[r[:3]] = run
        run += r[3]
    assert got == want


def test_dense_ids_do_not_depend_on_ranges(spark):
    from reelhouse.operators.keys import dense_rank_ids
    names = [f"n{i:03d}" for i in range(300)] + ["Ann", "ann", "Zoé", "Zoé", "", None, "n001"]
    df = spark.createDataFrame([(n,) for n in names], "v string").repartition(7)
    one = dict(dense_rank_ids(df, "v", "id", "dt", 5).collect())
    many = dict(dense_rank_ids(df, "v", "id", "dt", 5, ranges=15).collect())
    ordered = sorted({n for n in names if n is not None})
    assert one == many == {n: f"dt{i:05d}" for i, n in enumerate(ordered)}
    wide = dict(dense_rank_ids(df, "v", "id", "dt", 1).collect())
    assert wide["n299"] == "dt" + str(ordered.index("n299"))


def test_asof_over_many_ranges_with_a_hot_key(spark):
    import datetime
    from reelhouse.operators.asof import asof_lookup
    rng = random.Random(11)
    base = datetime.datetime(2022, 1, 1)
    events = []
    for cid in range(600):
        k = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c"])
        t = base + datetime.timedelta(hours=rng.randint(0, 2000))
        events.append((k, t, cid, f"v{cid}"))
    probes = [(i, rng.choice(["hot", "a", "zz"]), base + datetime.timedelta(hours=rng.randint(0, 2000)),
               rng.randint(0, 600)) for i in range(150)]
    probes += [(1000 + i, e[0], e[1], e[2]) for i, e in enumerate(events[:40])]
    ev = spark.createDataFrame(events, "k string, t timestamp_ntz, cid long, v string")
    pr = spark.createDataFrame(probes, "probe_id long, k string, t timestamp_ntz, cid long")
    for direction in ("before", "after"):
        got = {r.probe_id: r.v for r in asof_lookup(pr, ev, "k", "t", ["t", "cid"], ["v"], direction,
                                                    ranges=13).collect()}
        want = {}
        for pid, k, t, cid in probes:
            cands = [(et, ec, v) for ek, et, ec, v in events if ek == k and
                     ((et, ec) < (t, cid) if direction == "before" else (et, ec) > (t, cid))]
            pick = (max(cands) if direction == "before" else min(cands)) if cands else None
            want[pid] = pick[2] if pick else None
        assert got == want, direction


def test_occurrence_numbers_over_many_ranges(spark):
    from reelhouse.operators.keys import occurrence_numbers
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), rng.choice(["x", "y", None]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o string, i long")
    got = {r.i: (r.occurrence, r.copies) for r in
           occurrence_numbers(df, ["k"], ["o", "i"], ranges=1).collect()}
    small = {r.i: (r.occurrence, r.copies) for r in
             occurrence_numbers(df, ["k"], ["o", "i"], ranges=8).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == k), key=lambda r: ((r[1] is not None, r[1]), r[2]))
        for n, r in enumerate(group, start=1):
            want[r[2]] = (n, len(group))
    assert got == want == small
