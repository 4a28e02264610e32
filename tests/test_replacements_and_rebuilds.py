"""Replaced ids, credit communities, rebuilt tables and corrected records, against plain Python."""

from __future__ import annotations

import datetime
import os
import re
from collections import defaultdict

import pytest

from reelhouse.functions.names import key_of
from reelhouse.functions.text import NULL_MARKER, RAW_COLUMNS
from reelhouse.operators import changefeed, modeling
from reelhouse.plans import approx, feed, model, people
from reelhouse.sources.store import TableStore

T0 = datetime.datetime(2022, 1, 1)


def _follow(moves):
    """{change_id: (current id, replacements)} by walking each chain step by step."""
    moves = sorted(moves, key=lambda m: (m[3], m[0]))
    out = {}
    for i, (change_id, _, new, _) in enumerate(moves):
        taken = 1
        for _, old, onward, _ in moves[i + 1:]:
            if old == new:
                new, taken = onward, taken + 1
        out[change_id] = (new, taken)
    return out


def test_replacement_chains(spark):
    # made-up replacements: a long chain, a loop, ties in time and an id replaced twice
    moves = [(100 - i, f"c{i}", f"c{i + 1}", T0 + datetime.timedelta(hours=i)) for i in range(40)]
    moves += [(201, "x", "y", T0), (202, "y", "x", T0), (203, "x", "z", T0), (204, "S ", "s", T0),
              (205, "x", "w", T0 + datetime.timedelta(days=9)), (206, "q", "q", T0), (207, "q", "r", T0)]
    rows = [(c, s, "rekey", n, t) for c, s, n, t in moves] + [(300, "c40", "delete", None, T0), (301, "r", "rekey", None, T0)]
    events = spark.createDataFrame(
        rows, "change_id long, show_id string, op string, new_show_id string, changed_at timestamp_ntz")
    got = {r.change_id: (r.current_show_id, r.replacements) for r in changefeed.follow_replacements(events).collect()}
    assert got == _follow(moves)
    assert changefeed.follow_replacements(events.limit(0)).count() == 0


def test_replaced_ids_of_the_delivered_feed(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{folder}/feed_deliveries.parquet").toPandas().sort_values(["received_at", "delivery_id"])
    first = rows.drop_duplicates("change_id")
    moves = first[(first.op == "rekey") & first.new_show_id.notna()]
    want = _follow(list(moves[["change_id", "show_id", "new_show_id", "changed_at"]].itertuples(index=False, name=None)))
    got = feed.resolve_replaced_show_ids(spark, folder).collect()
    assert {r.change_id: (r.current_show_id, r.replacements) for r in got} == want and len(got) == len(want)


def test_credit_communities(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    credits = spark.read.parquet(f"{folder}/credit_archive.parquet").select("title_key", "person_key").collect()
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    least = {}
    for title, person in credits:
        person = root(person)
        if title is not None:
            other = root(least.setdefault(title, person))
            parent[max(person, other)] = min(person, other)
    members = defaultdict(list)
    for person in list(parent):
        members[root(person)].append(person)
    want = {(p, c, len(ps)) for c, ps in members.items() for p in ps}
    got = [tuple(r) for r in approx.costar_components_large(spark, folder).collect()]
    assert set(got) == want and len(got) == len(want)


def _record(show_id, **values):
    base = {"type": "Movie", "title": "T", "director": "D One", "cast": "A, B", "country": "X",
            "date_added": "May 1, 2020", "release_year": 2000, "rating": "PG", "duration": "90 min",
            "listed_in": "G", "description": "text"}
    return tuple({"show_id": show_id, **base, **values}[c] for c in RAW_COLUMNS)


def _records(spark, rows):
    return spark.createDataFrame(rows, ", ".join(
        f"`{c}` {'long' if c == 'release_year' else 'string'}" for c in RAW_COLUMNS))


def test_rebuild_tells_changes_from_shifted_ids(spark, workdir):
    # made-up catalogue before and after a revision
    old = _records(spark, [_record("s1"), _record("s2", cast="B"), _record("s3", cast="C"), _record("s1")])
    new = _records(spark, [_record("s1", cast="A, AA, B"), _record("s2", cast="B", title="New"), _record("s4", cast="C")])
    store = TableStore(spark, f"{workdir}/store")
    model.write_model(store, modeling.normalize(old))
    before = store.version("shows")
    got = {tuple(r) for r in model.rebuild_and_compare(store, modeling.normalize(new)).collect()}
    b, c = "dt000001", "dt000002"
    aa, b2, c2 = "dt000001", "dt000002", "dt000003"
    want = {("shows", "s2", None, "changed", None, None), ("shows", "s3", None, "removed", None, None),
            ("shows", "s4", None, "added", None, None),
            ("casting", "AA", None, "added", None, aa), ("casting", "B", None, "renumbered", b, b2),
            ("casting", "C", None, "renumbered", c, c2),
            ("rt_show_casting", "s1", "AA", "added", None, aa), ("rt_show_casting", "s1", "B", "renumbered", b, b2),
            ("rt_show_casting", "s2", "B", "renumbered", b, b2), ("rt_show_casting", "s3", "C", "removed", c, None),
            ("rt_show_casting", "s4", "C", "added", None, c2)}
    for bridge, name, member_id in (("rt_show_directors", "D One", "dt00000"), ("rt_show_genres", "G", "dt000"),
                                    ("rt_show_countries", "X", "dt000")):
        want |= {(bridge, "s3", name, "removed", member_id, None), (bridge, "s4", name, "added", None, member_id)}
    assert got == want
    assert store.version("shows") > before
    assert model.rebuild_and_compare(store, modeling.normalize(new)).isEmpty()


def _corrected(rec, full_names, by_key):
    """One record corrected step by step."""
    rec = {c: (None if v == NULL_MARKER else v) for c, v in rec.items()}
    out = dict(rec)
    if rec["rating"] and rec["duration"] is None and re.fullmatch(r"[0-9]+ min", rec["rating"].strip(" ")):
        out["duration"], out["rating"] = rec["rating"].strip(" "), None
    added = (rec["date_added"] or "").strip(" ")
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", added):
        try:
            day = datetime.date.fromisoformat(added)
            out["date_added"] = f"{day:%B} {day.day}, {day.year:04d}"
        except ValueError:
            pass
    for c in ("director", "cast"):
        if rec[c] is not None:
            tokens = [t.strip(" ") for t in rec[c].split(",")]
            fixed = [t if t in full_names else by_key.get(key_of(t), t) for t in tokens if t]
            out[c] = ", ".join(dict.fromkeys(fixed)) or None
    return tuple(out[c] for c in RAW_COLUMNS) + (sorted(c for c in rec if rec[c] != out[c]),)


def _registry_names(rows):
    by_key = {}
    for person in sorted(rows, key=lambda r: r["person_id"]):
        by_key.setdefault(key_of(person["full_name"]), person["full_name"])
    for person in sorted(rows, key=lambda r: r["person_id"]):
        for alias in person["aliases"]:
            by_key.setdefault(key_of(alias), person["full_name"])
    return {r["full_name"] for r in rows}, by_key


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_corrected_records(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    names = _registry_names([r.asDict() for r in people.registry(spark, folder).collect()])
    raw = [r.asDict() for r in spark.read.parquet(f"{folder}/title_records.parquet").select(*RAW_COLUMNS).collect()]
    got = [tuple(r) for r in people.correct_raw_records(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted((_corrected(r, *names) for r in raw), key=repr)


def test_corrections_of_built_records(spark):
    # made-up people and records
    registry = spark.createDataFrame([(2, "Ann Lee", ["An Lee"]), (1, "Bo Ek", ["ann lee", "Boo"]), (3, "ann  LEE", [])],
                                     "person_id long, full_name string, aliases array<string>")
    rows = [_record("s1", cast="ANN LEE, An Lee,Ann Lee, , Cy", rating=" 80 min ", duration=NULL_MARKER),
            _record("s2", cast=" , ", director=NULL_MARKER, date_added=" 2020-02-29"),
            _record("s3", cast="boo, BOO", date_added="2021-02-29", rating="70 min"), _record("s3", cast=None)]
    got = sorted((tuple(r) for r in people.correct_records(_records(spark, rows), registry).collect()), key=repr)
    names = _registry_names([r.asDict() for r in registry.collect()])
    want = sorted((_corrected(dict(zip(RAW_COLUMNS, r)), *names) for r in rows), key=repr)
    assert got == want
    assert got[0][4] == "Ann Lee, Cy" and got[0][-1] == ["cast", "duration", "rating"]
