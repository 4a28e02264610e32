"""Ids that stay over rebuilds, and keys and references found from values, against plain Python."""

from __future__ import annotations

import datetime
from itertools import combinations

import pandas as pd

from pyspark.sql import functions as F

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.operators import discovery, modeling
from reelhouse.operators.discovery import discover_relations
from reelhouse.operators.modeling import CATALOGUE_DIMENSIONS, TABLE_ORDER
from reelhouse.plans import feed, member_ids, model
from reelhouse.sources.store import TableStore


def names_of(raw) -> dict[str, set[str]]:
    """Members per dimension of raw records, split in Python."""
    kept = modeling.clean_records(raw).select(*[d.source for d in CATALOGUE_DIMENSIONS]).collect()
    return {d.table: {t.strip(" ") for r in kept for t in r[d.source].split(",") if t.strip(" ")} for d in CATALOGUE_DIMENSIONS}


def test_ids_stay_over_rebuilds(spark, sf001, workdir):
    moments = member_ids.REBUILDS
    builds = [names_of(spark.read.parquet(f"{sf001}/title_records.parquet"))]
    builds += [names_of(feed.catalogue_snapshot_as_of(spark, sf001, m).select(*RAW_COLUMNS)) for m in moments]
    want = {}
    for d in CATALOGUE_DIMENSIONS:
        numbers: dict[str, int] = {}
        for names in builds:
            for name in sorted(names[d.table] - set(numbers), key=lambda n: n.encode()):
                numbers[name] = len(numbers)
        want |= {(d.table, name, f"dt{n:0{d.pad}d}"): [i for i, b in enumerate(builds) if name in b[d.table]] for name, n in numbers.items()}
    store = TableStore(spark, workdir)
    got = member_ids.keep_member_ids(spark, sf001, store).collect()
    assert {(r.dimension, r.name, r.id): r.builds for r in got} == want and len(got) == len(want)

    # the tables of the last build hold its members with these ids, and all keys and references but the shows' own hold
    ids = {(t, name): i for t, name, i in want}
    for d in CATALOGUE_DIMENSIONS:
        rows = {r[d.value]: r[d.id] for r in store.read(d.table).collect()}
        assert rows == {name: ids[d.table, name] for name in builds[-1][d.table]}
    report = model.validate_model({name: store.read(name) for name in TABLE_ORDER}).collect()
    assert all(r.violations == 0 for r in report if r[0] != "pk_shows")

    # without the last build no id differs
    shorter = member_ids.keep_member_ids(spark, sf001, TableStore(spark, workdir + "/shorter"), moments[:-1]).collect()
    assert {(r.dimension, r.name, r.id) for r in shorter} <= set(want)


def relations_by_force(tables: dict[str, pd.DataFrame]) -> set[tuple]:
    """``tables`` hold no floating-point columns; cells are Python values, None if null."""
    out, single, values = set(), set(), {}
    for t, frame in tables.items():
        rows = list(frame.itertuples(index=False, name=None))
        columns = list(frame.columns)
        values |= {(t, c): {(type(v), v) for v in frame[c] if v is not None} for c in columns}
        for size in range(1, len(columns) + 1):
            keys = []
            for s in combinations(range(len(columns)), size):
                cells = {tuple(r[i] for i in s) for r in rows}
                if rows and len(cells) == len(rows) and not any(None in c for c in cells):
                    keys.append(",".join(sorted(columns[i] for i in s)))
            if keys:
                out |= {("key", t, k, None, None, None) for k in keys}
                single |= {(t, k) for k in keys if size == 1}
                break
    for (t, c), own in values.items():
        out |= {("reference", t, c, p, q, (p, q) in single) for (p, q), others in values.items() if p != t and own and own <= others}
    return out


def plain(df) -> pd.DataFrame:
    columns = list(discovery.comparable_columns(df))
    return pd.DataFrame([tuple(r) for r in df.select(*[f"`{c}`" for c in columns]).collect()], columns=columns, dtype=object)


def test_relations_of_all_tables(spark, sf001):
    built = model.catalogue_model(spark, sf001)
    tables = {name: plain(built[name]) for name in TABLE_ORDER}
    tables |= {name: plain(spark.read.parquet(f"{sf001}/{name}.parquet")) for name in model.TRADE_TABLES}
    got = [tuple(r) for r in model.discover_table_relations(spark, sf001).collect()]
    assert len(set(got)) == len(got) and set(got) == relations_by_force(tables)
    assert ("key", "rt_show_casting", "actor_id,show_id", None, None, None) in got
    assert ("reference", "orders", "o_custkey", "customer", "c_custkey", True) in got


def test_relations_of_odd_tables(spark, monkeypatch):
    """Nulls, repeated rows, empty tables, kinds that look alike, and keys that only the whole table rules out."""
    monkeypatch.setattr(discovery, "SAMPLE_ROWS", 2)
    monkeypatch.setattr(discovery, "SETS_PER_PASS", 2)
    day = datetime.date(2020, 1, 1)
    rows = {
        "wide": ("a int, b string, c date, d long", [(i % 3, str(i % 4), day if i % 2 else None, i // 6) for i in range(12)]),
        "three": ("x string, y string, z int", [(f"{i & 1}", f"{i >> 1 & 1}", i >> 2) for i in range(8)]),
        "repeated": ("a int, b string", [(1, "1"), (1, "1"), (2, None)]),
        "empty": ("a int, e string", []),
        "texts": ("`t.u` string, n smallint", [("1", 1), ("2020-01-01", 2), ("x" * 40, 0), (None, 3)]),
        "nothing": ("f double", [(1.0,)]),
    }
    tables = {name: spark.createDataFrame(data, schema) for name, (schema, data) in rows.items()}
    got = [tuple(r) for r in discover_relations(tables).collect()]
    assert len(set(got)) == len(got) and set(got) == relations_by_force({name: plain(df) for name, df in tables.items()})


def test_sets_with_repeats_are_ruled_out_on_a_part(spark):
    """A pair of columns with many repeats never has all its combinations compared."""
    # made up for the test: 40,000 rows over 90,000 combinations
    table = spark.range(40_000).select(F.expr("'=' || pmod(xxhash64(id), 300)").alias("c0"), F.expr("'=' || pmod(xxhash64(id, 1), 300)").alias("c1"),
                                       F.expr("'=' || id").alias("c2"))
    assert discovery._repeated(table, [(0, 1), (0, 2)], discovery.PART) == {0}
    assert discovery._unique(table, [(0, 1), (0, 2), (2,)]) == [(0, 2), (2,)]
