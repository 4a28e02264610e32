"""Laws of the normalized model: partition-independent ids and lossless bridges."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd

from reelhouse.functions.text import NULL_MARKER
from reelhouse.operators import modeling
from reelhouse.plans.records import raw_records


def _ids(tables):
    out = {}
    for d in modeling.CATALOGUE_DIMENSIONS:
        out[d.table] = sorted(map(tuple, tables[d.table].collect()))
    return out


def test_ids_do_not_depend_on_partitioning(spark, sf001):
    raw = raw_records(spark, sf001)
    one = _ids(modeling.normalize(raw.coalesce(1)))
    many = _ids(modeling.normalize(raw.repartition(13, "title")))
    assert one == many


def test_bridges_give_back_token_sets(spark, sf001):
    tables = modeling.normalize(raw_records(spark, sf001))
    kept_ids = {r.show_id for r in tables["shows"].select("show_id").collect()}
    frame = pd.read_parquet(os.path.join(sf001, "title_records.parquet"))
    want = {d.table: defaultdict(set) for d in modeling.CATALOGUE_DIMENSIONS}
    got = {d.table: defaultdict(set) for d in modeling.CATALOGUE_DIMENSIONS}
    kept = tables["_kept"].collect()
    for row in kept:
        for d in modeling.CATALOGUE_DIMENSIONS:
            cell = row[d.source]
            assert cell is not None and cell != NULL_MARKER
            tokens = {t.strip(" ") for t in cell.split(",")} - {""}
            want[d.table][row.show_id.strip(" ")] |= tokens
    for d in modeling.CATALOGUE_DIMENSIONS:
        for r in tables[d.bridge].join(tables[d.table], d.id).select("show_id", d.value).collect():
            got[d.table][r.show_id].add(r[d.value])
        assert {k: v for k, v in want[d.table].items() if v} == dict(got[d.table])
    assert set().union(*[set(got[d.table]) for d in modeling.CATALOGUE_DIMENSIONS]) <= kept_ids
    assert len(frame) >= len(kept)
