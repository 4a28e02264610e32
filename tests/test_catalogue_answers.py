"""Key checks, the denormalized view and ordered answers against plain Python over the same rows."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import modeling
from reelhouse.plans import business, model
from reelhouse.plans.records import raw_records
from reelhouse.sources.store import TableStore

KEYS = {"shows": ["show_id"], "directors": ["director_id"], "casting": ["actor_id"], "genres": ["genre_id"],
        "countries": ["country_id"], "rt_show_directors": ["show_id", "director_id"],
        "rt_show_casting": ["show_id", "actor_id"], "rt_show_genres": ["show_id", "genre_id"],
        "rt_show_countries": ["show_id", "country_id"]}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


def _names(text):
    return {name.strip(" ") for name in text.split(",")} - {""}


def _view_rows(kept):
    """The denormalized rows by loops over the list columns of complete raw records."""
    facts, members = set(), {}
    for r in kept:
        show = r.show_id.strip(" ")
        text = re.sub("[\r\n]+", " ", r.description.strip(" "))
        facts.add((show, r.type.strip(" "), r.title.strip(" "), r.release_year, r.date_added, r.rating.strip(" "),
                   r.duration.strip(" "), text))
        for column in ("director", "cast", "country", "listed_in"):
            members.setdefault((show, column), set()).update(_names(r[column]))
    rows = Counter()
    for fact in facts:
        lists = [members[fact[0], c] for c in ("director", "cast", "country", "listed_in")]
        rows.update((*fact, *names) for names in itertools.product(*lists))
    return rows


def test_denormalized_view_holds_every_combination(spark, folder, workdir):
    kept = modeling.clean_records(raw_records(spark, folder)).collect()
    view = business.refresh_denormalized_view(spark, folder, TableStore(spark, workdir))
    assert Counter(tuple(r) for r in view.collect()) == _view_rows(kept)


def test_violations_of_all_17_keys(spark, folder):
    """The built tables are damaged for the test: members and shows are missing, links are repeated."""
    tables = dict(modeling.normalize(raw_records(spark, folder)).items())
    tables = {name: tables[name] for name in KEYS}
    for name, key in KEYS.items():
        last = F.col(key[-1])
        tables[name] = (tables[name].where(~last.endswith("7")) if len(key) == 1
                        else tables[name].unionByName(tables[name].where(last.endswith("3"))))
    tables["genres"] = tables["genres"].unionByName(tables["genres"].where(F.col("genre_id").endswith("2")))
    rows = {name: [tuple(r) for r in df.select(*KEYS[name]).collect()] for name, df in tables.items()}
    want = {(name, "primary"): [sum(n > 1 for n in Counter(keys).values())] for name, keys in rows.items()}
    for name, bridge in zip(("directors", "casting", "genres", "countries"), list(KEYS)[5:]):
        shows, members = set(rows["shows"]), set(rows[name])
        want[bridge, "foreign"] = sorted([sum((s,) not in shows for s, _ in rows[bridge]),
                                          sum((m,) not in members for _, m in rows[bridge])])
    got = {}
    for r in model.validate_model(tables).collect():
        got.setdefault((r.table_name, r.kind), []).append(r.violations)
    assert {k: sorted(v) for k, v in got.items()} == want
    assert sum(len(v) for v in got.values()) == 17 and sum(map(sum, got.values())) > 0


def test_answers_come_in_their_order(spark, folder):
    def newest_first(r):
        return (r.release_year is not None, -(r.release_year or 0))

    rollup = business.q2_genre_year_rollup(spark, folder).collect()
    assert rollup == sorted(rollup, key=lambda r: (r.genres is None, r.genres or "", newest_first(r)))
    assert rollup[-1].genres is None and rollup[0].release_year is None
    changes = business.q2b_genre_yoy(spark, folder).collect()
    assert changes == sorted(changes, key=lambda r: (r.genres, -r.release_year))
    for query, name, count in ((business.q1_top_actors, "actor", "num_shows_starred"),
                               (business.q4_top_directors, "director", "num_shows")):
        top = query(spark, folder).collect()
        assert top == sorted(top, key=lambda r: (-r[count], r[name]))
