"""Fields of documents, linked people and shared actors against plain Python."""

from __future__ import annotations

import itertools
import json
import random
from collections import Counter, defaultdict

import pytest

from reelhouse.operators.json_fields import field_profile
from reelhouse.operators.linkage import link_people
from reelhouse.plans import approx, people
from reelhouse.plans.business import linked
from reelhouse.plans.model import catalogue_model


def _fields(value, path=""):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    if path:
        yield path, kinds.get(type(value), "number")
    if isinstance(value, dict):
        for k, v in value.items():
            yield from _fields(v, f"{path}.{k}" if path else k)
    elif isinstance(value, list):
        for v in value:
            yield from _fields(v, path + "[]")


def _expected(bodies):
    seen = Counter()
    for body in bodies:
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            doc = None
        seen.update(set(_fields(doc)) if isinstance(doc, dict) else {("", "invalid")})
    return {(*k, n, n / len(bodies)) for k, n in seen.items()}


def test_fields_of_odd_documents(spark):
    bodies = ['{"a": 1, "A": "x"}', '{"a": {"b": [1, "x", {"c": null}]}, "d": [[true], []]}', '{"a": 1} x', '{"a": 1}] x',
              '{"a": 1}} x', '{"a": 1}, {"b": 2}', '{"a": 1}, "b": 2', "[1]", "", None, "null", ' {"a": -1.5e3}\n', "{}", '{"a": {}}']
    docs = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {tuple(r) for r in field_profile(docs, "body").collect()} == _expected(bodies)
    assert field_profile(docs.limit(0), "body").count() == 0


def _near(names, column):
    """One substituted last letter counts as near in this test."""
    return names.sparkSession.createDataFrame(
        [(a, b) for a, b in itertools.combinations(sorted(r[0] for r in names.collect()), 2) if a[:-1] == b[:-1]],
        "a string, b string")


def _link(members, persons):
    def level(m, p):
        name = lambda a, b: 0 if a == b else 1 if a[:-1] == b[:-1] else 2
        year = 3 if m[3] is None or p[3] is None else min(abs(m[3] - p[3]), 2)
        role = 2 if m[4] is None else 0 if p[4] in (m[4], "both") else 1
        return name(m[1], p[1]), name(m[2], p[2]), year, role

    pairs = {(m[0], p[0]): level(m, p) for m in members for p in persons if m[2][:-1] == p[2][:-1]}
    probability = {k: 0.9 if v[:2] == (0, 0) else 0.01 for k, v in pairs.items()}
    while True:
        share = sum(probability.values()) / len(pairs)
        match, other = defaultdict(float), defaultdict(float)
        for k, levels in pairs.items():
            for at in enumerate(levels):
                match[at] += probability[k] / (share * len(pairs))
                other[at] += (1 - probability[k]) / ((1 - share) * len(pairs))
        new = {}
        for k, levels in pairs.items():
            a, b = share, 1 - share
            for at in enumerate(levels):
                a, b = a * match[at], b * other[at]
            new[k] = a / (a + b)
        change = max(abs(new[k] - probability[k]) for k in pairs)
        probability = new
        if change <= 1e-9:
            return pairs, probability


@pytest.mark.parametrize("seed", [1, 2])
def test_links_equal_all_pairs(spark, seed):
    # made-up people
    rng = random.Random(seed)
    persons = [(i, rng.choice(["ana", "bob", "cyd", "dan", "eve"]), rng.choice(["kim", "lee", "moe"]),
                rng.choice([None, *range(1990, 2000)]), rng.choice(["actor", "director", "both"])) for i in range(40)]
    members = []
    for i in range(20):
        _, first, last, year, role = rng.choice(persons)
        members.append((i, first[:-1] + "x" if rng.random() < 0.2 else first, last[:-1] + "x" if rng.random() < 0.1 else last,
                        year, rng.choice([None, "actor", "director"]) if role == "both" else role))
    members.append((99, "ana", "unlisted", 1990, "actor"))
    schema = "id long, first string, last string, year int, role string"
    got = {r.id: r for r in link_people(spark.createDataFrame(members, schema), spark.createDataFrame(persons, schema),
                                        _near).collect()}
    pairs, probability = _link(members, persons)
    assert len(got) == len(members) and got[99].person_id is None and got[99].match_probability is None
    for m in members[:-1]:
        mine = {p: q for (i, p), q in probability.items() if i == m[0]}
        assert got[m[0]].match_probability == pytest.approx(max(mine.values()), abs=1e-6)
        assert got[m[0]].person_id == min(p for p, q in mine.items() if q > max(mine.values()) - 1e-9)


def test_guild_members_are_found(spark, sf001):
    found = people.link_guild_members(spark, sf001)
    members = spark.read.parquet(f"{sf001}/guild_members.parquet")
    assert found.columns == ["member_id", "person_id", "match_probability"]
    assert found.count() == members.count()


def test_shared_actors(spark, sf001):
    m = catalogue_model(spark, sf001)
    cast, places = defaultdict(set), defaultdict(set)
    for r in linked(m, "casting").collect():
        cast[r.show_id].add(r.actor)
    for r in linked(m, "countries").collect():
        places[r.country] |= cast[r.show_id]
    want = {}
    for a, b in itertools.combinations(sorted(places), 2):
        if places[a] & places[b]:
            want[a, b, None] = len(places[a] & places[b])
            want.update({(a, b, c): len(places[a] & places[b] & places[c]) for c in places
                         if c > b and places[a] & places[b] & places[c]})
    assert {tuple(r)[:3]: r[3] for r in approx.approx_shared_actors(spark, sf001).collect()} == want
