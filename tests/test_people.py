"""Credit lookups, name keys, misspelling pairs and the stage chain."""

from __future__ import annotations

import itertools
import os

import pytest

from reelhouse.functions.names import key_of
from reelhouse.plans import duckdb_sql, people
from tests.support import assert_same

CASES = [
    (people.credit_registry_lookup, duckdb_sql.CREDIT_REGISTRY_LOOKUP),
    (people.unmatched_credit_counts, duckdb_sql.UNMATCHED_CREDIT_COUNTS),
    (people.resolve_credits_to_registry, duckdb_sql.RESOLVE_CREDITS_TO_REGISTRY),
    (people.name_variant_clusters, duckdb_sql.NAME_VARIANT_CLUSTERS),
    (people.near_duplicate_titles, duckdb_sql.NEAR_DUPLICATE_TITLES),
    (people.cleaning_stage_chain, duckdb_sql.CLEANING_STAGE_CHAIN),
]


def _folders(root):
    return [os.path.join(root, n) for n in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, n))]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, query, sql):
    for folder in _folders(data_root):
        assert_same(query(spark, folder), folder, sql)


def _osa(a, b):
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[len(a)][len(b)]


def test_one_edit_pairs_brute_force(spark):
    names = ["Ann", "ann", "Anne", "Nan", "Ana", "Anna", "Ann Lee", "Ann  Lee", "Bo", "Ob", "B",
             "", "Zoë", "Zoë", "Kasa", "Kaas", "Ksaa"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {tuple(r) for r in people.one_edit_pairs(df).collect()}
    uniq = sorted(set(names))
    want = {(a, b) for a, b in itertools.combinations(uniq, 2) if _osa(a, b) == 1}
    assert got == {(min(a, b), max(a, b)) for a, b in want}


def test_fuzzy_pairs_against_brute_force(spark, sf001):
    from reelhouse.plans.model import catalogue_model
    m = catalogue_model(spark, sf001)
    names = sorted({r[0] for r in m["directors"].collect()} | {r[0] for r in m["casting"].collect()})
    want = {(a, b) for a, b in itertools.combinations(names, 2) if _osa(a, b) == 1}
    got = {tuple(r) for r in people.fuzzy_name_pairs(spark, sf001).collect()}
    assert got == want


def test_name_key():
    assert key_of("  Zo\u00e9   LEE ") == "zo\u00e9 lee"
    assert key_of("Ann  Lee") == key_of("ann lee")


def test_stages_alone_and_chained(spark):
    from pyspark.ml import Pipeline
    from reelhouse.operators.stages import BridgeLookup, TrimStringColumns
    # made-up rows for the test
    raw = spark.createDataFrame([(" s1 ", " Ann, Bo ,, "), ("s2", None), ("s3", "Cy")],
                                "show_id string, cast string")
    dim = spark.createDataFrame([("Ann", "dt000000"), ("Bo", "dt000001")], "actor string, actor_id string")
    trimmed = TrimStringColumns().transform(raw)
    assert [r.show_id for r in trimmed.collect()] == ["s1", "s2", "s3"]
    only_cast = TrimStringColumns(inputCols=["cast"]).transform(raw)
    assert only_cast.first().show_id == " s1 "
    lookup = BridgeLookup(dim, listCol="cast", valueCol="actor", idCol="actor_id")
    out = Pipeline(stages=[TrimStringColumns(), lookup]).fit(raw).transform(raw)
    assert sorted(map(tuple, out.collect())) == [("s1", "Ann", "dt000000"), ("s1", "Bo", "dt000001"),
                                                 ("s3", "Cy", None)]
    assert BridgeLookup.unmatched(out, "actor_id") == 1
