"""Graph, sketch, similarity and classifier jobs against brute-force computations."""

from __future__ import annotations

import inspect
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import graph, naive_bayes, similarity
from reelhouse.operators.graph import connected_components, distances_from
from reelhouse.plans import approx
from reelhouse.plans.business import movie_minutes
from reelhouse.plans.model import build_fact_shows, catalogue_model
from reelhouse.session import cut_lineage


@pytest.fixture(scope="module")
def model_rows(spark, sf001):
    m = catalogue_model(spark, sf001)
    members = [(r.actor, r.show_id) for r in
               m["rt_show_casting"].join(m["casting"], "actor_id").select("actor", "show_id").collect()]
    return m, members


def _components(members):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_show = defaultdict(list)
    for a, s in members:
        by_show[s].append(a)
        find(a)
    for actors in by_show.values():
        for a in actors[1:]:
            ra, rb = find(actors[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_components_match_union_find(spark, sf001, model_rows):
    _, members = model_rows
    got = dict(approx.costar_components(spark, sf001).collect())
    assert got == _components(members)


def test_components_on_a_chain(spark):
    rows = [("d", "s1"), ("c", "s1"), ("c", "s2"), ("b", "s2"), ("b", "s3"), ("a", "s3"), ("z", "s9")]
    df = spark.createDataFrame(rows, "n string, g string")
    nodes = spark.createDataFrame([("a",), ("lonely",)], "n string")
    got = dict(connected_components(df, "n", "g", nodes=nodes).collect())
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "z": "z", "lonely": "lonely"}


def test_distances_match_bfs(spark, sf001, model_rows):
    _, members = model_rows
    by_show, by_actor = defaultdict(set), defaultdict(set)
    for a, s in members:
        by_show[s].add(a)
        by_actor[a].add(s)
    src = approx.SOURCE_ACTOR
    want = {}
    if src in by_actor:
        want, frontier = {src: 0}, [src]
        while frontier:
            nxt = []
            for a in frontier:
                for s in by_actor[a]:
                    for b in by_show[s]:
                        if b not in want:
                            want[b] = want[a] + 1
                            nxt.append(b)
            frontier = nxt
    got = dict(approx.costar_distance_from_actor(spark, sf001).collect())
    assert got == want
    df = spark.createDataFrame(members, "actor string, show_id string")
    assert distances_from(df, "actor", "show_id", "nobody at all").count() == 0


def test_distinct_estimate_within_five_percent(spark, sf001, model_rows):
    m, _ = model_rows
    from reelhouse.plans.business import linked
    exact = dict(linked(m, "countries").join(m["rt_show_casting"], "show_id")
                 .groupBy("country").agg(F.count_distinct("actor_id")).collect())
    got = dict(approx.approx_distinct_actors_per_country(spark, sf001).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_quantiles_within_rank_error(spark, sf001, model_rows):
    m, _ = model_rows
    values = defaultdict(list)
    for r in movie_minutes(m).where(F.col("minutes").isNotNull()).select("rating", "minutes").collect():
        values[r.rating].append(r.minutes)
    for r in approx.approx_duration_quantiles_by_rating(spark, sf001).collect():
        xs = sorted(values[r.rating])
        n = len(xs)
        for p, got in ((0.5, r.p50_minutes), (0.9, r.p90_minutes)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_bounds(spark, sf001, model_rows):
    m, _ = model_rows
    counts = Counter(r.actor_id for r in m["rt_show_casting"].collect())
    n = sum(counts.values())
    got = dict(approx.approx_heavy_hitter_actors(spark, sf001).collect())
    for a, c in counts.items():
        if c >= 0.001 * n:
            assert a in got
        if c < 0.0005 * n:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.0005 * n


def _words(text):
    return {w for w in re.split(r"[^\w]+|_", text.lower()) if w}


def test_similar_pairs_brute_force(spark):
    # made-up descriptions for the test
    base = "a quiet town hides a secret that one family must face before winter ends"
    texts = {"s1": base, "s2": base + " now", "s3": base.replace("quiet", "silent"),
             "s4": "completely different words here", "s5": base, "s6": ""}
    df = spark.createDataFrame(list(texts.items()), "id string, text string")
    got = {(r.a, r.b): r.similarity for r in similarity.similar_pairs(df, "id", "text", 0.8).collect()}
    ids = sorted(texts)
    want = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            wa, wb = _words(texts[a]), _words(texts[b])
            if wa and wb and len(wa & wb) / len(wa | wb) >= 0.8:
                want[(a, b)] = len(wa & wb) / len(wa | wb)
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_near_duplicate_descriptions_brute_force(spark, sf001):
    shows = build_fact_shows(spark, sf001).select("show_id", "description").collect()
    best = {}
    for i, x in enumerate(shows):
        for y in shows[i + 1:]:
            if x.show_id == y.show_id:
                continue
            wa, wb = _words(x.description), _words(y.description)
            if wa and wb:
                j = len(wa & wb) / len(wa | wb)
                key = tuple(sorted((x.show_id, y.show_id)))
                best[key] = max(best.get(key, 0), j)
    got = {(r.show_a, r.show_b): r.similarity_estimate
           for r in approx.approx_near_duplicate_descriptions(spark, sf001).collect()}
    for k, j in best.items():
        if j >= 0.9:
            assert k in got
        if j < 0.7:
            assert k not in got
    for k, est in got.items():
        assert abs(est - best[k]) <= 0.1


def _python_nb(train, test):
    docs = Counter(lbl for _, lbl in train)
    n = len(train)
    wc = defaultdict(Counter)
    for words, lbl in train:
        wc[lbl].update(words)
    vocab = {w for words, _ in train for w in words}
    v = len(vocab)
    out = []
    for words in test:
        best = None
        for lbl in sorted(docs):
            total = sum(wc[lbl].values())
            s = math.log(docs[lbl] / n) + sum(
                math.log((wc[lbl][w] + 1) / (total + v)) for w in words if w in vocab)
            if best is None or s > best[0] + 1e-9:
                best = (s, lbl)
        out.append(best[1])
    return out


def test_naive_bayes_matches_python(spark):
    # made-up training texts for the test
    train = [(["dark", "night", "fear"], "Horror"), (["night", "ghost"], "Horror"),
             (["love", "summer"], "Romance"), (["love", "night", "kiss"], "Romance"),
             (["goal", "team"], "Sports"), (["team", "win", "love"], "Sports")]
    test = [["night", "fear"], ["love"], ["team", "night"], ["unknown"], [], ["kiss", "ghost", "ghost"]]
    tr = spark.createDataFrame(train, "words array<string>, label string")
    te = spark.createDataFrame([(i, w) for i, w in enumerate(test)], "id int, words array<string>")
    model = naive_bayes.train(tr, "words", "label")
    got = dict(naive_bayes.predict(model, te, "id", "words").collect())
    assert [got[i] for i in range(len(test))] == _python_nb(train, test)


def test_genre_model_matches_python(spark, sf001):
    from reelhouse.operators.modeling import clean_records, fact_rows
    from reelhouse.functions.text import split_tokens
    from reelhouse.plans.records import raw_records
    kept = clean_records(raw_records(spark, sf001))
    rows = (fact_rows(kept, {"label": F.element_at(split_tokens("listed_in"), 1)})
            .select("show_id", similarity.word_list(F.col("description")).alias("words"), "label")
            .where(F.col("label").isNotNull()).distinct().collect())
    parity = [int(re.search(r"[0-9]+", r.show_id).group(0)) % 2 for r in rows]
    train = [(list(r.words), r.label) for r, p in zip(rows, parity) if p == 0]
    test = [r for r, p in zip(rows, parity) if p == 1]
    want = sorted(zip([r.show_id for r in test], [r.label for r in test],
                      _python_nb(train, [list(r.words) for r in test])))
    got = sorted(tuple(r) for r in approx.genre_from_description(spark, sf001).collect())
    assert got == want


def test_texts_of_common_words_are_no_candidates(spark):
    """Unrelated texts that share their commonest words rarely agree on a band."""
    # made up for the test: 4,000 texts of 20 words, frequent ones first
    rng = np.random.default_rng(3)
    weights = 1 / np.arange(1, 401)
    texts = [sorted({int(x) for x in rng.choice(400, 25, p=weights / weights.sum())}) for _ in range(4_000)]
    sets = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc long, w array<long>")
    defaults = inspect.signature(similarity.similar_pairs).parameters
    keys = similarity._band_keys(sets, defaults["bands"].default, defaults["rows"].default).groupBy("k").count()
    by_chance = keys.selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert by_chance < len(texts)


def test_frequent_words_are_spread_over_parts(spark, monkeypatch):
    """Each part of the documents gets the counts of a word once, however many of them have it."""
    rng = np.random.default_rng(5)
    # made up for the test: every text has the word "the"
    texts = [["the", *(f"w{i}" for i in rng.integers(0, 30, 6))] for _ in range(600)]
    train = [(t, f"c{sum(map(len, t)) % 7}") for t in texts[:300]]
    tr = spark.createDataFrame(train, "words array<string>, label string")
    te = spark.createDataFrame(list(enumerate(texts[300:])), "id int, words array<string>")
    monkeypatch.setattr(naive_bayes, "_PART", 50)
    found = naive_bayes.predict(naive_bayes.train(tr, "words", "label"), te, "id", "words")
    got = dict(found.collect())
    assert [got[i] for i in range(300)] == _python_nb(train, texts[300:])
    # no join has a row per text, word and class
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroup" in plan and plan.count("Join") == 1


def test_merging_chains_moves_few_edges(spark, monkeypatch):
    """All rounds together store a small multiple of the chain's edges, and one node per star."""
    stored = []

    def counted(df):
        stored.append(cut_lineage(df))
        return stored[-1]

    monkeypatch.setattr(graph, "cut_lineage", counted)
    n = 2_000
    chain = spark.range(n).selectExpr("id n", "explode(array(id, id + 1)) g")
    got, rounds = graph.components_and_rounds(chain, "n", "g")
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(n)} and rounds > 1
    assert sum(df.count() for df in stored) < 10 * n
    star = spark.range(n).selectExpr("id n", "0 g")
    got, rounds = graph.components_and_rounds(star, "n", "g")
    assert rounds == 1 and got.where("component = 0").count() == n
