"""Source divergence, vector clusters and toxicity against brute force and held-out labels."""

from __future__ import annotations

import collections
import hashlib
import math
import re

import numpy as np

from reelhouse.llm import jobs, source_divergence as divergence_module
from reelhouse.llm.centroids import cluster_vectors, nearest
from reelhouse.llm.source_divergence import source_divergence
from reelhouse.llm.toxicity import fit_toxicity, label_model, with_toxicity

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def divergence_by_force(docs, least, top):
    """``docs`` are (lang, source, text); all arithmetic in Python's integers."""
    docs = [tuple(v or "" for v in d) for d in docs]
    out = set()
    for lang in {d[0] for d in docs}:
        counts, documents = collections.defaultdict(collections.Counter), collections.Counter()
        for _, source, text in (d for d in docs if d[0] == lang):
            found = [t.translate(UPPER) for t in TERM.findall(text)]
            counts[source].update(found)
            documents.update(set(found))
        kept = [t for t, n in documents.items() if n >= least]
        whole = sum(counts.values(), collections.Counter())

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (of[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q, p = shares(whole), {s: shares(c) for s, c in counts.items()}
        for source in counts:
            pairs = [(-sum(abs(p[source][t] - p[s][t]) for t in kept), s.encode(), s) for s in counts if s != source]
            terms = [(q[t] - p[source][t], t.encode(), t) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -v, i + 1) for i, (v, _, item) in enumerate(items)}
    return out


def test_divergence_of_all_sources(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("lang", "source", "text").collect()
    got = [tuple(r) for r in jobs.source_term_divergence(spark, sf01).collect()]
    assert len(set(got)) == len(got) and set(got) == divergence_by_force(docs, 30, 50)


def test_divergence_of_odd_rows(spark, monkeypatch):
    """Nulls, a language without frequent terms, ties, repeated rows and a very long text; several blocks of terms."""
    monkeypatch.setattr(divergence_module, "CELLS", 20)
    rng = np.random.default_rng(4)
    words = ["Apfel", "birne", "Öl", "öl", "x", "日本", "zebra", "Zebra", *(f"wort{c}" for c in "abcdefghijkl")]
    rows = [("de", f"s{i % 5}", " ".join(rng.choice(words, 12)) + "!") for i in range(60)]
    rows += [(None, None, None), ("", "a", "only once"), ("de", "empty", None), ("de", "empty", None), ("de", "long", "birne-" * 200_000)]
    rows += [("en", "s", "one"), ("en", "t", "two")] + rows[:3]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "lang string, source string, text string, term string")
    for top in (2, 50):
        got = [tuple(r) for r in source_divergence(docs, least_documents=3, top=top).collect()]
        assert len(set(got)) == len(got) and set(got) == divergence_by_force(rows, 3, top)
    assert source_divergence(docs.limit(0)).count() == 0


def test_nearest_centroid_with_ties():
    rng = np.random.default_rng(0)
    vectors, centroids = rng.integers(-3, 4, (3000, 3)), rng.integers(-3, 4, (12, 3))
    centroids[7] = centroids[2]
    found, distance = nearest(vectors, centroids)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert (nearest(vectors, centroids[:1])[0] == 0).all()


def clusters_by_force(rows, size, k, rounds):
    """``rows`` are (id, vector); plain Python integers."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        own = assign()
        for j in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, own) if c == j]
            if members:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    sums = collections.Counter()
    for d, j in found:
        sums[j] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, j, d, sums[j], sum(sums.values()), digest[j]) for (i, _), (d, j) in zip(kept, found))


def test_clusters_of_all_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert sorted(tuple(r) for r in jobs.embedding_clusters(spark, sf001).collect()) == clusters_by_force(rows, 64, 8, 10)


def test_clusters_of_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(40)]
    rows += [(50, rows[0][1]), (51, rows[0][1]), (3, [1.0, 2.0, 3.0, 4.0]), (60, None), (61, []), (62, [1.0] * 5), (63, [1.0, None, 1.0, 1.0]),
             (64, [float("nan")] * 4), (65, [float("inf")] * 4), (66, [0.0] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    assert sorted(tuple(r) for r in cluster_vectors(table, size=4, clusters=5, rounds=4).collect()) == clusters_by_force(rows, 4, 5, 4)
    few = cluster_vectors(table.where("vec_id in (1, 2)"), size=4)
    assert sorted(r.distance for r in few.collect()) == [0, 0]
    assert cluster_vectors(table.limit(0), size=4).columns == few.columns and cluster_vectors(table.limit(0), size=4).count() == 0
    assert cluster_vectors(spark.createDataFrame([(None, [1.0] * 4), (None, None)], "vec_id long, embedding array<double>"), size=4).count() == 1


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    toxic = scored["toxic"] == 1
    assert scored["predicted"][toxic].mean() > 0.9 and scored["predicted"][~toxic].mean() < 0.01
    assert scored["score"].between(0, 1).all()


def test_label_model_finds_who_is_right():
    """Ten voters of known quality, three of which copy each other, and labels that are wrong now and then."""
    rng = np.random.default_rng(6)
    truth = rng.random(5000) < 0.2
    votes = np.where(truth[:, None], rng.random((5000, 8)) < 0.5, rng.random((5000, 8)) < [0.01] * 4 + [0.2] * 4)
    votes = np.column_stack([votes, votes[:, 7], votes[:, 7]])
    given = truth ^ (rng.random(5000) < 0.05)
    chance = label_model(np.column_stack([votes, given]), 0.2)
    assert ((chance > 0.5) == truth).mean() > max((given == truth).mean(), 0.97)


def test_toxicity_of_odd_rows(spark):
    rows = [(i, f"they called it {w if i % 4 == 0 else 'lovely'} by the sea on day {i}", int(i % 4 == 0), "x")
            for i, w in enumerate(["scum"] * 200)]  # made up for the test
    schema = "doc_id long, text string, toxic int, score string"
    labelled = spark.createDataFrame(rows + [(None, None, 0, None), (900, "", 0, None), (901, "no label", None, None), *rows[:9]], schema)
    odd = spark.createDataFrame([(1, None, 0, None), (2, "", 0, None), (None, "SCUM", 0, None), (4, "scum " + "sea " * 300_000, 0, None),
                                 (5, "scum scum scum", 0, None), (5, "scum scum scum", 0, None)], schema)
    scored = with_toxicity(odd, fit_toxicity(labelled, labelled)).collect()
    assert len(scored) == 6 and all(0 <= r.score <= 1 for r in scored)
    score = {r.doc_id: r.score for r in scored}
    assert score[5] > 0.7 > 0.5 > score[4] and score[1] == score[2] < 0.5
    assert {r.score for r in with_toxicity(odd, fit_toxicity(labelled, labelled.limit(0))).collect()} == {0.5}
    one_sided = fit_toxicity(labelled, labelled.where("toxic = 0"))
    assert all(r.score < 0.5 for r in with_toxicity(odd, one_sided).collect())
    assert with_toxicity(odd.limit(0), one_sided).count() == 0
