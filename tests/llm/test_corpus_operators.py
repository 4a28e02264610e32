"""Corpus operators against brute-force versions, on given tables and on small rows built here."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm import jobs, near_duplicates as near_duplicates_module, secret_scan, token_counts
from reelhouse.llm.decontamination import with_leaks
from reelhouse.llm.html_text import LABELLED_BLOCKS, main_text, train_tree
from reelhouse.llm.language import fit_languages, with_language
from reelhouse.llm.near_duplicates import drop_near_duplicates, near_duplicates
from reelhouse.llm.quality import fit_quality, with_quality
from reelhouse.llm.source_mix import mix_sources, source_targets
from reelhouse.llm.token_counts import count_tokens
from reelhouse.llm.url_filter import judge_urls
from reelhouse.llm.vector_duplicates import near_vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def odd_docs(spark):
    """Nulls in every column, blank, very long and repeated texts, and a column named like internal ones."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [(1, None, None, None, None, "a"), (2, "", "en", "s", 0, "b"), (3, " \n\t ", "en", "s", 3, None),
            (4, "one two", "en", "s", 7, "d"), (4, "one two", "en", "s", 7, "d"), (None, "one TWO", "en", None, 7, "e"),
            (5, long, "en", "t", len(long), "f"), (6, long + " end", "de", "t", None, "g"), (7, "***", None, "t", 3, "h")]
    return spark.createDataFrame(rows, DOCS)


def components_by_force(sets, linked):
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            if linked(sets[i], sets[j]):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(sets))]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").orderBy("doc_id").toPandas()
    sets = [shingles(t) for t in docs["text"]]
    owners = collections.defaultdict(list)
    near = set()
    for i, s in enumerate(sets):
        for j, n in collections.Counter(j for x in s for j in owners[x]).items():
            if 100 * n >= 85 * (len(s) + len(sets[j]) - n):
                near.add((i, j))
        for x in s:
            owners[x].append(i)
    root = components_by_force(list(range(len(sets))), lambda i, j: (i, j) in near)
    want = {(int(docs.doc_id[i]), len(sets[i]), int(docs.doc_id[r])) for i, r in enumerate(root)}
    got = jobs.near_duplicate_documents(spark, sf01).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_docs(spark)
    found = near_duplicates(docs).collect()
    by_id = collections.defaultdict(set)
    for r in found:
        by_id[r.doc_id].add((r.n_shingles, r.component_id))
    assert len(found) == docs.count()
    assert by_id[1] == {(0, 1)} and by_id[3] == {(0, 3)} and by_id[4] == {(1, 4)} and by_id[None] == {(1, 4)}
    assert {c for _, c in by_id[6]} == {5}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 7]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_among_documents_of_frequent_passages(spark, monkeypatch):
    """Nodes stay large here, since every document shares passages with most others."""
    monkeypatch.setattr(near_duplicates_module, "NODE_SIZE", 2)
    rng = np.random.default_rng(5)
    passages = [" ".join(f"w{n}" for n in rng.integers(0, 10**6, 40)) for _ in range(20)]
    rows = []
    for i in range(200):
        text = [passages[k] for k in rng.permutation(20)[:10]]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join([*text[:9], *(f"n{i}x{k}" for k in range(40))]))]
    sets = [shingles(t) for _, t in rows]
    root = components_by_force(sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(set(root)) <= 200 and [got[i] for i in range(400)] == root


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * 0.12).tolist() for i in range(300)]
    vectors += [vectors[0]] * 3 + [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], []]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    good = np.array(vectors[:303])
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = components_by_force(list(range(303)), lambda i, j: near[i, j])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(rows).collect()}
    want = {i: (int(near[i].sum()) - 1, root[i], root[i] == i) for i in range(303)}
    assert sum(got[i][0] for i in want) >= 0.97 * sum(w[0] for w in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert np.mean([got[i][1:] == want[i][1:] for i in want]) > 0.97
    assert all(got[i] == (0, i, True) for i in range(303, 308))


def test_leaks_in_any_order_and_clean_documents(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards boil quartz for a jovial vexed king"
    words = item.split()
    moved = " ".join(words[10:] + ["and", "then"] + words[:10])
    rows = [(1, f"before, {item.upper()}! after", None), (2, moved, None), (3, " ".join(words[:6]), None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, ""), (6, "too short")], "item_id long, text string")
    got = {r.doc_id: r.leaks for r in with_leaks(docs, benchmark).collect()}
    assert {k: [x.item_id for x in v] for k, v in got.items()} == {1: [9], 2: [9], 3: [], 4: [], 5: []}
    assert sorted((t.item_word, t.words) for t in got[2][0].tiles) == [(0, 10), (10, 9)]
    assert with_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_planted_benchmark_items_are_found(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").toPandas()
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").toPandas()
    plain = [" ".join(re.findall(r"\w+", t.lower())) for t in docs["text"]]
    want = {(d, i) for d, text in zip(docs.doc_id, plain) for i, t in zip(items.item_id, items.text)
            if " ".join(re.findall(r"\w+", t.lower())) in text}
    got = {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, sf01).collect()}
    assert want and got == want


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["a<|endoftext|>b  <|endoftext|>", "  \n\n x\t\ty ", "it's I'LL ''s 2½", "", None, "日本語 🙂🙂 नमस्ते", "the " * 5000]
    docs = spark.createDataFrame([(i % 5, t) for i, t in enumerate(texts)], "doc_id int, text string")
    encoder = Tokenizer.from_file(path)
    want = sorted((i % 5, len((t or "").encode()), len(encoder.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts))
    assert sorted(tuple(r) for r in count_tokens(docs, path).collect()) == want
    assert count_tokens(docs.limit(0), path).count() == 0


def test_token_counts_move_no_rows(spark, sf01, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    encoder = Tokenizer.from_file(path)
    want = {r.doc_id: len(encoder.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    for remembered in (token_counts.REMEMBERED_BYTES, 50_000):  # the second is forgotten again and again
        monkeypatch.setattr(token_counts, "REMEMBERED_BYTES", remembered)
        monkeypatch.setattr(token_counts, "ENCODED_AT_ONCE", 7)
        counted = count_tokens(docs, path)
        assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
        assert sorted(counted.inputFiles()) == sorted(docs.inputFiles())  # not a stored copy
        assert {r.doc_id: r.n_tokens for r in counted.collect()} == want


def test_source_targets_and_mix(spark, sf01):
    assert source_targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert source_targets([10, 100, 0], [5, 2, 1]) == [30.0, 80.0, 0.0]
    rows = jobs.source_mix(spark, sf01).toPandas()
    assert len(rows) == 1000 and (rows["taken"] <= 3 * rows["size"]).all()
    per_source = rows.groupby(["source_size", "target"]).agg(taken=("taken", "sum"), largest=("size", "max")).reset_index()
    assert ((per_source["taken"] - per_source["target"]).abs() <= 2 * per_source["largest"]).all()
    assert per_source["target"].sum() == pytest.approx(rows["size"].sum())
    again = jobs.source_mix(spark, sf01).toPandas()
    assert rows.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    docs = odd_docs(spark)
    assert mix_sources(docs).columns == docs.columns and mix_sources(docs.limit(0)).count() == 0


def test_quality_and_language_on_held_out_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = jobs.document_quality(spark, sf01).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.9
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = jobs.document_language(spark, sf01).join(docs, "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    odd = odd_docs(spark)
    langs = {r.doc_id: (r.lang_pred, r.score) for r in with_language(odd, fit_languages(docs)).collect()}
    assert langs[1] == langs[2] == langs[3] == langs[7] == ("und", 0.0)
    assert {r.lang_pred for r in with_language(odd, fit_languages(docs.limit(0))).collect()} == {"und"}
    empty = fit_quality(odd.limit(0).withColumn("quality", F.lit(1)))
    assert {r.score for r in with_quality(odd, empty).collect()} == {0.5}


def test_url_rules(spark, sf01):
    urls = ["http://A.Example.NET/en/x?y", "https://example.net/de/", "http://example.com/de/1#/en/", "x://notexample.com/de/",
            "http://w.org/fr/", "http://w.org?/fr/", "http://foo.net", None, "", "no scheme.net/"]
    rules = spark.createDataFrame(list(jobs.URL_RULES), "host string, path string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == [("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), (None, "allow"),
                   ("org/fr/", "allow"), *[(None, "allow")] * 5]
    # every host of the pages listed: the cascade must tell them from all longer and shorter keys
    pages = spark.read.parquet(f"{sf01}/pages.parquet").select("page_id", "url")
    hosts = judge_urls(pages, rules.limit(0)).select("host").distinct().where("crc32(host) % 2 = 0")
    judged = judge_urls(pages, hosts.withColumns({"path": F.lit("/"), "verdict": F.lit("block")})).where("path != ''").collect()
    listed = {r.host for r in hosts.collect()}
    assert all((r.verdict == "block") == any(r.host == h or r.host.endswith("." + h) for h in listed) for r in judged)


def test_known_secrets_equal_regular_expressions(spark, sf01):
    assign = re.compile(secret_scan.ASSIGN, re.ASCII)

    def known(text):
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    # made-up credentials
    texts = ["é password: hunter22 🙂 token=abc secret= token: abcdefg", "AKIA" + "Z9" * 8 + " AKIAshort " + "0af" * 9, None, ""]
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = secret_scan.with_secrets(docs).collect()
    assert all([tuple(s) for s in r.secrets if s.kind < 3] == known(r.text or "") for r in rows)
    assert sum(len(r.secrets) for r in rows) > 10


def test_random_strings_are_reported_and_masked(spark):
    rng = np.random.default_rng(1)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    keys = ["".join(rng.choice(letters, 40)) for _ in range(30)]  # made up for the test
    plain = [f"holiday-pictures-from-the-seaside-{1990 + i}" for i in range(30)] + ["abcdefghijklmnopqrstuvwxyz0123456789"]
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + plain)], "doc_id int, text string")
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert sum(masked[i] == "see [secret] here" for i in range(30)) >= 27
    assert all(masked[30 + i] == f"see {t} here" for i, t in enumerate(plain))


def test_long_random_strings_are_reported(spark):
    """Random base64 strings, made up for the test, and ordinary names of the same lengths."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rng = np.random.default_rng(12)
    words = "river house Garden winter story Bridge school water 12 7 2020".split()
    rows = [(n, signs, "".join(rng.choice(list(letters + signs), n))) for n in (40, 300, 1000, 3000, 6000) for signs in ("+/", "-_") for _ in range(20)]
    rows += [(n, "plain", "-".join(rng.choice(words, n // 5))) for n in (40, 300, 1000, 3000, 6000) for _ in range(20)]
    docs = spark.createDataFrame([(n, signs, f"see {text} here") for n, signs, text in rows], "n int, signs string, text string")
    found = secret_scan.with_secrets(docs).groupBy("n", "signs").agg(F.sum(F.exists("secrets", lambda s: s["kind"] == 3).cast("int")).alias("found"))
    assert all(r.found == 0 if r.signs == "plain" else r.found >= 18 for r in found.collect()), found.collect()


def test_secrets_after_a_very_long_string(spark):
    """A picture embedded in a text as one string of 300,000 characters, and a credential; both made up for the test."""
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
    text = f"see {''.join(np.random.default_rng(2).choice(letters, 300_000))} token=abcdef1"
    found = secret_scan.with_secrets(spark.createDataFrame([(text,)], "text string")).first().secrets
    assert (300_005, 0, 300_018) in [tuple(s) for s in found]


def test_main_text_leaves_page_furniture_out():
    table = np.array(LABELLED_BLOCKS, float)
    tree = train_tree(table[:, :-1], table[:, -1])
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
      <header><a href="/">Site</a></header><nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav>
      <div class="cookie-notice">We use cookies</div><article><header><h1>Head &amp; tail</h1></header>
      <p>First\n  <b>bold</b> line.<p>x &lt; y<script>var t="</p>";</script></p><div class="ad">Buy</div>
      <form><input value="1">Sign up</form><p>Last&nbsp;one.</p><section id="comments"><p>Nice read, thank you</p></section>
      </article><aside>More</aside><footer>&copy; Site</footer></body></html>"""
    assert main_text([page, None, "", "<p"], tree) == ["Head & tail\nFirst bold line.\nx < y\nLast one.", "", "", ""]


def test_article_of_every_page(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").toPandas().set_index("page_id")["html"]
    import html

    for r in jobs.page_main_text(spark, sf01).collect():
        page = pages[r.page_id]
        article = page[page.index("<article>"): page.index("</article>")].replace("<br>", " ")
        blocks = (" ".join(html.unescape(re.sub("<[^>]+>", "", b)).split()) for b in re.split("</?(?:p|h1|article)>", article))
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)


def test_pipeline_stages_on_odd_rows(spark, sf01):
    docs = odd_docs(spark)
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            out = stage(spark, rows, sf01)
            assert out.columns == docs.columns, name
            n = out.count()
            assert n or rows is not docs, name
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, sf01).collect()} == {4, None, 5, 6}


def test_pipeline(spark, sf01):
    out = corpus_pipeline.run(spark, sf01)
    leaks = jobs.benchmark_leaks(spark, sf01).select("doc_id").distinct()
    assert out.count() > 500 and out.join(leaks, "doc_id").count() == 0
    assert out.where(F.col("text").rlike(secret_scan.HEX)).count() == 0
