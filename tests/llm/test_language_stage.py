"""Decisions of the language stage on documents that don't fit their label or any language."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm.language import fit_languages, least_scores, with_language


def test_language_stage_corrects_labels_and_drops_other_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    # made up for the test: random letters, a text in a language without labels, and a wrong label
    noise = "".join(np.random.default_rng(4).choice(list("abcdefghijklmnopqrstuvwxyz    "), 2000))
    polish = "Wczoraj wieczorem przyszliśmy późno do domu, bo pociąg znowu się spóźnił."
    german = docs.where("lang = 'de' and n_chars > 500").orderBy("doc_id").first()
    added = spark.createDataFrame([(-1, noise, "en"), (-2, polish, "fr"), (-3, german.text, "en"), (-4, german.text, None)],
                                  "doc_id long, text string, lang string")
    both = docs.unionByName(added.withColumns({"source": F.lit("s"), "n_chars": F.length("text").cast("bigint")}))
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, both, sf01).collect()}
    want = {r.doc_id: r.lang for r in docs.collect()}
    assert got == want | {-3: "de", -4: "de"}


def test_least_scores_count_every_labelled_text(spark):
    # made up for the test: 6,000 texts of two invented languages with words of the other one
    rng = np.random.default_rng(5)
    words = [["".join(rng.choice(list(letters), 5)) for _ in range(300)] for letters in ("abcdefgh", "mnopqrst")]
    rows = []
    for i in range(6_000):
        own, other = words[i % 2], words[1 - i % 2]
        rows.append((" ".join([*rng.choice(own, 30), *rng.choice(other, rng.integers(0, 25))]), "xy"[i % 2]))
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(docs)
    scores = {"x": [], "y": []}
    for r in with_language(docs, model).where("lang = lang_pred").collect():
        scores[r.lang].append(r.score)
    want = {lang: sorted(found)[math.ceil(0.05 * len(found)) - 1] / 2 for lang, found in scores.items()}
    assert least_scores(docs, model) == want
