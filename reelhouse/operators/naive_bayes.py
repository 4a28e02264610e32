"""Multinomial naive Bayes as grouped counts, scored part by part.

Training is counting: documents per class (priors) and word occurrences per
(word, class).  Scoring a document against class c is

    log P(c) + sum_w n_w * log((count(w, c) + 1) / (total(c) + V))

over the document's words w in the training vocabulary (size V).  Split as
``log P(c) - L * log(total(c) + V) + sum_w n_w * log(count(w, c) + 1)``, with
L the document's in-vocabulary word count, the last sum only involves
classes that saw the word.  Documents are dealt into parts of bounded size,
and each part gets the counts of its own words once, so neither a frequent
word nor the sums of all classes pile up in one task.  A class that saw none
of the document's words scores ``log P(c) - L * log(total(c) + V)``.  The best
such class is one that no other beats in both terms at once; those few are
held as literals, so no document is paired with every class, however many
there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage

#: documents scored together, on average
_PART = 10_000
#: (word, class) counts added up at once
_SLICE = 1_000_000


def train(docs: DataFrame, words_col: str, label_col: str) -> dict:
    """Model: tables ``classes`` and ``words`` (each word's counts), and the ``unbeaten`` classes as a list."""
    counts = cut_lineage(docs.select(F.col(label_col).alias("label"), F.explode(words_col).alias("word"))
                         .groupBy("word", "label").agg(F.count(F.lit(1)).alias("count")))
    v = counts.select("word").distinct().count()
    priors = cut_lineage(docs.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("docs")))
    n = priors.agg(F.sum("docs")).first()[0] or 0
    totals = counts.groupBy("label").agg(F.sum("count").alias("total"))
    classes = cut_lineage(
        priors.join(totals, "label", "left")
        .select("label", (F.log(F.col("docs")) - F.log(F.lit(float(n)))).alias("log_prior"),
                F.log(F.coalesce("total", F.lit(0)) + F.lit(float(v))).alias("log_denominator")))
    seen = F.struct("label", F.log(F.col("count") + F.lit(1)).alias("log_count"), "log_prior", "log_denominator")
    words = (counts.join(classes, "label", "left").groupBy("word")
             .agg(F.collect_list(F.when(F.col("label").isNotNull(), seen)).alias("seen")))
    return {"classes": classes, "unbeaten": _unbeaten(classes), "words": cut_lineage(words)}


def _unbeaten(classes: DataFrame) -> list[tuple[str, float, float]]:
    """Classes ``(label, log_prior, log_denominator)`` that can be best without a matched word.

    One class is fetched per distinct prior.  Priors are document counts that
    add up to n, so there are at most sqrt(2 n) of them.
    """
    per_prior = classes.groupBy("log_prior").agg(
        F.min(F.struct("log_denominator", "label")).alias("least"),
        F.min(F.struct("label", "log_denominator")).alias("first")).collect()
    best = []
    for row in sorted(per_prior, key=lambda r: -r.log_prior):
        if not best:  # for a document without any known word only the prior counts, then the label
            best.append((row.first.label, row.log_prior, row.first.log_denominator))
            lowest = float("inf")
        if row.least.log_denominator < lowest:
            lowest = row.least.log_denominator
            best.append((row.least.label, row.log_prior, lowest))
    return sorted(set(best))


def _best_unmatched(classes, length):
    """(label, score) of the best class for a document with no matched words."""
    scored = F.array(*[F.struct(F.lit(p) - length * F.lit(d), F.lit(c)) for c, p, d in classes])
    scored = F.transform(scored, lambda s: F.struct(s["col1"].alias("score"), s["col2"].alias("label")))
    top = F.array_max(F.transform(scored, lambda s: s["score"]))
    first = F.filter(scored, lambda s: s["score"] == top)[0]
    return first["label"], first["score"]


def _best_matched(texts: pa.Table, known: pa.Table) -> pa.Table:
    """``(id, L, label, score)``: each text's best class among those that saw one of its words, NULL if none did.

    ``known`` has the model's rows of the words in ``texts``.
    """
    known = known.sort_by("word")  # sums are added in one order, whatever order rows come in
    ids = texts["id"].combine_chunks().dictionary_encode(null_encoding="encode")
    lists = texts["words"].combine_chunks()
    code = pc.index_in(lists.flatten(), value_set=known["word"].combine_chunks())
    found = code.is_valid().to_numpy(zero_copy_only=False)
    doc = ids.indices.to_numpy()[pc.list_parent_indices(lists).to_numpy()][found]
    length = np.bincount(doc, minlength=len(ids.dictionary))
    best_label, best_score = np.full(len(length), -1), np.full(len(length), -np.inf)

    seen = known["seen"].combine_chunks()
    sizes = seen.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    label, log_count, log_prior, log_denominator = seen.flatten().flatten()
    labels = label.unique()
    labels = labels.take(pc.sort_indices(labels))
    label = pc.index_in(label, value_set=labels).to_numpy()
    log_count = log_count.to_numpy()
    prior, denominator = np.zeros(len(labels)), np.zeros(len(labels))
    prior[label], denominator[label] = log_prior.to_numpy(), log_denominator.to_numpy()

    pairs, n = np.unique(doc.astype(np.int64) * max(len(known), 1) + code.drop_null().to_numpy(), return_counts=True)
    doc, word = np.divmod(pairs, max(len(known), 1))
    # slices end with a text
    reached = np.cumsum(sizes[word])
    last = np.flatnonzero(np.diff(doc, append=-1)) + 1
    at = 0
    while at < len(doc):
        limit = np.searchsorted(reached, (reached[at - 1] if at else 0) + _SLICE, "right")
        upto = last[max(np.searchsorted(last, limit, "right") - 1, np.searchsorted(last, at, "right"))]
        d, w, times = doc[at:upto], word[at:upto], n[at:upto]
        size = sizes[w]
        entry = np.arange(size.sum()) + np.repeat(starts[w] - np.cumsum(size) + size, size)
        key, place = np.unique(np.repeat(d, size) * len(labels) + label[entry], return_inverse=True)
        total = np.bincount(place, np.repeat(times, size) * log_count[entry], len(key))
        at = upto
        if len(key):
            d, c = np.divmod(key, len(labels))
            score = prior[c] - length[d] * denominator[c] + total
            np.maximum.at(best_score, d, score)
            top = np.flatnonzero(score == best_score[d])[::-1]  # the smallest label is written last
            best_label[d[top]] = c[top]
    none = best_label < 0
    return pa.table({"id": ids.dictionary, "L": pa.array(length, pa.int64()),
                     "label": labels.take(pa.array(best_label, pa.int64(), mask=none)),
                     "score": pa.array(best_score, mask=none)})


def predict(model: dict, docs: DataFrame, id_col: str, words_col: str) -> DataFrame:
    """``(id, predicted)``: the class of highest posterior, ties to the smaller label."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(words_col, F.array().cast("array<string>")).alias("words"))
    parts = texts.count() // _PART + 1
    texts = texts.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    used = texts.select("part", F.explode("words").alias("word")).distinct()
    known = used.join(model["words"], "word").select(F.col("part").alias("to"), "word", "seen")
    id_type, label_type = (df.schema[c].dataType.simpleString() for df, c in ((texts, "id"), (model["classes"], "label")))
    best = texts.groupBy("part").cogroup(known.groupBy("to")).applyInArrow(
        _best_matched, f"id {id_type}, L bigint, label {label_type}, score double")
    label, score = _best_unmatched(model["unbeaten"], F.col("L"))
    unmatched = F.col("label").isNull() | (score > F.col("score")) | ((score == F.col("score")) & (label < F.col("label")))
    return best.select("id", F.when(unmatched, label).otherwise(F.col("label")).alias("predicted"))
