"""Document quality from supervised subword embeddings.

Words, character n-grams and repetitions of words are hashed to learned
vectors.  A document is the mean of its vectors per kind, added up; a
softmax layer turns it into the probability of each class.  Vectors and layer
are trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelhouse.llm.arrow_text import annotate, bound_batches, mix64, slices, word_hashes

#: labelled documents that a model is fitted on, about; they are chosen by a hash of their text
SAMPLE = 4_000
BUCKETS = 1 << 16
DIMENSIONS = 8
NGRAM_BYTES = (3, 5)
EPOCHS, RATE = 5, 0.5
KINDS = 3


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per kind (words, character n-grams, repetitions): buckets, and where each text's begin."""
    mask = np.uint64(BUCKETS - 1)
    words, first = word_hashes(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    out = [((words & mask).astype(np.int32), first)]

    grams, owners = [], []
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    for size in NGRAM_BYTES:
        n = len(data) - size + 1
        if n > 0:
            packed = np.full(n, size, np.uint64)
            for i in range(size):
                packed = packed << np.uint64(8) | data[i: i + n]
            whole = text[:n] == text[size - 1:]
            grams.append((mix64(packed[whole]) & mask).astype(np.int32))
            owners.append(text[:n][whole])
    grams, owners = np.concatenate([np.zeros(0, np.int32), *grams]), np.concatenate([np.zeros(0, np.int32), *owners])
    order = np.argsort(owners, kind="stable")
    out.append((grams[order], np.searchsorted(owners[order], np.arange(len(offsets)))))

    # how far back the same word stands, in powers of two; words not seen before share a bucket
    order = np.lexsort((words, owner))
    again = np.zeros(len(words), bool)
    again[1:] = (words[order][1:] == words[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    gap = np.zeros(len(words), np.uint64)
    gap[order[1:]] = np.where(again[1:], 1 + np.log2(np.maximum(np.diff(order), 1)).astype(np.uint64), 0)
    out.append(((mix64(gap + np.uint64(1 << 40)) & mask).astype(np.int32), first))
    return out


@dataclass
class QualityModel:
    """``weights`` holds the log odds that each bucket's vector adds per kind."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        odds = np.full(len(offsets) - 1, self.bias)
        for kind, (buckets, first) in enumerate(features(data, offsets)):
            counts = np.diff(first)
            full = np.flatnonzero(counts)
            if len(full):
                odds[full] += np.add.reduceat(self.weights[kind][buckets], first[:-1][full]) / counts[full]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer; an example is its ``(buckets, shares)`` over all kinds."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / DIMENSIONS, (KINDS * BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 1 / DIMENSIONS, (DIMENSIONS, 2))
    base = np.log((np.bincount(labels, minlength=2) + 1) / (len(labels) + 2))
    steps, total = 0, max(1, EPOCHS * len(examples))
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            rate = RATE * (1 - steps / total)
            steps += 1
            buckets, shares = examples[i]
            hidden = shares @ vectors[buckets]
            odds = hidden @ layer + base
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            back = layer @ wrong
            layer -= rate * np.outer(hidden, wrong)
            base -= 0.1 * rate * wrong
            vectors[buckets] -= shares[:, None] * (rate * back).astype(np.float32)
    weights = (vectors @ (layer[:, 1] - layer[:, 0])).reshape(KINDS, BUCKETS)
    return QualityModel(weights, float(base[1] - base[0]))


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                sample: int = SAMPLE) -> QualityModel:
    """A model of ``label_col`` (0 or 1), learned from about ``sample`` whole labelled texts.

    Rows with a null label are left out; null texts count as empty.  Without
    any labelled row every text scores 0.5.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(f"`{label_col}`").isin(0, 1)).select(
        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), F.col(f"`{label_col}`").cast("int").alias("label"))
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def extract(batches):
        for batch in batches:
            ids, shares = [], []
            for _, data, offsets in slices(batch.column("text")):
                kinds = features(data, offsets)
                for k in range(len(offsets) - 1):
                    found = [np.unique(b[f[k]: f[k + 1]], return_counts=True) for b, f in kinds]
                    ids.append(np.concatenate([b + kind * BUCKETS for kind, (b, _) in enumerate(found)]).astype(np.int32))
                    shares.append(np.concatenate([n / max(1, n.sum()) for _, n in found]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([x.tobytes() for x in shares], pa.binary()),
                 batch.column("label")], ["ids", "shares", "label"])

    # bounded by the sample; sorted, so that the order of tasks doesn't matter
    found = chosen.mapInArrow(extract, "ids binary, shares binary, label int").toPandas().sort_values(["ids", "label"])
    examples = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b in zip(found["ids"], found["shares"])]
    if not examples:
        return QualityModel(np.zeros((KINDS, BUCKETS)), 0.0)
    return train(examples, found["label"].to_numpy())


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_name: str = "score") -> DataFrame:
    """``docs`` plus the probability that each whole text has label 1.

    Null and empty texts get the model's base rate.  Other rows and columns
    pass through.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        parts = [known.value.score(data, offsets) for _, data, offsets in slices(texts)]
        return [pa.array(np.concatenate([np.zeros(0), *parts]))]

    return annotate(docs, text_col, StructType([StructField(score_name, DoubleType())]), score)
