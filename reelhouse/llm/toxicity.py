"""Toxic documents by weak supervision.

Many simple voters look at a labelled sample: words that are insults in some
language, terms that the sample's toxic texts share, patterns such as shouting,
and the given label itself, which may be wrong like any other vote.  A
generative label model estimates how often each voter is right and which
voters err together, and gives every text a probability.  A linear classifier
learns these probabilities from the texts, so that it also knows terms that
no voter has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from reelhouse.llm.arrow_text import PUNCTUATION, annotate, bound_batches, hash_spans, mix64, slices, text_bytes, word_bounds

#: labelled documents that a model is fitted on, at most
SAMPLE = 6_000
BUCKETS = 1 << 20
#: terms are whole words and their beginnings of so many bytes
BEGINNINGS = (4, 5, 6, 7)
#: a text has a term if it is one of this many words, or if the text is shorter
RARE = 500
#: words added to a text's length, so that one word doesn't decide on a short text
LEAST_WORDS = 15
#: voters made from the terms that toxic texts share, at most
MINED = 100
#: share of a term's texts that have another term too, from which the two are one voter
SAME = 0.8
#: share of toxic texts that are labelled so, at least, and share of the others that are, at most
TRUST, MISLABELLED = 0.9, 0.01
#: standard errors that tell a term of toxic texts from chance
CLEAR = 5.0
EM_ROUNDS, STEPS, RATE = 20, 400, 1.0

#: insults, by language
INSULTS = {
    "en": "idiot moron stupid dumb loser scum trash worthless pathetic disgusting bastard bitch asshole retard",
    "de": "idiot trottel dumm blöd arschloch abschaum dreckskerl hurensohn schlampe widerlich wertlos versager",
    "fr": "idiot imbécile stupide connard connasse salope ordure abruti crétin pourriture minable dégoûtant",
    "es": "idiota imbécil estúpido estúpida cabrón gilipollas basura escoria asqueroso asquerosa inútil puta",
}


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of every word and of its beginnings (-1: the word is no longer than that), and where each text's words begin."""
    starts, ends = word_bounds(data, offsets, PUNCTUATION)
    found = [(hash_spans(data, starts, ends) & np.uint64(BUCKETS - 1)).astype(np.int64)]
    for size in BEGINNINGS:
        part = mix64(hash_spans(data, starts, np.minimum(starts + size, ends)) + np.uint64(size)) & np.uint64(BUCKETS - 1)
        found.append(np.where(ends - starts > size, part.astype(np.int64), -1))
    return found, np.searchsorted(starts, offsets)


def patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Votes of the patterns (texts x patterns): shouting, rows of exclamation marks, words censored with asterisks."""
    letters = np.zeros((3, len(data) + 1), np.int64)
    upper, lower = (data > 64) & (data < 91), (data > 96) & (data < 123)
    np.cumsum(upper, out=letters[0, 1:])
    np.cumsum(upper | lower, out=letters[1, 1:])
    marks = np.zeros(len(data), bool)
    marks[2:] = (data[2:] == 33) & (data[1:-1] == 33) & (data[:-2] == 33)
    np.cumsum(marks, out=letters[2, 1:])
    stars = np.zeros(len(data) + 1, np.int64)
    censored = np.zeros(len(data), bool)
    censored[2:] = (upper | lower)[:-2] & (data[1:-1] == 42) & (data[2:] == 42)
    np.cumsum(censored, out=stars[1:])
    upper_n, letter_n, mark_n = (np.diff(row[offsets]) for row in letters)
    return np.stack([2 * upper_n > letter_n, mark_n > 0, np.diff(stars[offsets]) > 0], axis=1)


@dataclass
class ToxicityModel:
    """Log odds that each term adds per share of the words that have it."""

    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        found, first = terms(data, offsets)
        padded = np.append(self.weights, 0.0)  # no such beginning
        words = sum(padded[buckets] for buckets in found)
        sums = np.concatenate([[0.0], np.cumsum(words)])[first]
        odds = self.bias + np.diff(sums) / (np.diff(first) + LEAST_WORDS)
        return _chance(odds)


def _logit(p):
    return np.log(p / (1 - p))


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def label_model(votes: np.ndarray, prior: float) -> np.ndarray:
    """Probability that each row is positive, from ``votes`` (rows x voters, true where a voter says so).

    Expectation maximization finds how often each voter speaks on positive and
    on other rows.  Voters that coincide more often than the two classes
    explain share their weight.  The last voter, a given label, is where it
    begins and is trusted to be right as often as ``TRUST`` and ``MISLABELLED`` say.
    """
    votes = votes.astype(float)
    chance = np.where(votes[:, -1] > 0, TRUST, 1 - TRUST)
    for _ in range(EM_ROUNDS):
        usual = votes.mean(axis=0)
        yes, no = ((weight @ votes + 2 * usual) / (weight.sum() + 2) for weight in (chance, 1 - chance))
        yes, no = np.clip(yes, 1e-4, 1 - 1e-4), np.clip(no, 1e-4, 1 - 1e-4)
        yes[-1], no[-1] = max(yes[-1], TRUST), min(no[-1], MISLABELLED)
        rest = votes - chance[:, None] * yes - (1 - chance[:, None]) * no
        spread = np.sqrt((rest ** 2).sum(axis=0)) + 1e-9
        alike = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(alike, 1)
        # a voter that speaks more often on other rows tells nothing
        weight = (yes > no) / alike.sum(axis=1)
        odds = votes @ (weight * (_logit(yes) - _logit(no)))
        # what silence tells differs by language, so it is set for all together: the share of positives stays as given
        low, high = -60.0, 60.0
        for _ in range(40):
            shift = (low + high) / 2
            low, high = (shift, high) if _chance(odds + shift).mean() < prior else (low, shift)
        fresh = _chance(odds + low)
        done = np.abs(fresh - chance).max() < 1e-6
        chance = fresh
        if done:
            break
    return chance


def _clear_terms(row: np.ndarray, bucket: np.ndarray, present: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Buckets that ``toxic`` texts have more often than chance explains, clearest first."""
    many, few = toxic.sum() + 1e-9, len(toxic) - toxic.sum() + 1e-9
    row, bucket = row[present], bucket[present]
    hits, misses = np.bincount(bucket, toxic[row], BUCKETS), np.bincount(bucket, 1 - toxic[row], BUCKETS)
    share = (hits + misses + 1) / (len(toxic) + 2)
    clear = (hits / many - misses / few) / np.sqrt(share * (1 - share) * (1 / many + 1 / few))
    order = np.argsort(-clear, kind="stable")
    return order[(clear[order] > CLEAR) & (hits[order] >= 3)]


def train(row: np.ndarray, bucket: np.ndarray, times: np.ndarray, words: np.ndarray, given: np.ndarray, pattern: np.ndarray) -> ToxicityModel:
    """Fit from the terms of a sample: text, bucket and occurrences; the texts' lengths, labels (0 or 1) and patterns."""
    texts = len(words)
    present = times * RARE >= words[row]
    listed = text_bytes(pa.array([" ".join(INSULTS.values())]))
    insults = np.unique(terms(*listed)[0][0])
    mined = _clear_terms(row, bucket, present, given.astype(float))[:MINED]
    voters = np.unique(np.concatenate([insults, mined]))
    column = np.searchsorted(voters, bucket)
    known = present & (column < len(voters)) & (voters[np.minimum(column, len(voters) - 1)] == bucket)
    lexicon = np.zeros((texts, len(voters)))
    lexicon[row[known], column[known]] = 1
    # a word, its beginnings and longer words with the same one are one voter: the one in most texts
    order = np.argsort(-lexicon.sum(axis=0), kind="stable")
    shared = lexicon.T @ lexicon
    voices = []
    for i in order:
        if shared[i, i] and all(shared[i, j] < SAME * shared[i, i] for j in voices):
            voices.append(i)
    lexicon = lexicon[:, voices]
    chance = label_model(np.column_stack([lexicon, pattern, given]), float(np.clip(given.mean(), 0.01, 0.5)))

    # logistic regression on the shares of the terms that tell toxic texts apart
    chosen = np.sort(_clear_terms(row, bucket, present, chance))
    bias = float(np.log((chance.sum() + 1) / (texts - chance.sum() + 1)))
    weights = np.zeros(BUCKETS)
    if len(chosen):
        column = np.minimum(np.searchsorted(chosen, bucket), len(chosen) - 1)
        known = chosen[column] == bucket
        row, column = row[known], column[known]
        value = 100 * times[known] / (words[row] + LEAST_WORDS)
        w, moved, bias_moved = np.zeros(len(chosen)), np.full(len(chosen), 1e-8), 1e-8
        for _ in range(STEPS):
            odds = bias + np.bincount(row, value * w[column], texts)
            wrong = _chance(odds) - chance
            slope = np.bincount(column, value * wrong[row], len(chosen)) / texts + 1e-5 * w
            moved, bias_moved = moved + slope ** 2, bias_moved + wrong.mean() ** 2
            w -= RATE * slope / np.sqrt(moved)
            bias -= RATE * wrong.mean() / np.sqrt(bias_moved)
        weights[chosen] = 100 * w
    return ToxicityModel(weights, bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 id_col: str = "doc_id", sample: int = SAMPLE) -> ToxicityModel:
    """A model of ``label_col`` (0 or 1), learned from at most ``sample`` whole labelled texts.

    The sample is chosen among ``labels`` by a hash of the id, so that only
    its few rows meet the texts of ``docs``.  Null labels and ids are left
    out, null texts count as empty, and of documents that share an id any may
    be taken.  Without labelled documents every text scores 0.5.
    """
    bound_batches(docs.sparkSession)
    chosen = (labels.where(F.col(f"`{label_col}`").isin(0, 1) & F.col(f"`{id_col}`").isNotNull())
              .select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    rows = (docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").select("text", "label", F.xxhash64("id", "text").alias("place")))

    def extract(batches):
        for batch in batches:
            for at, data, offsets in slices(batch.column("text")):
                found, first = terms(data, offsets)
                shapes = patterns(data, offsets)
                buckets, times = [], []
                for a, b in zip(first, first[1:]):
                    own = np.concatenate([f[a:b] for f in found])
                    own, n = np.unique(own[own >= 0], return_counts=True)
                    buckets.append(own.astype(np.int32).tobytes())
                    times.append(n.astype(np.int32).tobytes())
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("place").slice(at, n), batch.column("label").slice(at, n), pa.array(np.diff(first)),
                     pa.array(list(shapes), pa.list_(pa.bool_())), pa.array(buckets, pa.binary()), pa.array(times, pa.binary())],
                    ["place", "label", "words", "shapes", "buckets", "times"])

    # repeated ids could bring more rows than the sample has
    found = (rows.mapInArrow(extract, "place bigint, label int, words bigint, shapes array<boolean>, buckets binary, times binary")
             .limit(sample).toPandas().sort_values(["place", "label"]))
    if not len(found):
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    buckets = [np.frombuffer(b, np.int32) for b in found["buckets"]]
    times = np.concatenate([np.frombuffer(b, np.int32) for b in found["times"]])
    row = np.repeat(np.arange(len(found)), [len(b) for b in buckets])
    return train(row, np.concatenate(buckets).astype(np.int64), times, found["words"].to_numpy(), found["label"].to_numpy(), np.stack(found["shapes"]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_name: str = "score") -> DataFrame:
    """``docs`` plus the probability that each whole text is toxic.

    Null and empty texts get the model's base rate.  Other rows and columns
    pass through; a column named like the score is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        parts = [known.value.score(data, offsets) for _, data, offsets in slices(texts)]
        return [pa.array(np.concatenate([np.zeros(0), *parts]))]

    return annotate(docs, text_col, StructType([StructField(score_name, DoubleType())]), score)
