"""Language identification with bit-sliced Bloom filters of character n-grams.

One filter serves all languages: each slot holds a bitmask with one bit per
language, so looking an n-gram up tells at once in which languages it is
common.  A text's language is the one that has the largest share of its
n-grams, after the share that the filter reports by mistake is taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reelhouse.llm.arrow_text import PUNCTUATION, annotate, bound_batches, mix64, slices
from reelhouse.session import cut_lineage

#: slots of the filter, and slots looked up per n-gram
SLOTS, PROBES = 1 << 20, 2
#: a language has an n-gram if it is at least this common there, relative to where it is most common
TYPICAL = 0.25
#: and if it occurs there this often, in each so many documents if there are more
LEAST_COUNT, PER_DOCUMENTS = 3, 2_000
UNDETERMINED = "und"
#: texts looked up at once; each byte takes about 50 while its n-grams are
LOOKUP_BYTES = 1 << 18

_PAD = 3
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[PUNCTUATION] = 32
_FOLD[48:58] = 32  # digits tell nothing
_BLANK = np.uint32(0x20202020)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of four bytes that hold a letter, as numbers, and where each text's begin.

    Texts are padded with blanks, so short words and texts have n-grams too.
    """
    padded = np.insert(_FOLD[data], np.repeat(offsets, _PAD), 32).astype(np.uint32)
    grams = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    filled = np.flatnonzero(grams != _BLANK)
    starts = offsets + _PAD * np.arange(len(offsets))
    return grams[filled], np.searchsorted(filled, starts)


def _slots(grams: np.ndarray) -> np.ndarray:
    h = mix64(grams.astype(np.uint64) + np.uint64(1))
    return np.stack([(h >> np.uint64(32 * i)) % np.uint64(SLOTS) for i in range(PROBES)]).astype(np.int64)


@dataclass
class LanguageFilter:
    """Bitmask filter over ``languages``; ``masks`` has one row per slot and eight languages a byte."""

    languages: list[str]
    masks: np.ndarray

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text and language, the share of n-grams the language has, without false positives."""
        grams, first = ngrams(data, offsets)
        slots = _slots(grams)
        counts = np.diff(first)
        full = np.flatnonzero(counts)
        out = np.zeros((len(counts), len(self.languages)))
        for i in range(len(self.languages)):
            bit = (self.masks[:, i // 8] >> np.uint8(i % 8)) & np.uint8(1)
            mistaken = min(float(bit.mean()) ** PROBES, 0.999)
            if len(full):
                hits = np.minimum.reduce([bit[s] for s in slots]).astype(np.int64)
                share = np.add.reduceat(hits, first[:-1][full]) / counts[full]
                out[full, i] = np.clip((share - mistaken) / (1 - mistaken), 0, 1)
        return out


def _labelled_rows(labelled: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Rows (text, lang) that have both."""
    rows = labelled.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang"))
    return rows.where("text is not null and lang is not null")


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """A filter for every language in ``labelled``, from all whole texts.

    Rows without text or language are left out.  Without any row the filter
    knows no language.
    """
    bound_batches(labelled.sparkSession)
    rows = _labelled_rows(labelled, text_col, lang_col)
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    masks = np.zeros((SLOTS, (len(languages) + 7) // 8), np.uint8)
    if not languages:
        return LanguageFilter([], masks)

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in np.unique(langs.astype(str)) if len(langs) else []:
                for _, data, offsets in slices(batch.column("text").filter(pa.array(langs == lang))):
                    grams, n = np.unique(ngrams(data, offsets)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    counted = cut_lineage(rows.mapInArrow(count, "lang string, gram bigint, n bigint")
                          .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counted.join(totals, "lang").withColumn("rate", F.col("n") / F.col("total"))
    common = rates.groupBy("gram").agg(F.max("rate").alias("top"))
    least = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, LEAST_COUNT * max(1.0, n / PER_DOCUMENTS))])
    typical = rates.join(common, "gram").where((F.col("rate") >= TYPICAL * F.col("top")) & (F.col("n") >= least[F.col("lang")]))

    def place(batches):
        for batch in batches:
            langs, grams = batch.column("lang").to_pylist(), batch.column("gram").to_numpy()
            slots = _slots(grams)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs * PROBES, pa.string()), pa.array(slots.ravel())], ["lang", "slot"])

    # at most SLOTS rows per language, whatever the sample holds
    for lang, slots in _by_language(typical.select("lang", "gram").mapInArrow(place, "lang string, slot bigint").distinct()):
        i = languages.index(lang)
        masks[slots, i // 8] |= np.uint8(1 << i % 8)
    return LanguageFilter(languages, masks)


def _by_language(slots: DataFrame):
    return ((lang, part["slot"].to_numpy()) for lang, part in slots.toPandas().groupby("lang"))


def with_language(docs: DataFrame, model: LanguageFilter, text_col: str = "text",
                  lang_name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``docs`` plus the language of each whole text and a score from 0 to 1.

    The score is the share of the text's n-grams that are common in that
    language.  Null texts and texts without a letter are ``und`` with score
    0, as is every text if the model knows no language; equal scores go to the
    first language by name.  Other rows and columns pass through.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def decide(texts: pa.Array) -> list[pa.Array]:
        languages = np.array([*known.value.languages, UNDETERMINED], object)
        letters = pc.fill_null(pc.match_substring_regex(texts.cast(pa.large_string()), r"\p{L}"), False)
        letters = letters.to_numpy(zero_copy_only=False)
        best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
        if len(languages) > 1:
            shares = np.concatenate([known.value.shares(data, offsets) for _, data, offsets in slices(texts, LOOKUP_BYTES)])
            best[letters] = shares.argmax(axis=1)[letters]
            score[letters] = shares.max(axis=1)[letters]
        return [pa.array(languages[best], pa.string()), pa.array(score)]

    return annotate(docs, text_col, StructType([
        StructField(lang_name, StringType()), StructField(score_name, DoubleType())]), decide)


def least_scores(labelled: DataFrame, model: LanguageFilter, text_col: str = "text", lang_col: str = "lang") -> dict[str, float]:
    """Per language, the score from which on a text counts as written in it.

    It is half the score that 95% of the labelled texts reach which the model
    puts in their own language; a language without such texts has none.
    """
    right = with_language(_labelled_rows(labelled, text_col, lang_col), model).where("lang = lang_pred")
    return {r["lang"]: r["low"] / 2 for r in right.groupBy("lang").agg(F.percentile_approx("score", 0.05).alias("low")).collect()}
