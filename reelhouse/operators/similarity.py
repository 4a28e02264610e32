"""Near-duplicate text by MinHash and banding (locality-sensitive hashing).

Texts with the same words are one document.  Each document's word set gets
``bands * rows`` minimum hashes, and documents agreeing on all hashes of some
band become candidates, which are then scored by their exact Jaccard index.
With 70 bands of 10 rows a pair of similarity 0.9 is missed with probability
about 1e-13 and one of 0.8 with 4e-4.  Ten rows keep unrelated texts apart that
share only common words: with fewer, their chance candidates grow with the
square of the number of texts and soon outnumber the near pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage

#: documents whose hashes are computed at once
_SLICE = 1_000


def word_set(text: Column) -> Column:
    """Distinct lower-cased words: maximal runs of letters and digits."""
    return F.array_distinct(word_list(text))


def word_list(text: Column) -> Column:
    """Lower-cased words with repeats, in order."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != F.lit(""))


def _band_keys(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``(doc, k)``: one key per band of each document, from the hashes ``w`` of its words."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)
    mixer = np.uint64(0x9E3779B97F4A7C15)

    def keys(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE):
                part = batch.slice(at, _SLICE)
                words = part.column("w")
                hashes = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                starts = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))[:-1]])
                out = np.empty((bands, len(words)), np.uint64)
                for b in range(bands):
                    key = np.full(len(words), b + 1, np.uint64)
                    for factor in factors[b]:
                        key = (key ^ np.minimum.reduceat(hashes * factor, starts)) * mixer
                        key ^= key >> np.uint64(29)
                    out[b] = key
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(part.column("doc").to_numpy(), bands)), pa.array(out.ravel().view(np.int64))], ["doc", "k"])

    return sets.select("doc", F.transform("w", lambda w: F.xxhash64(w)).alias("w")).mapInArrow(keys, "doc bigint, k bigint")


def similar_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                  bands: int = 70, rows: int = 10) -> DataFrame:
    """``(a, b, similarity)`` for pairs of different ids with Jaccard >= threshold.

    A pair of ids is reported once, with the best similarity over their texts.
    """
    owned = docs.select(F.col(id_col).alias("id"), F.array_sort(word_set(F.col(text_col))).alias("w")).where(F.size("w") > 0)
    # one row per word set, numbered once and for all
    sets = cut_lineage(owned.select("w").distinct().withColumn("doc", F.monotonically_increasing_id()))
    owners = cut_lineage(owned.join(sets, "w").select("doc", "id").distinct())
    keyed = _band_keys(sets, bands, rows)
    cand = (keyed.withColumnRenamed("doc", "da").join(keyed.withColumnRenamed("doc", "db"), "k")
            .where("da < db").select("da", "db").distinct())
    wa, wb = (sets.select(F.col("doc").alias(d), F.col("w").alias(w)) for d, w in (("da", "wa"), ("db", "wb")))
    both = F.size(F.array_intersect("wa", "wb"))
    scored = (cand.join(wa, "da").join(wb, "db")
              .select("da", "db", (both / (F.size("wa") + F.size("wb") - both)).alias("similarity"))
              .where(F.col("similarity") >= threshold))
    several = owners.groupBy("doc").count().where("count > 1")
    scored = scored.unionByName(several.select(F.col("doc").alias("da"), F.col("doc").alias("db"), F.lit(1.0).alias("similarity")))
    pairs = (scored.join(owners.select(F.col("doc").alias("da"), F.col("id").alias("x")), "da")
             .join(owners.select(F.col("doc").alias("db"), F.col("id").alias("y")), "db")
             .where((F.col("x") < F.col("y")) | ((F.col("x") > F.col("y")) & (F.col("da") != F.col("db")))))
    return (pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .agg(F.max("similarity").alias("similarity")))
