"""How the sources of a language differ in the terms they use.

Each source's term frequencies, smoothed, are compared with those of every
other source and of the whole language.  The terms that stand out most come
from a dominance skyband: a term cannot be among the top k of a source while k
others are more frequent in it, rarer in the language and earlier in the
alphabet.  Each task keeps only the terms with fewer than k such others.  The
skybands are merged, and what is left is ranked exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.arrow_text import bound_batches, hash_spans, mix64, slices, word_bounds
from reelhouse.session import cut_lineage

#: frequencies are whole billionths
UNIT = 1_000_000_000
#: added to every count
SMOOTHING = 5
#: terms times sources that one task compares at a time
CELLS = 8_000_000

#: every ASCII character but letters
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _term_counts(batches):
    """Occurrences and documents of every term per language and source, added up over slices of texts."""
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"]).to_pylist()
        names = {tuple(g.values()): i for i, g in enumerate(groups)}
        group = np.array([names[tuple(g.values())] for g in groups], np.int64)
        for row, data, offsets in slices(batch.column("text")):
            starts, ends = word_bounds(data, offsets, NO_LETTER)
            terms = hash_spans(data, starts, ends)
            text = np.searchsorted(offsets, starts, "right") - 1
            _, at, times = np.unique(terms ^ mix64(text.astype(np.uint64)), return_index=True, return_counts=True)
            owner = group[row + text[at]]
            _, first, inverse = np.unique(terms[at] ^ mix64(~owner.astype(np.uint64)), return_index=True, return_inverse=True)
            n = np.bincount(inverse, times, len(first)).astype(np.int64)
            lower = data.copy()
            lower[(data > 64) & (data < 91)] += 32
            whole, sample = lower.tobytes(), at[first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owner[first])), batch.column("source").take(pa.array(owner[first])),
                 pa.array([whole[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())], pa.binary()).cast(pa.string()),
                 pa.array(n), pa.array(np.bincount(inverse, minlength=len(first)).astype(np.int64))], ["lang", "source", "term", "n", "docs"])


def skyband(k: int):
    """Rows with fewer than ``k`` others of their group that have no lower ``n``, no higher ``lang_n`` and an earlier term.

    Rows come group by group in descending ``n``, then ascending ``lang_n``
    and term, so that those before a row are all that can dominate it.  Rows
    already dropped need not be counted: k of the ones that dominate them stay.
    """
    def keep(kept: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        both = pd.concat([kept, rows])
        _, place = np.unique(both["term"].str.encode("utf-8").to_numpy(object), return_inverse=True)
        rarity, old = both["lang_n"].to_numpy(), len(kept)
        left = np.arange(old, len(both))
        others = np.zeros(len(both), np.int64)
        for low in range(0, len(both), 512):  # most rows fall to the first few hundred
            high = min(low + 512, len(both))
            before = (rarity[None, low:high] <= rarity[left, None]) & (place[None, low:high] < place[left, None])
            others[left] += (before & (np.arange(low, high)[None] < left[:, None])).sum(axis=1)
            left = left[others[left] < k]
        return pd.concat([kept, both.iloc[left]])

    def run(frames):
        group, kept = None, None
        for frame in frames:
            for name, rows in frame.groupby(["lang", "source"], sort=False):
                if name != group:
                    if kept is not None:
                        yield kept
                    group, kept = name, rows.iloc[:0]
                for at in range(0, len(rows), 1024):
                    kept = keep(kept, rows.iloc[at: at + 1024])
        if kept is not None:
            yield kept
    return run


def _distances(key, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sum of the differences of frequencies for all pairs of sources, over the terms of one block."""
    names = sources["source"].to_numpy()
    _, row = np.unique(terms["term"].to_numpy(object), return_inverse=True)
    column = pd.Index(names).get_indexer(terms["source"])
    shares = np.tile(sources["absent"].to_numpy(np.int32), (int(row.max()) + 1 if len(row) else 0, 1))
    shares[row, column] = terms["p"]
    parts = [pd.DataFrame({"lang": key[0], "source": name, "item": names, "value": np.abs(shares - shares[:, [i]]).sum(axis=0, dtype=np.int64)})
             .drop(index=i) for i, name in enumerate(names)]
    return pd.concat(parts)


def source_divergence(docs: DataFrame, least_documents: int = 30, top: int = 50, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Distance of each source to every other one of its language, and the terms it stands out by.

    Terms are runs of letters and non-ASCII characters, with A-Z as a-z.
    Only terms in ``least_documents`` documents of a language count there.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    part ``pair`` has every other source with the sum of all differences,
    part ``term`` the ``top`` terms that are more frequent in the source than
    in the language, with the difference.

    Null texts, languages and sources count as empty strings.  A source
    without terms is compared like others; a language in which no term is
    frequent enough has distances of 0.  Repeated rows are documents of their
    own.  An empty table gives an empty result; other columns are not looked at.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = (texts.mapInArrow(_term_counts, "lang string, source string, term string, n bigint, docs bigint")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    in_lang = Window.partitionBy("lang", "term")
    counts = cut_lineage(counts.select("lang", "source", "term", "n", F.sum("n").over(in_lang).alias("lang_n"),
                                       F.sum("docs").over(in_lang).alias("lang_docs"))
                         .where(F.col("lang_docs") >= least_documents).drop("lang_docs"))

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.countDistinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sources = cut_lineage(texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                          .na.fill(0, ["total", "terms", "lang_total"])
                          .withColumn("blocks", F.ceil((F.col("terms") * F.count(F.lit(1)).over(Window.partitionBy("lang"))) / CELLS).cast("int")))

    def share(n: str, total: str) -> Column:
        return F.expr(f"1 + (cast({n} + {SMOOTHING} as decimal(19,0)) * {UNIT}bd) div cast({total} + {SMOOTHING} * terms as decimal(19,0))")

    shares = counts.join(sources, ["lang", "source"]).withColumns({"p": share("n", "total"), "q": share("lang_n", "lang_total")})

    # each block of terms meets all sources of its language
    blocks = F.greatest("blocks", F.lit(1))
    absent = F.when(F.col("terms") > 0, share("0", "total")).otherwise(0)
    pairs = (shares.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "term", "source", "p")
             .groupBy("lang", "block")
             .cogroup(sources.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source", absent.alias("absent"))
                      .groupBy("lang", "block"))
             .applyInPandas(_distances, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .withColumn("part", F.lit("pair")))

    order = ["lang", "source", F.desc("n"), "lang_n", "term"]
    above = shares.where("p > q").select("lang", "source", "term", "n", "lang_n", (F.col("p") - F.col("q")).alias("value"))
    local = above.sortWithinPartitions(*order).mapInPandas(skyband(top), above.schema)
    merged = local.repartition("lang", "source").sortWithinPartitions(*order).mapInPandas(skyband(top), above.schema)
    terms = merged.select("lang", "source", F.col("term").alias("item"), "value", F.lit("term").alias("part"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (pairs.unionByName(terms).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
