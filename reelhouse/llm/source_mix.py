"""Mix of sources at target weights by systematic sampling.

Within a source every document has the same expected number of copies.
Documents stand in order of size; their expected copies are added up along
that order, one offset is added per source, and a document is taken once for
each whole number that the running sum crosses at it.  Sizes are thus drawn
evenly, and the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage

WEIGHTS = (5, 2, 1)
#: how often a source may be repeated at most
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
_ROW_BITS = 33  # monotonically_increasing_id: partition number above, row number below


def source_targets(sizes: list[int], weights: list[float], most_copies: float = MOST_COPIES) -> list[float]:
    """Words to take from each source: all words shared by weight, none above ``most_copies`` times its size.

    What a source cannot take is shared among the others by weight.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, n in enumerate(sizes) if n]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total > most_copies * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(most_copies * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def with_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, seed: int = 0, keep: tuple[str, ...] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns, or those in ``keep``), ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` counts words (null: 0).  Sources in code-point order, null last,
    take ``weights`` in turn.  Sources are expected to be few, as their
    weights are set by hand; their sizes are gathered on the driver.  A source
    without words has target 0 and no copies.  Repeated rows are separate
    documents.  The result depends on ids, sizes and ``seed`` alone.
    """
    source, size = F.col(f"`{source_col}`").cast("string"), F.regexp_count(F.col(f"`{text_col}`"), F.lit(WORD))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"), source.alias("source"),
                       F.coalesce(size, F.lit(0)).cast("bigint").alias("size"), F.col(f"`{id_col}`").alias("id"))
    order = ["source", "size", "tie", "id"]
    ranged = (rows.withColumn("tie", F.xxhash64("id", "size", F.lit(seed)))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("at", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged.drop("tie", "id"))
    ranged = ranged.withColumn("part", F.shiftright("at", _ROW_BITS))
    # a source's run in each range: at most one row per range and source
    runs = (ranged.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"), F.min("at").alias("start"))
            .toPandas().sort_values("part"))
    runs["source"] = runs["source"].astype(object).where(runs["source"].notna(), None)
    sizes: dict[str | None, int] = {}
    for s, w in zip(runs["source"], runs["words"]):
        sizes[s] = sizes.get(s, 0) + int(w)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))  # Python compares by code point
    targets = dict(zip(names, source_targets([sizes[s] for s in names], [weights[i % len(weights)] for i in range(len(names))])))
    before: dict[str | None, int] = {}
    table = []
    for s, part, n, start in zip(runs["source"], runs["part"], runs["n"], runs["start"]):
        table.append((s, int(part), before.get(s, 0) - int(start), sizes[s], targets[s]))
        before[s] = before.get(s, 0) + int(n)
    places = rows.sparkSession.createDataFrame(table, "source string, part bigint, shift bigint, source_size bigint, target double")
    same = ranged["source"].eqNullSafe(places["source"]) & (ranged["part"] == places["part"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # an offset with few binary digits, so that a rate of exactly 3 never gives 4 copies
    offset = (F.pmod(F.xxhash64(places["source"], F.lit(seed)), F.lit(1024)) + 0.5) / 1024
    rank = F.col("at") + F.col("shift")
    copies = F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)
    return ranged.join(places, same).select("row", "size", "source_size", "target", copies.cast("bigint").alias("copies"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns unchanged."""
    taken = with_copies(docs, id_col, text_col, source_col, weights, seed).where("copies > 0")
    each = taken.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return each.select(*[F.col("row")[c].alias(c) for c in docs.columns])
