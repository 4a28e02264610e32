"""Benchmark passages inside documents, found by greedy string tiling.

A benchmark item and a document that share a run of words are tiled: the
longest common run of words still unmarked in both is marked, again and
again, until none of the least length is left.  The share of the item's words
under tiles tells how much of it the document holds, in whatever order its
parts appear.  Windows are compared by running (Karp-Rabin) hashes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StructField, StructType,
)

from reelhouse.llm.arrow_text import (
    PUNCTUATION, annotate, powers, slices, window_hashes, word_hashes,
)
from reelhouse.session import cut_lineage

#: least number of words in a tile
TILE_WORDS = 5
#: share of an item's words under tiles from which a document is contaminated
COVERAGE = 0.5
#: benchmark words searched for in one pass over the documents; more are taken in several passes
WORDS_PER_PASS = 4_000_000

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def _windows(sums: np.ndarray, down: np.ndarray, size: int) -> np.ndarray:
    """Running hash of the window of ``size`` words at each position."""
    return (sums[size:] - sums[:-size]) * down[: len(sums) - size]


def _free_run(free: np.ndarray) -> np.ndarray:
    """Number of unmarked words from each position on."""
    stops = np.append(np.flatnonzero(~free), len(free))
    return stops[np.searchsorted(stops, np.arange(len(free)))] - np.arange(len(free))


def tile(item: np.ndarray, doc: np.ndarray, doc_free: np.ndarray,
         shortest: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Tiles ``(start in doc, start in item, words)`` of two sequences of word hashes."""
    sides = []
    for words in (item, doc):
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(_STEP, len(words)), out=sums[1:])
        sides.append((sums, powers(_BACK, len(words) + 1)))
    free = [np.ones(len(item), bool), doc_free.copy()]
    tiles = []

    def common(size: int):
        """Positions of unmarked windows of ``size`` words that both sides have."""
        found = []
        for (sums, down), f in zip(sides, free):
            at = np.flatnonzero(_free_run(f)[: max(0, len(f) - size + 1)] >= size)
            found.append((at, _windows(sums, down, size)[at] if len(at) else np.zeros(0, np.uint64)))
        (a, x), (b, y) = found
        inside = np.isin(y, x)
        return a, x, b[inside], y[inside]

    longest = min(len(item), len(doc))
    while longest >= shortest:
        low, high = shortest - 1, longest  # a shared window of n words holds shared windows of n - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)[2]) else (low, middle - 1)
        longest = low
        if longest < shortest:
            break
        at_item, item_hash, at_doc, doc_hash = common(longest)
        places: dict[int, list[int]] = {}
        for a, h in zip(at_item[::-1].tolist(), item_hash[::-1].tolist()):
            places.setdefault(h, []).append(a)
        for b, h in zip(at_doc.tolist(), doc_hash.tolist()):
            if not free[1][b: b + longest].all():
                continue
            while places[h] and not free[0][places[h][-1]: places[h][-1] + longest].all():
                places[h].pop()
            if places[h]:
                a = places[h].pop()
                free[0][a: a + longest] = free[1][b: b + longest] = False
                tiles.append((b, a, longest))
    return sorted(tiles)


class _Items:
    """Word hashes of benchmark items and the table of their seeds."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids, self.words = ids, []
        for _, data, offsets in slices(texts):
            words, first = word_hashes(data, offsets, PUNCTUATION)
            self.words += np.split(words, first[1:-1])
        seeds = [np.unique(window_hashes(w, TILE_WORDS)) for w in self.words]
        seed = np.concatenate([np.zeros(0, np.uint64), *seeds])
        item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        order = np.argsort(seed, kind="stable")
        self.seed, self.item = seed[order], item[order]
        self.sizes = np.array([len(w) for w in self.words], np.int64)

    def leaks(self, words: np.ndarray, seeds: np.ndarray, coverage: float) -> list[dict]:
        """Items of which the document holds enough; ``seeds`` are its window hashes."""
        low, high = np.searchsorted(self.seed, seeds, "left"), np.searchsorted(self.seed, seeds, "right")
        hit = np.flatnonzero(high > low)
        if not len(hit):
            return []
        items = np.concatenate([self.item[a:b] for a, b in zip(low[hit], high[hit])])
        places = np.repeat(hit, (high - low)[hit])
        order = np.argsort(items, kind="stable")
        items, places = items[order], places[order]
        found = []
        parts = np.split(np.arange(len(items)), np.flatnonzero(np.diff(items)) + 1)
        # tiles cover no more words than the shared seeds do; items that cannot reach the coverage are not tiled
        most = np.array([len(part) for part in parts]) * TILE_WORDS
        for i in np.flatnonzero(most / self.sizes[[items[part[0]] for part in parts]] >= coverage):
            part = parts[i]
            item, at = self.words[items[part[0]]], np.sort(places[part])
            # only words under a shared seed can be in a tile; a marked word keeps separate runs apart
            inside = np.unique((at[:, None] + np.arange(TILE_WORDS)).ravel())
            if len(inside) / len(item) < coverage:
                continue
            gaps = np.flatnonzero(np.diff(inside) > 1) + 1
            near = np.insert(words[inside], gaps, 0)
            free = np.insert(np.ones(len(inside), bool), gaps, False)
            origin = np.insert(inside, gaps, -1)
            tiles = tile(item, near, free)
            share = sum(n for _, _, n in tiles) / len(item)
            if share >= coverage:
                found.append({"item_id": self.ids[items[part[0]]], "coverage": share, "tiles": [
                    {"doc_word": int(origin[b]), "item_word": a, "words": n} for b, a, n in tiles]})
        return found


def with_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
               item_text: str = "text", coverage: float = COVERAGE, words_per_pass: int = WORDS_PER_PASS) -> DataFrame:
    """``docs`` plus ``leaks``: the benchmark items that each text holds, with coverage and tiles.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as
    a-z.  An item leaks when tiles of at least TILE_WORDS words cover
    ``coverage`` of it.  Items of fewer words, blank and null ones never do;
    repeated items are reported each.  A null or blank text has no leaks.  Rows
    and other columns pass through as they are (a column named ``leaks`` is
    replaced), and no benchmark at all gives empty lists.

    A benchmark of more than ``words_per_pass`` words is searched for in
    several passes, one part at a time.  The texts with what was found so far
    are stored between passes, so that driver and workers hold one part only.
    """
    items = benchmark.select(F.col(f"`{item_id}`").alias("id"), F.col(f"`{item_text}`").cast("string").alias("text"))
    items = items.where("text is not null")
    # a word has at least one byte and, but for the last, a separator
    size = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    passes = max(1, math.ceil(size / words_per_pass))
    leak = StructType([
        StructField("item_id", items.schema["id"].dataType), StructField("coverage", DoubleType()),
        StructField("tiles", ArrayType(StructType([
            StructField("doc_word", LongType()), StructField("item_word", LongType()),
            StructField("words", IntegerType())])))])
    # longer than any column of the texts, so that none is replaced
    names = ["_" * max(map(len, docs.columns)) + str(i) for i in range(passes)]
    arrow = pa.list_(_arrow_type(leak))
    out = docs
    for name in names:
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == names.index(name)).toPandas()
        known = docs.sparkSession.sparkContext.broadcast(
            _Items(part["id"].tolist(), pa.array(part["text"], pa.large_string())))

        def search(texts: pa.Array, known=known) -> list[pa.Array]:
            found = []
            for _, data, offsets in slices(texts):
                words, first = word_hashes(data, offsets, PUNCTUATION)
                seeds = window_hashes(words, TILE_WORDS)
                at = np.flatnonzero(np.isin(seeds, known.value.seed))
                near = np.unique(np.searchsorted(first, at, "right") - 1)
                rows: list[list] = [[] for _ in range(len(offsets) - 1)]
                for k in near:
                    own = words[first[k]: first[k + 1]]
                    rows[k] = known.value.leaks(own, window_hashes(own, TILE_WORDS), coverage)
                found += rows
            return [pa.array(found, arrow)]

        out = annotate(out, text_col, StructType([StructField(name, ArrayType(leak))]), search)
        if name != names[-1]:
            out = cut_lineage(out)
            known.destroy()
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "leaks"]
    return out.select(*kept, F.concat(*names).alias("leaks"))


def _arrow_type(spark_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(spark_type)
