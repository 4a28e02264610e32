"""URL rules held in a cascade of Bloom filters.

A page's url yields keys: each domain its host belongs to, with each
beginning of its path that a rule could name.  The first filter holds the
listed keys.  The second holds the keys of the corpus that the first takes for
listed by mistake, the third the listed keys that the second takes for
mistakes, and so on until no mistake is left.  The cascade then answers every
key of the corpus exactly, in a few bits per rule, without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelhouse.llm.arrow_text import mix64
from reelhouse.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
#: bits tested per key by all filters but the first, which meets the whole corpus and gets more
LATER_PROBES = 4
#: bits of a filter per key and probe; half of the bits are then set
ROOM = 1 / math.log(2)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z as a-z) and path of a url; both empty if it has no ``://`` or is null."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def url_keys(host: str, path: str, lengths: list[int]) -> list[str]:
    """Keys under which a rule for this url can be listed, longest first (then longest host)."""
    labels = host.split(".")
    domains = [".".join(labels[i:]) for i in range(len(labels))]
    keys = [(len(d) + n, len(d), d + path[:n]) for d in domains for n in lengths if n <= len(path)]
    return [k for _, _, k in sorted(keys, reverse=True)]


@dataclass
class Filter:
    """A Bloom filter in words of 64 bits; ``level`` sets its hash function."""

    level: int
    probes: int
    words: np.ndarray

    def places(self, key: str) -> np.ndarray:
        steps = np.arange(1, self.probes + 1, dtype=np.uint64)
        h = np.uint64(xxhash.xxh64_intdigest(key.encode(), seed=self.level))
        return mix64(steps * h + steps) % np.uint64(64 * len(self.words))

    def __contains__(self, key: str) -> bool:
        at = self.places(key)
        return bool((self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all())


@dataclass
class Cascade:
    """Filters by level; the first, third and so on hold listed keys, the others mistaken ones."""

    levels: list[Filter]

    def __contains__(self, key: str) -> bool:
        for i, held in enumerate(self.levels):
            if key not in held:
                return i % 2 == 1
        return len(self.levels) % 2 == 1


def _filter(keys: DataFrame, level: int, probes: int) -> Filter:
    """Filter of the keys; its size is in proportion to their number.  Tasks set bits, the driver gets whole words."""
    size = max(1, math.ceil(ROOM * probes * keys.count() / 64))
    empty = Filter(level, probes, np.broadcast_to(np.uint64(0), size))

    def place(batches):
        for batch in batches:
            at = np.concatenate([np.zeros(0, np.uint64), *[empty.places(k) for k in batch.column(0).to_pylist()]])
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)),
                                              pa.array((at & np.uint64(63)).astype(np.int32))], ["word", "bit"])

    found = (keys.mapInArrow(place, "word bigint, bit int").groupBy("word")
             .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    words = np.zeros(size, np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return Filter(level, probes, words)


def _taken(keys: DataFrame, held: Filter) -> DataFrame:
    """Keys that the filter holds, rightly or not."""
    known = keys.sparkSession.sparkContext.broadcast(held)

    def test(batches):
        for batch in batches:
            yield batch.filter(pa.array([k in known.value for k in batch.column(0).to_pylist()], pa.bool_()))

    return keys.mapInArrow(test, "key string")


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> Cascade:
    """A cascade that tells ``listed`` from all other keys of ``universe`` (one string column ``key`` each).

    ``universe_size`` is the number of its keys, or more.  Each bit tested
    halves the first filter's mistakes, so it tests as many as leave about one
    mistake per listed key, and later filters do not grow with the universe.
    """
    inside = cut_lineage(listed.select("key").distinct())
    per_key = universe_size / max(1, inside.count())
    levels = [_filter(inside, 0, max(LATER_PROBES, math.ceil(math.log2(max(1, per_key)))))]
    outside = cut_lineage(_taken(universe.select("key"), levels[0]).distinct().join(inside, "key", "left_anti"))
    while not outside.isEmpty():
        levels.append(_filter(outside, len(levels), LATER_PROBES))
        # what the new filter holds of the other side must go into the next one
        inside, outside = outside, cut_lineage(_taken(inside, levels[-1]))
    return Cascade(levels)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict`` by the longest rule that fits.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule
    fits its host and all subdomains where the url's path begins with the
    rule's.  A url without a rule, or without a host, is allowed and its rule is
    null.  Of rules of equal length the one with the longer host wins, of equal
    rules the one that blocks.  The filters grow with the rules, a few
    bytes each, and must fit into an executor's memory.
    """
    session = pages.sparkSession
    listed = rules.where("host is not null").select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("key"), F.length(F.coalesce("path", F.lit(""))).alias("length"), "verdict")
    lengths = [r["length"] for r in listed.select("length").distinct().collect()]  # at most the longest path
    parts = pages.select(*[c.alias(n) for c, n in zip(host_and_path(F.col(f"`{url_col}`")), ("host", "path"))])

    def keys(batches):
        for batch in batches:
            found = {k for h, p in zip(*(c.to_pylist() for c in batch.columns)) for k in url_keys(h, p, lengths)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string())], ["key"])

    universe = parts.mapInArrow(keys, "key string")
    most = (parts.agg(F.sum(F.size(F.split("host", "[.]")))).first()[0] or 0) * len(lengths)
    known = session.sparkContext.broadcast({
        verdict: build_cascade(listed.where(F.col("verdict") == verdict), universe, most) for verdict in (BLOCK, ALLOW)})

    def judge(batches):
        for batch in batches:
            rule, verdict = [], []
            for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                first = next(((k, v) for k in url_keys(h, p, lengths) for v, c in known.value.items() if k in c), (None, ALLOW))
                rule.append(first[0])
                verdict.append(first[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], [*batch.schema.names, "rule", "verdict"])

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col(f"`{url_col}`"))
    packed = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), host.alias("host"), path.alias("path"))
    schema = StructType([*packed.schema, StructField("rule", StringType()), StructField("verdict", StringType())])
    return packed.mapInArrow(judge, schema).select(*[F.col("row")[c].alias(c) for c in kept], "host", "path", "rule", "verdict")
