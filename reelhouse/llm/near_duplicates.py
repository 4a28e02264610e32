"""Near-duplicate documents by word shingles, found with a chosen-path join.

Each document gets a minwise signature.  Every tree sends it down a path: the
next step is the signature's value at a position that the tree and the path so
far choose, so two documents stay together with a probability equal to their
Jaccard similarity.  A node that has become small is compared exhaustively on
signature sketches.  In a larger one every document goes on along several
paths, just as many as make up for what a pair at the threshold loses on the
way.  Such a pair is found however often large nodes are split, while less
similar documents, such as texts from one template, thin out.

Pairs are never emitted.  Similar documents first join candidate groups
(connected components over sketches), then each group is compared on the
full shingle sets, inside blocks of bounded size.  A group of many blocks has
a hub that meets all of them; only documents that are not connected with the
hub by then meet the other blocks.  Documents with equal sets are one node
throughout, so a text copied a million times costs one comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow_text import (
    bound_batches, mix64, same_row, shingle_sets, slices, word_hashes,
)
from reelhouse.operators.graph import connected_components
from reelhouse.session import cut_lineage

SHINGLE_WORDS = 5
TREES = 16
#: steps of a path between two looks at the size of its node
STEPS = 3
#: nodes up to this size are compared exhaustively
NODE_SIZE = 128
SIGNATURE = 128
#: shingles that one block of documents holds on average
BLOCK_SHINGLES = 1_000_000
#: a shorter document counts as this many, which bounds the documents of a block
LEAST_SHINGLES = 250
#: branches of a node against those that make up for what a pair at the threshold loses; some more, since chance ends paths too
MARGIN = 1.25
#: documents of a large node that its typical sketch is made from, about
TYPICAL_OF = 64

_SEEDS = mix64(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Minwise signature (texts x SIGNATURE) of the sets; all sets must have a member."""
    out = np.empty((len(first) - 1, SIGNATURE), np.uint64)
    for i, seed in enumerate(_SEEDS):
        out[:, i] = np.minimum.reduceat(hashes * seed, first[:-1])
    return out


def walk(path: np.ndarray, signature: np.ndarray) -> np.ndarray:
    """Node that each document reaches from ``path`` after STEPS steps."""
    rows = np.arange(len(signature))
    for _ in range(STEPS):
        position = mix64(path) % np.uint64(SIGNATURE)
        path = mix64(path ^ signature[rows, position.astype(np.int64)].astype(np.uint64))
    return path


def roots(signature: np.ndarray) -> np.ndarray:
    """First node of every document in each tree (texts x trees)."""
    return np.stack([walk(np.full(len(signature), tree + 1, np.uint64), signature) for tree in range(TREES)], axis=1)


def branches(nodes: np.ndarray, sketches: np.ndarray, expected: float) -> tuple[np.ndarray, np.ndarray]:
    """Nodes on which documents go on from large ones, and the row of the document that takes each.

    A node has ``expected`` branches on average; its hash decides on the last
    one, so that all its documents decide alike.
    """
    chance = (mix64(nodes ^ np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)).astype(float) / 2**53
    number = np.floor(expected + chance).astype(np.int64)
    row = np.repeat(np.arange(len(nodes)), number)
    branch = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    return walk(mix64(nodes[row] + branch.astype(np.uint64) + np.uint64(1)), sketches[row]), row


def _profiles(shingle_words: int):
    """Per document: set size, set fingerprint, sketch and first nodes."""
    def run(batches):
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                words, first = word_hashes(data, offsets)
                hashes, first = shingle_sets(words, first, shingle_words)
                sizes = np.diff(first)
                full = np.flatnonzero(sizes)
                n = len(sizes)
                prints = np.zeros((n, 2), np.uint64)
                sketch = np.full(n, None, object)
                nodes = np.full(n, None, object)
                if len(full):
                    at = first[full]
                    prints[full, 0] = np.add.reduceat(mix64(hashes), at)
                    prints[full, 1] = np.add.reduceat(mix64(hashes ^ np.uint64(0x5851F42D4C957F2D)), at)
                    signature = signatures(hashes, np.append(at, len(hashes)))
                    low = mix64(signature).astype(np.uint8)
                    keys = roots(signature).view(np.int64)
                    for i, k in enumerate(full):
                        sketch[k], nodes[k] = low[i].tobytes(), keys[i]
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(row, n), batch.column("text_hash").slice(row, n),
                    pa.array(sizes.astype(np.int64)),
                    pa.array([p.tobytes() if s else None for p, s in zip(prints, sizes)], pa.binary()),
                    pa.array(sketch, pa.binary()), pa.array(nodes, pa.list_(pa.int64())),
                ], ["id", "text_hash", "n_shingles", "set_key", "sketch", "nodes"])
    return run


def _typical(batches):
    """Per node: the most frequent value at each position of its ``sketches``."""
    for batch in batches:
        found = []
        for sketches in batch.column("sketches").to_pylist():
            s = np.sort(np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SIGNATURE), axis=0)
            times = np.array([(s == row).sum(axis=0) for row in s])
            found.append(s[times.argmax(axis=0), np.arange(SIGNATURE)].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "typical"])


def _split(cutoff: float, expected: float):
    """Per document of a large node: whether its sketch is far from the typical one there, and the nodes it goes on to.

    Sketches of near duplicates differ at ``1 - cutoff`` of their positions or
    fewer.  What is nearer to the typical sketch than half of that has no
    near duplicate among the far ones, and stops.
    """
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                own, typical = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SIGNATURE)
                                for c in ("sketch", "typical"))
                distance = (own != typical).mean(axis=1) / (1 - cutoff)
                goes = np.flatnonzero(distance > 0.5)
                nodes, row = branches(batch.column("node").to_numpy().view(np.uint64)[goes], own[goes], expected)
                row = goes[row]
                offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("set_key"), batch.column("node"), pa.array(distance > 1.5),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(nodes.view(np.int64)))], ["set_key", "node", "far", "nodes"])
    return run


def _small_nodes(sets: DataFrame, cutoff: float, expected: float) -> tuple[DataFrame, DataFrame | None]:
    """``members`` (two or more set keys) of every distinct small node, and candidate groups found in large ones.

    In a large node all documents that are not far from the typical sketch
    share a candidate group.  Pairs with a far one are still to be found, so
    all that can be in such a pair go on; a node that no far one reaches has
    none.  Those that go on are less alike than the typical ones and lose each
    other, so every path ends.
    """
    going = sets.select("set_key", F.lit(True).alias("far"), F.explode("nodes").alias("node"))
    small, groups = None, None
    while True:
        sizes = (going.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("set_key").alias("first"), F.max("far").alias("open"))
                 .where("open and n > 1"))
        found = (going.join(sizes.where(F.col("n") <= NODE_SIZE).select("node"), "node").groupBy("node")
                 .agg(F.sort_array(F.collect_list("set_key")).alias("members")).select("members"))
        small = found if small is None else small.unionByName(found)
        share = F.pmod(F.xxhash64("set_key", "node"), F.lit(1 << 30)) / (1 << 30)
        large = cut_lineage(going.join(sizes.where(F.col("n") > NODE_SIZE).select("node", "n", "first"), "node")
                            .join(sets.select("set_key", "sketch"), "set_key")
                            .select("set_key", "node", "sketch", ((share < TYPICAL_OF / F.col("n")) | (F.col("set_key") == F.col("first"))).alias("sampled")))
        if large.isEmpty():
            return small.distinct(), groups
        typical = (large.where("sampled").groupBy("node").agg(F.collect_list("sketch").alias("sketches"))
                   .mapInArrow(_typical, "node bigint, typical binary"))
        split = cut_lineage(large.join(typical, "node").select("set_key", "node", "sketch", "typical")
                            .mapInArrow(_split(cutoff, expected), "set_key binary, node bigint, far boolean, nodes array<bigint>"))
        near = split.where("not far").select("set_key", F.unhex(F.hex("node")).alias("hub"))
        groups = near if groups is None else groups.unionByName(near)
        going = split.select("set_key", "far", F.explode("nodes").alias("node"))


def _similar_in_nodes(cutoff: float):
    """Candidate groups inside each node: members linked by sketches that agree often enough."""
    def run(batches):
        for batch in batches:
            members, groups = [], []
            for keys, sketches in zip(batch.column("keys").to_pylist(), batch.column("sketches").to_pylist()):
                s = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(keys), -1)
                near = np.stack([(s == row).mean(axis=1) for row in s]) >= cutoff
                label = components(near)
                for i, k in enumerate(label):
                    if near[i].sum() > 1:
                        members.append(keys[i])
                        groups.append(keys[k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(members, pa.binary()), pa.array(groups, pa.binary())], ["set_key", "hub"])
    return run


def components(linked: np.ndarray) -> np.ndarray:
    """Least reachable index of every node of a small symmetric link matrix (true diagonal)."""
    n = len(linked)
    label = np.arange(n)
    todo = linked.sum(axis=1) > 1
    for i in range(n):
        if todo[i]:
            reached = frontier = np.arange(n) == i
            while frontier.any():
                fresh = linked[frontier].any(axis=0) & ~reached
                reached, frontier = reached | fresh, fresh
            label[reached], todo[reached] = i, False
    return label


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of all pairs of sets of hashes."""
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = min(columns, 4096)
    for low in range(0, columns, max(width, 1)):
        part = slice(*np.searchsorted(column, [low, low + width]))
        present = np.zeros((len(sets), width), np.float32)
        present[owner[part], column[part] - low] = 1
        total += present @ present.T
    total[np.diag_indices(len(sets))] = sizes
    return total


def _confirm(percent: int, shingle_words: int):
    """Links by full sets inside one block or pair of blocks, as (set, least linked set) rows."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_key")
        found = [pd.DataFrame({"set_key": [], "hub": []})]
        for _, group in rows.groupby("candidate"):
            if len(group) < 2:
                continue
            sets = []
            for _, data, offsets in slices(pa.array(group["text"], pa.large_string())):
                hashes, first = shingle_sets(*word_hashes(data, offsets), shingle_words)
                sets += np.split(hashes, first[1:-1])
            common = overlaps(sets)
            sizes = np.array([len(s) for s in sets], float)
            linked = np.array([100.0 * row >= percent * (size + sizes - row) for row, size in zip(common, sizes)])
            label = components(linked)
            keys = group["set_key"].to_numpy()
            own = linked.sum(axis=1) > 1
            found.append(pd.DataFrame({"set_key": keys[own], "hub": keys[label[own]]}))
        return pd.concat(found)
    return run


def _confirmed(texts: DataFrame, wanted: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links between the documents that ``wanted`` sends to the same ``meetings``."""
    rows = wanted.select("set_key", "candidate", "meetings", F.col("sample.text_hash").alias("text_hash"),
                         F.col("sample.id").alias("id"))
    # hashed on both sides at any size: neither the texts nor the wanted rows have a size bound
    return cut_lineage(texts.join(rows.hint("shuffle_hash"), same_row(texts, rows, ["text_hash", "id"]))
                       .select("set_key", "candidate", "text", F.explode("meetings").alias("meeting"))
                       .groupBy("meeting").applyInPandas(_confirm(percent, shingle_words), "set_key binary, hub binary")
                       .distinct())


def _meeting(low: Column, high: Column, of: Column) -> Column:
    return F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"), of.cast("binary").alias("of"))


def _upto(n: Column) -> Column:
    """0 to ``n`` - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def _links(texts: DataFrame, groups: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Links by full sets that connect the documents of every candidate group as all its links would.

    A small group shares a task with others.  In a larger one each block meets
    itself and the hub, the document most often found similar to others.
    Documents that this leaves unconnected with the hub then meet everyone.
    """
    per_group = groups.groupBy("candidate").agg(
        F.ceil(F.sum("mass") / BLOCK_SHINGLES).alias("blocks"), F.max_by("set_key", F.struct("times", "set_key")).alias("centre"))
    placed = (groups.join(per_group, "candidate")
              .withColumn("block", F.pmod(F.xxhash64("set_key", F.lit(1)), "blocks")))
    bundles = F.greatest(F.lit(1), F.ceil(F.lit(groups.agg(F.sum("mass")).first()[0] or 0) / BLOCK_SHINGLES * 4))
    of = F.col("candidate")
    first = (F.when(F.col("blocks") == 1, F.array(_meeting(F.pmod(F.xxhash64("candidate"), bundles), F.lit(-1), F.lit(None))))
             .when(F.col("set_key") == F.col("centre"), F.transform(_upto(F.col("blocks")), lambda b: _meeting(b, b, of)))
             .otherwise(F.array(_meeting(F.col("block"), F.col("block"), of))))
    links = _confirmed(texts, placed.withColumn("meetings", first), percent, shingle_words)
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links

    parts = connected_components(links, "set_key", "hub")
    centres = per_group.where("blocks > 1").select("candidate", F.col("centre").alias("set_key")).join(parts, "set_key", "left")
    # the centre of a group may have no link at all; then everyone is apart
    split = cut_lineage(large.join(parts, "set_key", "left")
                        .join(centres.select("candidate", F.col("component").alias("main")), "candidate")
                        .withColumn("apart", ~F.coalesce(F.col("component") == F.col("main"), F.lit(False))))
    rest = (split.where("apart").groupBy("candidate").agg(F.ceil(F.sum("mass") / BLOCK_SHINGLES).alias("others")))
    own, others, blocks = F.pmod(F.xxhash64("set_key", F.lit(2)), "others"), F.col("others"), F.col("blocks")
    second = F.when(F.col("apart"), F.concat(
        F.transform(_upto(others), lambda o: _meeting(F.least(own, o), F.greatest(own, o), of)),
        F.transform(_upto(blocks), lambda b: _meeting(own, others + b, of))
    )).otherwise(F.transform(_upto(others), lambda o: _meeting(o, others + F.col("block"), of)))
    return links.unionByName(_confirmed(texts, split.join(rest, "candidate").withColumn("meetings", second), percent, shingle_words))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of anything but U+0020 and U+0009 to U+000D, with A-Z as
    a-z; a text with fewer than ``shingle_words`` words is one shingle.
    Returns one row per row of ``docs``: ``id_col``, ``text_hash`` (xxhash64
    of the text), ``n_shingles``, ``component_id`` (smallest id linked
    directly or through others, itself included), ``kept`` (the row has that
    id) and ``set_group`` (the group as a key of its own, null for documents
    without words).

    Null and blank texts have no shingles, link with nothing and are kept.
    Rows that repeat an id are documents of their own.  A null id counts only
    where a group has no other.  An empty table gives an empty result; other
    columns are not looked at.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                        F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"))
    id_type = texts.schema["id"].dataType.simpleString()
    profiles = cut_lineage(texts.mapInArrow(
        _profiles(shingle_words),
        f"id {id_type}, text_hash bigint, n_shingles bigint, set_key binary, sketch binary, nodes array<bigint>"))
    full = profiles.where(F.col("set_key").isNotNull())
    # one row per distinct set; the sketch and nodes of equal sets are equal
    sets = cut_lineage(full.groupBy("set_key").agg(
        F.first("sketch").alias("sketch"), F.first("nodes").alias("nodes"), F.first("n_shingles").alias("n_shingles"),
        F.min(F.struct("text_hash", "id")).alias("sample"), F.min("id").alias("least_id")))

    cutoff = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / SIGNATURE) ** 0.5
    members, links = _small_nodes(sets, cutoff, MARGIN * (100 / percent) ** STEPS)
    members = members.withColumn("at", F.xxhash64("members"))
    candidates = (members.select("at", F.explode("members").alias("set_key"))
                  .join(sets.select("set_key", "sketch"), "set_key")
                  .groupBy("at").agg(F.collect_list("set_key").alias("keys"), F.collect_list("sketch").alias("sketches"))
                  .mapInArrow(_similar_in_nodes(cutoff), "set_key binary, hub binary"))
    candidates = cut_lineage((candidates.unionByName(links) if links is not None else candidates)
                             .groupBy("set_key", "hub").agg(F.count(F.lit(1)).alias("times")))
    groups = (connected_components(candidates, "set_key", "hub")
              .withColumnRenamed("component", "candidate")
              .join(sets.select("set_key", "n_shingles", "sample"), "set_key")
              .join(candidates.groupBy("set_key").agg(F.sum("times").alias("times")), "set_key")
              .withColumn("mass", F.greatest("n_shingles", F.lit(LEAST_SHINGLES))))
    linked = connected_components(_links(texts, cut_lineage(groups), percent, shingle_words), "set_key", "hub")

    named = (sets.join(linked, "set_key", "left")
             .select("set_key", "least_id", F.coalesce("component", "set_key").alias("set_group")))
    least = named.groupBy("set_group").agg(F.min("least_id").alias("component_id"))
    by_set = named.join(least, "set_group").select("set_key", "set_group", "component_id")
    out = profiles.join(by_set, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(F.col("id").alias(id_col), "text_hash", "n_shingles", component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"), "set_group")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows without words are all kept, and all columns stay as they are.  Of
    equal rows one stays, whichever it is.
    """
    found = near_duplicates(docs, id_col, text_col, percent)
    last = F.struct(F.col(f"`{id_col}`").isNull().alias("no_id"), F.col(f"`{id_col}`").alias("id"), "text_hash")
    best = (found.where(F.col("set_group").isNotNull()).groupBy("set_group").agg(F.min(last).alias("best"))
            .select(F.col("best.id").alias("_id"), F.col("best.text_hash").alias("_hash")))
    blank = F.coalesce(F.regexp_replace(F.col(f"`{text_col}`"), r"[ \x09-\x0D]+", ""), F.lit("")) == ""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(f"`{id_col}`").alias("_id"),
                       F.xxhash64(F.col(f"`{text_col}`")).alias("_hash"), blank.alias("_blank"))
    kept = (rows.where("not _blank").join(best, same_row(rows, best, ["_id", "_hash"]), "left_semi")
            .dropDuplicates(["_id", "_hash"]))
    return rows.where("_blank").unionByName(kept).select(*[F.col("row")[c].alias(c) for c in docs.columns])
