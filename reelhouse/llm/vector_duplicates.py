"""Near-duplicate embeddings by Euclidean p-stable hashing.

Vectors are scaled to length one, so that their distance tells their cosine.
A table projects them on random directions and rounds the results to steps;
vectors with equal steps share a bucket.  Inside buckets, cosines are
computed in double precision by blocks.  Links are counted where they are
found and never leave the task as pairs: a link belongs to the first table
in which both vectors share a bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.arrow_text import bound_batches, mix64
from reelhouse.llm.near_duplicates import components
from reelhouse.operators.graph import connected_components
from reelhouse.session import cut_lineage

#: rounding step of the projections of unit vectors
STEP = 2.0
#: unrelated vectors expected in a bucket; more projections keep it there as a table grows
CROWD = 256
#: chance that all tables miss a pair right at the threshold
MISS = 0.02
#: distinct vectors in a block
BLOCK = 2_000
#: rows of a block whose links are counted at once
STRIPE = 256


def collision(distance: float) -> float:
    """Chance that one rounded projection is equal for two vectors at this distance (Datar et al., 2004)."""
    x = STEP / distance
    normal = 0.5 * (1 + math.erf(-x / math.sqrt(2)))
    return 1 - 2 * normal - 2 / (math.sqrt(2 * math.pi) * x) * (1 - math.exp(-x * x / 2))


def table_sizes(n: int, cosine: float) -> tuple[int, int]:
    """Projections per table and number of tables for ``n`` vectors."""
    width = max(1, math.ceil(math.log(max(n / CROWD, 1)) / -math.log(collision(math.sqrt(2)))))
    near = collision(math.sqrt(2 - 2 * cosine)) ** width
    return width, math.ceil(math.log(MISS) / math.log(1 - near))


def _buckets(vectors: np.ndarray, width: int, tables: int, seed: int = 5) -> np.ndarray:
    """Bucket of every vector in every table (vectors x tables)."""
    rng = np.random.default_rng(seed)
    out = np.empty((len(vectors), tables), np.uint64)
    for t in range(tables):
        directions = rng.normal(size=(vectors.shape[1], width))
        steps = np.floor(vectors @ directions / STEP + rng.random(width)).astype(np.int64).astype(np.uint64)
        bucket = np.full(len(vectors), t, np.uint64)
        for i in range(width):
            bucket = mix64(bucket ^ steps[:, i])
        out[:, t] = bucket
    return out


def _unit(vectors) -> np.ndarray:
    stacked = np.stack(vectors).astype(float)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _hash(width: int, tables: int):
    def run(batches):
        for batch in batches:
            found = np.full(batch.num_rows, None, object)
            vectors = batch.column("vector").to_pylist()
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):  # vectors of different lengths never meet
                rows = np.flatnonzero(sizes == size)
                for i, keys in zip(rows, _buckets(_unit([vectors[i] for i in rows]), width, tables, 5 + int(size))):
                    found[i] = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "buckets"])
    return run


def _link(cosine: float):
    """Links inside a block or between two blocks of a bucket: counts per vector and local components."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors, buckets = _unit(rows["vector"]), np.stack(rows["buckets"])
        times, block = rows["times"].to_numpy(), rows["block"].to_numpy()
        table = int(rows["table"].iloc[0])
        near = vectors @ vectors.T >= cosine
        np.fill_diagonal(near, True)
        label = components(near)
        counted = near.copy()
        np.fill_diagonal(counted, False)
        if rows["high"].iloc[0] != rows["low"].iloc[0]:  # links inside each block are counted where it meets itself
            counted &= block[:, None] != block[None, :]
        links = np.zeros(len(rows), np.int64)
        for start in range(0, len(rows), STRIPE):
            a, b = np.nonzero(counted[start: start + STRIPE])
            a += start
            for earlier in range(table):  # links that an earlier table found are counted there
                new = buckets[a, earlier] != buckets[b, earlier]
                a, b = a[new], b[new]
            np.add.at(links, a, times[b])
        out = pd.DataFrame({"key": rows["key"], "hub": rows["key"].to_numpy()[label], "links": links})
        return out[(near.sum(axis=1) > 1)]
    return run


def near_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Vectors linked at a cosine of ``cosine`` or more, one row per row of ``rows``.

    Returns ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (the row has that id).  Equal vectors link with each other and are
    compared once.  Null, empty and zero vectors, and those with a null or
    non-finite component, link with nothing, as do vectors of different length
    with each other.  A pair right at the threshold is missed once in fifty
    times, a closer one far less often.  A group of distinct near copies
    larger than a block is compared block by block, at a cost that grows
    with the square of its size.
    """
    session = rows.sparkSession
    bound_batches(session)
    vector = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double") + F.lit(0.0))  # -0.0 becomes 0.0
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0)
    all_rows = rows.select(F.col(f"`{id_col}`").alias("id"), F.when(usable, vector).alias("vector"))
    all_rows = all_rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256)))
    distinct = cut_lineage(all_rows.where("key is not null").groupBy("key").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("times"), F.min("id").alias("least_id")))
    width, tables = table_sizes(distinct.count(), cosine)
    id_type = all_rows.schema["id"].dataType.simpleString()
    hashed = cut_lineage(distinct.mapInArrow(
        _hash(width, tables), f"key string, vector array<double>, times bigint, least_id {id_type}, buckets array<bigint>"))

    places = hashed.select("key", F.posexplode("buckets").alias("table", "bucket"))
    shared = places.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), blocks).cast("int")
    meeting = F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))))
    met = (places.join(shared, ["table", "bucket"]).select("key", "table", "bucket", own.alias("block"), meeting.alias("m"))
           .join(hashed.select("key", "vector", "times", "buckets"), "key")
           .select("key", "vector", "times", "buckets", "table", "bucket", "block", "m.low", "m.high"))
    links = cut_lineage(met.groupBy("table", "bucket", "low", "high").applyInPandas(_link(cosine), "key string, hub string, links bigint")
                        .groupBy("key", "hub").agg(F.sum("links").alias("links")))
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    linked = connected_components(links, "key", "hub")
    named = (hashed.select("key", "times", "least_id").join(counts, "key", "left").join(linked, "key", "left")
             .withColumn("component", F.coalesce("component", "key")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    by_key = named.join(least, "component").select("key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"))
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (all_rows.select("id", "key").join(by_key, "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))
