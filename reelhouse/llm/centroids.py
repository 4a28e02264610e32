"""K-means clusters of vectors in exact integers, with Orchard's nearest-centroid search.

Every centroid has a list of the others, nearest first.  A vector follows the
list of its centroid and jumps to the list of a closer one as soon as it finds
it.  By the triangle inequality it can stop once the list is more than twice
as far away as the vector itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage

#: components count in steps of 1 / SCALE
SCALE = 1024
#: larger components, in steps, could make a squared distance exceed 64 bits
LARGEST = 1 << 27


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of every vector; of equally near ones the first."""
    n, k = len(vectors), len(centroids)
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
    lists = np.array([[j for j in np.argsort(row, kind="stable") if j != i] for i, row in enumerate(between)], np.int64).reshape(k, k - 1)
    # a centroid farther than twice the distance d: between > 4 * d, written without overflow
    reach = (between - 1) // 4
    found = np.zeros(n, np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((n, k), bool)
    visited[:, 0] = True
    place = np.zeros(n, np.int64)
    going = np.arange(n)
    while True:
        going = going[place[going] < k - 1]
        other = lists[found[going], place[going]]
        within = reach[found[going], other] < distance[going]
        going, other = going[within], other[within]
        if not len(going):
            return found, distance
        place[going] += 1
        fresh = ~visited[going, other]
        rows, other = going[fresh], other[fresh]
        visited[rows, other] = True
        d = ((vectors[rows] - centroids[other]) ** 2).sum(axis=1)
        better = (d < distance[rows]) | ((d == distance[rows]) & (other < found[rows]))
        rows = rows[better]
        found[rows], distance[rows], place[rows] = other[better], d[better], 0


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> list:
    """Per cluster: its number, vectors, sum of distances and componentwise sum."""
    k, size = centroids.shape

    def run(batches):
        count, inertia, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            v = _matrix(batch.column("vector"), size)
            found, distance = nearest(v, centroids)
            for c in np.unique(found):
                own = found == c
                count[c] += own.sum()
                inertia[c] += distance[own].sum()
                sums[c] += v[own].sum(axis=0)
        full = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(full), pa.array(count[full]), pa.array(inertia[full]), pa.array(list(sums[full]), pa.list_(pa.int64()))],
            ["cluster", "n", "inertia", "sums"])

    parts = vectors.select("vector").mapInArrow(run, "cluster bigint, n bigint, inertia bigint, sums array<bigint>")
    return (parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("inertia").alias("inertia"),
                                         F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
            .collect())  # one row per cluster


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64,
                    clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Every vector's cluster after ``rounds`` of k-means.

    Components become ``floor(SCALE * x)`` and all further arithmetic is in
    whole numbers, so the result depends on nothing but the rows.  The first
    centroids are the vectors with the smallest SHA-256 of ``seed:id``;
    centroids are rounded down, and one without vectors stays.

    Returns ``id_col``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256`` (digest of the cluster's final centroid).

    Left out are vectors that are null, have another number of components
    than ``size``, or hold null, infinite or NaN components or ones whose
    distances 64 bits could not hold (131,072 and more).  Rows that repeat an
    id are vectors of their own; those with a null id are clustered like
    others and come last as first centroids.  With fewer vectors than
    ``clusters`` there are as many clusters as vectors, and an empty table
    gives an empty result.  Other columns are not looked at.
    """
    x = F.col(f"`{vector_col}`").cast("array<double>")
    usable = (F.size(x) == size) & F.forall(x, lambda c: F.coalesce(F.abs(c) < LARGEST // SCALE, F.lit(False)) & ~F.isnan(F.coalesce(c, F.lit(0.0))))
    vectors = cut_lineage(rows.where(x.isNotNull()).where(usable)
                          .select(F.col(f"`{id_col}`").alias("id"), F.transform(x, lambda c: F.floor(c * SCALE).cast("int")).alias("vector")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(digest.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(len(first), size)
    id_type = vectors.schema["id"].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    if not first:
        return rows.sparkSession.createDataFrame([], schema)
    for _ in range(rounds):
        for r in _totals(vectors, centroids):
            centroids[r.cluster] = [s // r.n for s in r.sums]
    inertia = np.zeros(len(first), np.int64)
    for r in _totals(vectors, centroids):
        inertia[r.cluster] = r.inertia
    digests = np.array([hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids], object)

    def assign(batches):
        for batch in batches:
            found, distance = nearest(_matrix(batch.column("vector"), size), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found.astype(np.int32)), pa.array(distance), pa.array(inertia[found]),
                 pa.array(np.full(len(found), inertia.sum())), pa.array(digests[found], pa.string())],
                [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return vectors.mapInArrow(assign, schema)
