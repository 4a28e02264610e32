"""Graph algorithms over membership tables (nodes linked through shared groups).

Two actors are neighbours when they share a show.  Materializing those
edges would emit every pair of a show's cast, so neither algorithm does:
components start from one star per show (members linked to its least
member), whose nodes then merge, and breadth-first search walks the bipartite
actor-show graph, where a step from an actor to its shows and back reaches
exactly its neighbours.
Loop state is written to the shared folder every round.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage

log = logging.getLogger(__name__)


def _undirected(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(memberships: DataFrame, node: str, group: str,
                         nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)``: component is the smallest node reachable from it.

    ``nodes`` adds members of no group, which stay alone.
    """
    out, _ = components_and_rounds(memberships, node, group)
    if nodes is not None:
        alone = nodes.select(F.col(node)).distinct().join(out, node, "left_anti")
        out = out.unionByName(alone.withColumn("component", F.col(node)))
    return out


def _contraction(edges: DataFrame, salt: int | None) -> DataFrame:
    """``(u, to)``: the first of each node and its neighbours, in the nodes' own order or in a shuffled one."""
    def place(c: str):
        rank = F.lit(0).cast("long") if salt is None else F.xxhash64(F.lit(salt), c)
        return F.struct(rank.alias("rank"), F.col(c).alias("n"))

    nearest = _undirected(edges).groupBy("u").agg(F.min(place("v")).alias("m"))
    return nearest.select("u", F.least(place("u"), "m")["n"].alias("to"))


def components_and_rounds(memberships: DataFrame, node: str, group: str) -> tuple[DataFrame, int]:
    """``(node, component)`` of every member, and the rounds taken to the fixed point.

    Each group first links its members to its least member (a star, not a
    clique, so no pairs are emitted).  Every round then merges each node into
    one of its neighbours, so that the graph shrinks by a share and all rounds
    together move a small multiple of the first one's edges.  The first round
    takes the least neighbour, which merges whole stars at once, later ones the
    first in a shuffled order, which shortens chains however they are numbered.
    Once no edge is left, the merges are followed back.  A NULL group links
    nobody.
    """
    members = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).where(F.col("g").isNotNull())
    least_member = members.groupBy("g").agg(F.min("n").alias("c"))
    edges = cut_lineage(members.join(least_member, "g").where(F.col("n") != F.col("c"))
                        .select(F.col("n").alias("u"), F.col("c").alias("v")).distinct())
    merges = []
    while not edges.isEmpty():
        merges.append(cut_lineage(_contraction(edges, len(merges) or None)))
        a, b = (merges[-1].select(F.col("u").alias(end), F.col("to").alias(f"{end}_to")) for end in ("u", "v"))
        edges = cut_lineage(edges.join(a, "u").join(b, "v").where(F.col("u_to") != F.col("v_to"))
                            .select(F.least("u_to", "v_to").alias("u"), F.greatest("u_to", "v_to").alias("v")).distinct())
    log.info("connected components converged after %d rounds", len(merges))
    nodes = memberships.select(F.col(node).alias("n")).distinct()
    if not merges:
        return nodes.select(F.col("n").alias(node), F.col("n").alias("component")), 0
    roots = merges.pop()
    rounds = len(merges) + 1
    while merges:
        onward = roots.select(F.col("u").alias("to"), F.col("to").alias("root"))
        roots = merges.pop().join(onward, "to", "left").select("u", F.coalesce("root", "to").alias("to"))
    roots = cut_lineage(roots)
    names = roots.groupBy("to").agg(F.min("u").alias("component"))
    labels = roots.join(names, "to").select(F.col("u").alias("n"), "component")
    out = nodes.join(labels, "n", "left").select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
    return cut_lineage(out), rounds


def distances_from(memberships: DataFrame, node: str, group: str, source: str) -> DataFrame:
    """``(node, distance)`` for every node reachable from ``source`` (itself at 0).

    Breadth-first search over the bipartite graph: each round expands the
    frontier to its unvisited groups, then to their unvisited members.
    """
    spark = memberships.sparkSession
    edges = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    visited = cut_lineage(edges.where(F.col("n") == F.lit(source)).select("n").distinct()
                          .withColumn("distance", F.lit(0)))
    seen_groups = spark.createDataFrame([], "g " + edges.schema["g"].dataType.simpleString())
    frontier = visited.select("n")
    for step in count(1):
        groups = frontier.join(edges, "n").select("g").distinct().join(seen_groups, "g", "left_anti")
        groups = cut_lineage(groups)
        if groups.isEmpty():
            break
        seen_groups = cut_lineage(seen_groups.unionByName(groups))
        reached = (groups.join(edges, "g").select("n").distinct()
                   .join(visited.select("n"), "n", "left_anti"))
        reached = cut_lineage(reached)
        if reached.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(reached.withColumn("distance", F.lit(step))))
        frontier = reached
    edges.unpersist()
    return visited.select(F.col("n").alias(node), F.col("distance").cast("int"))
