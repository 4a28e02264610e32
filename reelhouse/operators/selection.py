"""Exact order statistics per group without gathering any group in one place.

To find the k-th smallest integer of a group, the candidate range of each
(group, target) is cut into ``buckets`` equal slices; one aggregation counts
the values per slice (combined map-side, so a hot group costs no more than
any other), the slice holding rank k becomes the new range, and k is made
relative to it.  Every round shrinks each range by the bucket factor, so
integers spanning R values need about log(R) / log(buckets) rounds; the
state carried between rounds is one row per (group, target).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage


def nearest_rank_values(values: DataFrame, group: str, value: str, fractions: dict[str, float],
                        buckets: int = 4096) -> DataFrame:
    """``(group, n, <name>...)``: for each fraction p, the smallest value v such
    that at least p of the group's values are <= v (nearest-rank percentile).

    ``value`` must be an integral column; NULLs are ignored.
    """
    v = values.select(F.col(group).alias("grp"), F.col(value).cast("long").alias("x")).where(
        F.col("x").isNotNull())
    stats = v.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"),
                                 F.max("x").alias("hi"))
    targets = [F.struct(F.lit(name).alias("name"), F.lit(p).alias("p")) for name, p in fractions.items()]
    state = stats.select("grp", "n", "lo", "hi", F.explode(F.array(*targets)).alias("t")).select(
        "grp", "n", F.col("t.name").alias("name"),
        F.greatest(F.ceil(F.col("t.p") * F.col("n")), F.lit(1)).cast("long").alias("k"),
        "lo", "hi")
    state = cut_lineage(state)
    while True:
        if state.where(F.col("lo") < F.col("hi")).isEmpty():
            break
        open_ = state.where(F.col("lo") < F.col("hi")).withColumn(
            "width", F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(buckets)).cast("long"))
        counts = (v.join(open_.select("grp", "name", "lo", "hi", "width"), "grp")
                  .where((F.col("x") >= F.col("lo")) & (F.col("x") <= F.col("hi")))
                  .groupBy("grp", "name", ((F.col("x") - F.col("lo")) / F.col("width"))
                           .cast("long").alias("b"))
                  .agg(F.count(F.lit(1)).alias("c")))
        # at most ``buckets`` rows per (group, target)
        w = Window.partitionBy("grp", "name").orderBy("b")
        cum = counts.withColumn("upto", F.sum("c").over(w)).withColumn("before", F.col("upto") - F.col("c"))
        chosen = (cum.join(open_.select("grp", "name", "k"), ["grp", "name"])
                  .where((F.col("before") < F.col("k")) & (F.col("k") <= F.col("upto")))
                  .select("grp", "name", "b", "before"))
        moved = (open_.join(chosen, ["grp", "name"])
                 .select("grp", "n", "name", (F.col("k") - F.col("before")).alias("k"),
                         (F.col("lo") + F.col("b") * F.col("width")).alias("lo"),
                         F.least(F.col("hi"), F.col("lo") + (F.col("b") + 1) * F.col("width") - 1)
                         .alias("hi")))
        state = cut_lineage(state.where(F.col("lo") >= F.col("hi")).unionByName(moved))
    wide = state.groupBy("grp", "n").pivot("name", list(fractions)).agg(F.first("lo"))
    return wide.withColumnRenamed("grp", group)
