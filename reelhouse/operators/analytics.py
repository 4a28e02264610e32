"""Grouping, ranking and ordering operators used by the business queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import rounded_mean


def top_k(df: DataFrame, measure: str, k: int, tie_break: list[str]) -> DataFrame:
    """First ``k`` rows by ``measure`` descending, ties by ``tie_break`` ascending.

    ``orderBy`` next to ``limit`` plans as TakeOrderedAndProject: each task
    keeps its own k best and only those are merged.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_break]).limit(k)


def rollup_count(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Row counts at every prefix level of ``keys``; rolled-up keys are NULL."""
    return df.rollup(*keys).agg(F.count(F.lit(1)).alias(count_col))


def lag_delta(df: DataFrame, partition: list[str], order: str, measure: str,
              out_col: str) -> DataFrame:
    """``measure`` minus its value on the previous ``order`` row of the partition.

    The first row of each partition gets NULL; gaps in ``order`` are skipped,
    not read as zero.  Input is already aggregated, so a partition holds one
    row per ``order`` value.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(out_col, F.col(measure) - F.lag(measure).over(w))


def exact_stats(df: DataFrame, keys: list[str], value: str, mean_col: str, min_col: str,
                max_col: str, count_col: str | None = None) -> DataFrame:
    """Exact rounded mean, minimum and maximum of an integer column per key."""
    aggs = [rounded_mean(F.sum(value), F.count(value)).alias(mean_col),
            F.min(value).alias(min_col), F.max(value).alias(max_col)]
    if count_col:
        aggs.insert(0, F.count(F.lit(1)).alias(count_col))
    return df.groupBy(*keys).agg(*aggs)


def unordered_pairs(members: DataFrame, group: str, item: str, a: str, b: str) -> DataFrame:
    """``(group, a, b)`` for each two different items sharing a group, a < b.

    This is a self-join on the group key: its output is the real number of
    co-occurring pairs, which the callers count; there is no cheaper exact way.
    """
    left = members.select(F.col(group), F.col(item).alias(a))
    right = members.select(F.col(group), F.col(item).alias(b))
    return left.join(right, group).where(F.col(a) < F.col(b))
