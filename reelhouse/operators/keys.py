"""Surrogate keys and occurrence numbers.

Dense keys are the 0-based rank of each distinct value in code-point order.
A global ``row_number()`` window would pull every value into one task, so
Spark's range partitioning puts the rows in order over many tasks; the result
is stored once, with each row's place in its range, and shifted by the sizes of
the ranges before it.  The result equals the global rank whatever the ranges
are, so ids never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import cut_lineage

# monotonically_increasing_id holds the partition number above this many bits
# and the row's place in its partition below them
_ROW_BITS = 33


def format_key(n: Column, prefix: str = "", pad: int = 0) -> Column:
    """``prefix`` plus ``n`` zero-padded to at least ``pad`` digits (never truncated)."""
    digits = n.cast("string")
    if pad > 0:
        digits = F.when(F.length(digits) < pad, F.lpad(digits, pad, "0")).otherwise(digits)
    return F.concat(F.lit(prefix), digits)


def dense_rank_ids(values: DataFrame, value_col: str, id_col: str = "id",
                   prefix: str = "", pad: int = 0, ranges: int | None = None) -> DataFrame:
    """Distinct non-NULL values of ``value_col`` with a dense, ordered id.

    Returns ``(value_col, id_col)``; ids are ``prefix`` plus the value's rank
    among all distinct values in ascending code-point order.
    """
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    ranked = ordered_positions(distinct, [value_col], None, "_rank", ranges)
    return ranked.select(value_col, format_key(F.col("_rank"), prefix, pad).alias(id_col))


def in_ranges(df: DataFrame, order: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` stored in ``order`` (NULLs first) with ``_range`` and the place ``_at`` of each row.

    Both ascend along the order.  ``ranges`` defaults to Spark's number of
    shuffle partitions.  No sort key reaches the driver.
    """
    sort = [F.col(c).asc_nulls_first() for c in order]
    split = df.repartitionByRange(ranges, *sort) if ranges else df.repartitionByRange(*sort)
    placed = split.sortWithinPartitions(*sort).withColumn("_at", F.monotonically_increasing_id())
    return cut_lineage(placed).withColumn("_range", F.shiftright("_at", _ROW_BITS))


def fill_forward(rows: DataFrame, key: str, order: list[str], value: str, out_col: str,
                 ranges: int | None = None) -> DataFrame:
    """``rows`` with ``out_col``: the last non-NULL ``value`` of an earlier row of the same key.

    Rows are ordered by ``order`` within each key.  The whole table is cut
    into ranges of (key, order); inside a range a window per key does the
    work, and each (range, key) takes over the last value of the same key
    from earlier ranges.  A key holding a large share of the rows spans many
    ranges and so many tasks.
    """
    last_of_range = F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_at")))
    return _from_earlier_rows(rows, key, order, value, out_col, ranges, last_of_range,
                              lambda c: F.last(c, ignorenulls=True), F.coalesce)


def running_max(rows: DataFrame, key: str, order: list[str], value: str, out_col: str,
                ranges: int | None = None) -> DataFrame:
    """``rows`` with ``out_col``: the greatest ``value`` of the earlier rows of the same key, NULL if none.

    Works in ranges like ``fill_forward``.
    """
    return _from_earlier_rows(rows, key, order, value, out_col, ranges, F.max(value), F.max, F.greatest)


def _from_earlier_rows(rows: DataFrame, key: str, order: list[str], value: str, out_col: str,
                       ranges: int | None, of_range: Column, pick, merge) -> DataFrame:
    """``pick`` of ``value`` over the earlier rows of the same key.

    ``of_range`` sums up a key's rows in one range, and ``merge`` joins what
    a row's own range and the ranges before it give.
    """
    before = Window.unboundedPreceding, -1
    b = in_ranges(rows, [key] + order, ranges)
    w = Window.partitionBy("_range", key).orderBy("_at").rowsBetween(*before)
    within = b.withColumn("_in", pick(value).over(w))
    # one row per (range, key)
    carry = (b.groupBy("_range", key).agg(of_range.alias("_sum"))
             .withColumn("_carry", pick("_sum").over(
                 Window.partitionBy(key).orderBy("_range").rowsBetween(*before)))
             .select(F.col("_range").alias("_r"), F.col(key).alias("_k2"), "_carry"))
    same = (within["_range"] == carry["_r"]) & within[key].eqNullSafe(carry["_k2"])
    return (within.join(carry, same)
            .withColumn(out_col, merge("_in", "_carry"))
            .drop("_range", "_at", "_in", "_carry", "_r", "_k2"))


def ordered_positions(df: DataFrame, order: list[str], weight: str | None = None,
                      out_col: str = "position", ranges: int | None = None) -> DataFrame:
    """``df`` with ``out_col``: total weight of the rows before each row in ``order``.

    Order is ascending with NULLs first, strings by code point.  Each range of
    the order is numbered on its own and shifted by the weight of the ranges
    before it, so no task holds more than about one range, however many rows
    share a leading key.  Rows with equal keys get positions in an arbitrary
    order.
    """
    placed = in_ranges(df, order, ranges)
    wcol = F.col(weight) if weight else F.lit(1)
    before = Window.unboundedPreceding, -1
    # one row per range
    offsets = (placed.groupBy("_range").agg(F.sum(wcol).alias("_size"))
               .select("_range", F.coalesce(F.sum("_size").over(
                   Window.orderBy("_range").rowsBetween(*before)), F.lit(0)).alias("_offset")))
    if weight:
        inside = F.coalesce(F.sum(wcol).over(
            Window.partitionBy("_range").orderBy("_at").rowsBetween(*before)), F.lit(0))
    else:
        inside = F.col("_at") - F.shiftleft("_range", _ROW_BITS)
    return (placed.withColumn("_inside", inside).join(offsets, "_range")
            .withColumn(out_col, F.col("_offset") + F.col("_inside"))
            .drop("_range", "_at", "_inside", "_offset"))


def occurrence_numbers(df: DataFrame, key_cols: list[str], order_cols: list[str],
                       weight: str | None = None, occurrence_col: str = "occurrence",
                       copies_col: str = "copies", ranges: int | None = None) -> DataFrame:
    """Number rows 1..copies within each key, ordered by ``order_cols`` (NULLs first).

    With ``weight`` a row stands for that many identical rows and gets the
    first of their numbers.  ``copies`` is the key's total weight.  Numbers
    come from global positions over range buckets, so a key with a huge
    number of rows is spread over many tasks.
    """
    wcol = F.col(weight) if weight else F.lit(1)
    placed = ordered_positions(df, key_cols + order_cols, weight, "_pos", ranges)
    per_key = placed.groupBy(*key_cols).agg(F.min("_pos").alias("_first"),
                                            F.sum(wcol).alias(copies_col))
    per_key = per_key.select(*[F.col(k).alias(f"_k_{k}") for k in key_cols], "_first", copies_col)
    cond = None
    for k in key_cols:
        c = placed[k].eqNullSafe(per_key[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return (placed.join(per_key, cond)
            .withColumn(occurrence_col, F.col("_pos") - F.col("_first") + 1)
            .drop("_pos", "_first", *[f"_k_{k}" for k in key_cols]))
