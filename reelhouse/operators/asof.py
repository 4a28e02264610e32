"""As-of lookups: for each probe, the nearest event of its key before (or after) it.

Spark has no as-of join, and joining probes with the events of their key
would pair every probe with every event of a hot key.  Instead probes and
events are put in one order (key, position) and each probe takes the last
event seen before it: a forward fill (``keys.fill_forward``) over ranges of
that order, so a key holding a large share of the events is spread over
many tasks.  For "after" the positions are negated and the same fill runs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from reelhouse.operators.keys import fill_forward

_EPOCH = datetime.datetime(1970, 1, 1)


def _sort_value(df: DataFrame, c: str, negate: bool) -> Column:
    kind = df.schema[c].dataType
    if isinstance(kind, TimestampNTZType):
        v = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(c))
    elif isinstance(kind, TimestampType):
        v = F.unix_micros(F.col(c))
    else:
        v = F.col(c).cast("long")
    return -v if negate else v


def asof_lookup(probes: DataFrame, events: DataFrame, key: str, time_col: str,
                position: list[str], payload: list[str], direction: str = "before",
                probe_id: str = "probe_id", ranges: int | None = None) -> DataFrame:
    """``(probe_id, <payload>...)`` of the nearest event strictly before/after each probe.

    ``probes`` has ``probe_id``, ``key`` and the ``position`` columns;
    ``events`` has ``key``, the ``position`` columns and ``payload``.
    Positions (timestamps or integers) compare as a tuple.  Probes with no
    such event get NULL payload.  ``time_col`` is kept for callers that
    name the leading position column.
    """
    negate = direction != "before"
    keys = [f"_p{i}" for i in range(len(position))]
    val_type = F.struct(*[F.col(c) for c in payload])
    ev = events.select(F.col(key).alias("_k"),
                       *[_sort_value(events, c, negate).alias(n) for c, n in zip(position, keys)],
                       F.lit(1).alias("_kind"), val_type.alias("_val"),
                       F.lit(None).cast(probes.schema[probe_id].dataType).alias("_pid"))
    pr = probes.select(F.col(key).alias("_k"),
                       *[_sort_value(probes, c, negate).alias(n) for c, n in zip(position, keys)],
                       F.lit(0).alias("_kind"),
                       F.lit(None).cast(ev.schema["_val"].dataType).alias("_val"),
                       F.col(probe_id).alias("_pid"))
    # a probe sorts before an event at the same position, so "strictly" holds
    filled = fill_forward(ev.unionByName(pr), "_k", keys + ["_kind"], "_val", "_found",
                          ranges=ranges)
    return (filled.where(F.col("_kind") == 0)
            .select(F.col("_pid").alias(probe_id), *[F.col(f"_found.{c}").alias(c) for c in payload]))
