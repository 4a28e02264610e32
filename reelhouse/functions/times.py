"""Conversions between wall-clock (TIMESTAMP_NTZ) values and instants (TIMESTAMP).

Streaming watermarks and event-time windows need instants.  The feed's
times are wall-clock values without a zone; they are mapped to the instant
whose UTC wall clock they equal, so hour windows align with the values
themselves whatever the session time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime.datetime(1970, 1, 1)


def wall_clock_to_instant(c: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
    return F.timestamp_micros(micros)


def instant_to_wall_clock(c: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(_EPOCH).cast("timestamp_ntz"))
