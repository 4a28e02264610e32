"""Numeric expressions: durations and exactly rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import trim_spaces

_AMOUNT_UNIT = r"^([0-9]+) (\p{L}+)\z"


def leading_int(c: Column | str, strict: bool = False) -> Column:
    """The integer before the first space, e.g. 90 for ``90 min``.

    With ``strict`` malformed text fails the query, as a database cast would;
    otherwise it gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    head = F.split_part(c, F.lit(" "), F.lit(1))
    return head.cast("int") if strict else head.try_cast("int")


def parse_amount_unit(c: Column | str) -> tuple[Column, Column]:
    """(amount, unit) from ``<digits> <word>`` after stripping outer spaces.

    Any other text, NULL or the missing-value marker gives (NULL, NULL).
    """
    c = F.col(c) if isinstance(c, str) else c
    text = trim_spaces(c)
    ok = text.rlike(_AMOUNT_UNIT)
    amount = F.regexp_extract(text, _AMOUNT_UNIT, 1).try_cast("int")
    good = ok & amount.isNotNull()
    return (F.when(good, amount),
            F.when(good, F.regexp_extract(text, _AMOUNT_UNIT, 2)))


def rounded_mean(total: Column, n: Column, places: int = 2) -> Column:
    """Exact mean ``total / n`` of integers, rounded half away from zero.

    Integer arithmetic only, so 201/200 gives 1.01 and 202/201 gives 1.0;
    averaging in floating point or rounding twice would not.
    """
    scale = 10 ** places
    num = F.abs(total).cast("long") * F.lit(2 * scale) + n
    den = n * F.lit(2)
    quotient = (num - F.pmod(num, den)) / den
    return F.when(n > 0, F.signum(total) * quotient / F.lit(float(scale))).cast("double")
