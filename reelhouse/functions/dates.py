"""Reading the catalogue's free-text ``date_added`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import NULL_MARKER, trim_spaces

# English month names, January to December; a date may use the full name or
# its first three letters, in any case.
MONTHS = ["january", "february", "march", "april", "may", "june", "july",
          "august", "september", "october", "november", "december"]

_DATE_TEXT = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"


def _month_lookup() -> Column:
    pairs = []
    for number, name in enumerate(MONTHS, start=1):
        pairs += [F.lit(name), F.lit(number)]
        if name[:3] != name:
            pairs += [F.lit(name[:3]), F.lit(number)]
    return F.create_map(*pairs)


def parse_date_added(c: Column | str) -> Column:
    """Date from text such as ``September 5, 2021`` or ``sep 05, 2021``.

    The text, without outer U+0020 spaces, must be a month name (full or its
    first three letters, any case), one space, a one- or two-digit day, a
    comma, one space and a four-digit year, naming a real calendar date.
    Anything else, NULL and the missing-value marker give NULL; nothing fails.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = trim_spaces(c)
    month = F.element_at(_month_lookup(), F.lower(F.regexp_extract(text, _DATE_TEXT, 1)))
    day = F.regexp_extract(text, _DATE_TEXT, 2)
    year = F.regexp_extract(text, _DATE_TEXT, 3)
    iso = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return (F.when(c.isNull() | (c == F.lit(NULL_MARKER)), F.lit(None).cast("date"))
            .when(text.rlike(_DATE_TEXT) & month.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))
            .otherwise(F.lit(None).cast("date")))
