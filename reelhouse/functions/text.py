"""Text cleaning expressions for raw catalogue records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the staging store writes for a missing value (its rendering of a NaN number).
NULL_MARKER = '{"$numberDouble": "NaN"}'

# The twelve columns of a raw catalogue record, in their delivered order.
RAW_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
]

# Comma-separated list columns, each the source of one dimension.
LIST_COLUMNS = ["director", "cast", "country", "listed_in"]

# Columns of the shows fact table, in order.
FACT_COLUMNS = [
    "show_id", "type", "title", "release_year", "date_added", "rating",
    "duration", "description",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_marker(c: Column | str, marker: str = NULL_MARKER) -> Column:
    """NULL where the cell equals the missing-value marker exactly."""
    c = _col(c)
    return F.when(c == F.lit(marker), F.lit(None)).otherwise(c)


def is_missing(c: Column | str, marker: str = NULL_MARKER) -> Column:
    """True for NULL or the exact missing-value marker."""
    c = _col(c)
    return c.isNull() | (c == F.lit(marker))


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(_col(c), F.lit(" "))


def collapse_newlines(c: Column | str) -> Column:
    """Replace every maximal run of CR and LF characters by one space."""
    return F.regexp_replace(_col(c), r"[\r\n]+", " ")


def split_tokens(c: Column | str, trim: bool = True, drop_empty: bool = True,
                 separator: str = ",") -> Column:
    """Split a list cell on a literal separator into an array of tokens.

    With ``trim`` each token loses outer U+0020 spaces; with ``drop_empty``
    empty tokens vanish.  A NULL cell gives NULL (so ``explode`` yields nothing).
    """
    parts = F.split(_col(c), _literal_pattern(separator))
    if trim:
        parts = F.transform(parts, lambda t: F.trim(t, F.lit(" ")))
    if drop_empty:
        parts = F.filter(parts, lambda t: t != F.lit(""))
    return parts


def _literal_pattern(separator: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in separator)
