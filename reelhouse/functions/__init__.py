"""Column expressions used throughout the catalogue jobs."""

from reelhouse.functions.dates import parse_date_added
from reelhouse.functions.names import name_key
from reelhouse.functions.numbers import leading_int, parse_amount_unit, rounded_mean
from reelhouse.functions.text import (
    FACT_COLUMNS,
    LIST_COLUMNS,
    NULL_MARKER,
    RAW_COLUMNS,
    collapse_newlines,
    is_missing,
    null_if_marker,
    split_tokens,
    trim_spaces,
)

__all__ = [
    "FACT_COLUMNS", "LIST_COLUMNS", "NULL_MARKER", "RAW_COLUMNS",
    "collapse_newlines", "is_missing", "leading_int", "name_key",
    "null_if_marker", "parse_amount_unit", "parse_date_added", "rounded_mean",
    "split_tokens", "trim_spaces",
]
