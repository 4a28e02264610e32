"""Matching keys for people's names and titles."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(" +")


def key_of(text: str | None) -> str | None:
    """NFC form, lower-cased by Unicode rules, space runs collapsed, outer spaces removed."""
    if text is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", text).lower()).strip(" ")


@pandas_udf(StringType())
def _name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(key_of, na_action="ignore")


def name_key(c: Column | str) -> Column:
    """Case-, spacing- and Unicode-form-insensitive key of a name.

    Spark has no Unicode normalization function, so this runs as an
    Arrow-batched pandas UDF; apply it to distinct names, not to every credit.
    """
    return _name_key_udf(F.col(c) if isinstance(c, str) else c)
