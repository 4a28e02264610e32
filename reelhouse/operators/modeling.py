"""Dimensional modelling: raw records to a fact, dimensions and bridges.

The catalogue model is a snowflake: ``shows`` (fact) plus, for each list
column, a dimension of its distinct members with dense ids and a bridge of
(show_id, member id) pairs.  The model is described by data (``Dimension``)
so the same operators serve any list column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_date_added
from reelhouse.functions.text import (
    FACT_COLUMNS, NULL_MARKER, RAW_COLUMNS, collapse_newlines, split_tokens, trim_spaces,
)
from reelhouse.operators.keys import dense_rank_ids


@dataclass(frozen=True)
class Dimension:
    """One list column and the dimension and bridge built from it."""
    source: str      # list column of the raw record
    table: str       # dimension table name
    value: str       # dimension value column
    id: str          # surrogate id column
    pad: int         # minimum number of digits in the id
    bridge: str      # bridge table name
    prefix: str = "dt"


# The catalogue's four dimensions, in the order their tables are written.
CATALOGUE_DIMENSIONS = (
    Dimension("director", "directors", "director", "director_id", 5, "rt_show_directors"),
    Dimension("cast", "casting", "actor", "actor_id", 6, "rt_show_casting"),
    Dimension("listed_in", "genres", "genres", "genre_id", 3, "rt_show_genres"),
    Dimension("country", "countries", "country", "country_id", 3, "rt_show_countries"),
)

TABLE_ORDER = ("shows",) + tuple(d.table for d in CATALOGUE_DIMENSIONS) + tuple(
    d.bridge for d in CATALOGUE_DIMENSIONS)


def replace_null_marker(df: DataFrame, marker: str = NULL_MARKER,
                        columns: list[str] | None = None) -> DataFrame:
    """Every string cell equal to ``marker`` exactly becomes NULL."""
    strings = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    targets = [c for c in (columns or strings) if c in strings]
    return df.withColumns({c: F.when(F.col(c) == F.lit(marker), F.lit(None)).otherwise(F.col(c))
                           for c in targets})


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip outer U+0020 spaces from every (or the named) top-level string column."""
    strings = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    targets = [c for c in (columns or strings) if c in strings]
    return df.withColumns({c: trim_spaces(c) for c in targets})


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep rows with a value in every (or every named) column; NaN counts as missing."""
    return df.dropna(how="any", subset=columns or df.columns)


def clean_records(raw: DataFrame) -> DataFrame:
    """Kept raw rows: markers nulled, ``date_added`` parsed, incomplete rows dropped.

    List columns keep their raw text; the other columns are not yet trimmed.
    """
    return drop_incomplete(
        replace_null_marker(raw.select(*RAW_COLUMNS))
        .withColumn("date_added", parse_date_added("date_added")),
        RAW_COLUMNS)


def fact_rows(kept: DataFrame, extra: dict | None = None) -> DataFrame:
    """Kept rows projected to the fact columns (trimmed, single-line description).

    ``extra`` adds named columns computed from the kept row, so a fact row
    can carry, say, a label taken from a list column.
    """
    extra = extra or {}
    fact = trim_strings(kept.select(*FACT_COLUMNS, *[v.alias(k) for k, v in extra.items()]),
                        [c for c in FACT_COLUMNS])
    return fact.withColumn("description", collapse_newlines("description"))


def build_fact(kept: DataFrame) -> DataFrame:
    """The ``shows`` fact: trimmed strings, single-line description, exact repeats removed."""
    return fact_rows(kept).distinct()


def show_tokens(kept: DataFrame, dimension: Dimension) -> DataFrame:
    """Distinct ``(show_id, token)`` pairs of one list column of the kept rows."""
    return (kept.select(trim_spaces("show_id").alias("show_id"),
                        F.explode(split_tokens(dimension.source)).alias("token"))
            .distinct())


def build_dimension(tokens: DataFrame, dimension: Dimension) -> DataFrame:
    """``(value, id)`` for each distinct token, ids dense in code-point order."""
    return dense_rank_ids(tokens.select(F.col("token").alias(dimension.value)),
                          dimension.value, dimension.id, dimension.prefix, dimension.pad)


def build_bridge(tokens: DataFrame, dim: DataFrame, dimension: Dimension) -> DataFrame:
    """Distinct ``(show_id, id)`` pairs resolving each token against its dimension."""
    return (tokens.join(dim, tokens["token"] == dim[dimension.value])
            .select("show_id", dimension.id).distinct())


def normalize(raw: DataFrame, dimensions=CATALOGUE_DIMENSIONS, cache: bool = False) -> CatalogueModel:
    """One raw table to the nine tables of the catalogue model.

    With ``cache`` the kept rows are persisted, for jobs that write every
    table in turn; such a job calls ``release(tables)`` once it has written
    them.  A single query leaves them lazy and lets Spark plan it whole.
    """
    kept = clean_records(raw)
    if cache:
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    return CatalogueModel(kept, dimensions)


class CatalogueModel(Mapping):
    """The nine tables of one normalization, each planned when first asked for.

    Dimension ids need one small job (a count of distinct members), so a
    query pays for the dimensions it reads and no others.
    """

    def __init__(self, kept: DataFrame, dimensions=CATALOGUE_DIMENSIONS):
        self._kept = kept
        self._dims = {d.table: d for d in dimensions}
        self._bridges = {d.bridge: d for d in dimensions}
        self._names = ["shows"] + list(self._dims) + list(self._bridges) + ["_kept"]
        self._built: dict[str, DataFrame] = {"_kept": kept}
        self._tokens: dict[str, DataFrame] = {}

    def _token_pairs(self, d: Dimension) -> DataFrame:
        if d.table not in self._tokens:
            self._tokens[d.table] = show_tokens(self._kept, d)
        return self._tokens[d.table]

    def members(self, table: str) -> DataFrame:
        """``(show_id, <value>)`` of a dimension, straight from the kept rows' lists.

        The same rows as its bridge joined with its dimension, without making ids.
        """
        d = self._dims[table]
        return self._token_pairs(d).withColumnRenamed("token", d.value)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            if name == "shows":
                self._built[name] = build_fact(self._kept)
            elif name in self._dims:
                d = self._dims[name]
                self._built[name] = build_dimension(self._token_pairs(d), d)
            elif name in self._bridges:
                d = self._bridges[name]
                self._built[name] = build_bridge(self._token_pairs(d), self[d.table], d)
            else:
                raise KeyError(name)
        return self._built[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Take ``df`` (for instance the stored copy) as the table ``name`` from now on."""
        self._built[name] = df

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def release(tables: dict[str, DataFrame]) -> None:
    """Unpersist what ``normalize`` cached."""
    kept = tables.get("_kept")
    if kept is not None:
        kept.unpersist()


def long_form(tables: dict[str, DataFrame], dimensions=CATALOGUE_DIMENSIONS) -> DataFrame:
    """The nine tables as rows of ``(table_name, row_key, member_key)``.

    shows gives (shows, show_id, NULL); a dimension (name, id, value); a bridge
    (name, show_id, member id).  Shows are listed once per distinct show_id.
    """
    parts = [tables["shows"].select(F.lit("shows").alias("table_name"),
                                    F.col("show_id").alias("row_key"),
                                    F.lit(None).cast("string").alias("member_key")).distinct()]
    for d in dimensions:
        parts.append(tables[d.table].select(F.lit(d.table).alias("table_name"),
                                            F.col(d.id).alias("row_key"),
                                            F.col(d.value).alias("member_key")))
    for d in dimensions:
        parts.append(tables[d.bridge].select(F.lit(d.bridge).alias("table_name"),
                                             F.col("show_id").alias("row_key"),
                                             F.col(d.id).alias("member_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
