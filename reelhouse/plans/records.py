"""Jobs over the raw catalogue records: cleaning steps and data-quality reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import parse_date_added
from reelhouse.functions.numbers import parse_amount_unit
from reelhouse.functions.text import (
    LIST_COLUMNS, NULL_MARKER, RAW_COLUMNS, collapse_newlines, is_missing, split_tokens,
    trim_spaces,
)
from reelhouse.operators import modeling
from reelhouse.operators.keys import occurrence_numbers
from reelhouse.session import new_work_dir, read_table
from reelhouse.sources.store import TableStore

_DURATION_IN_RATING = r"^[0-9]+ min\z"
_GOOD_DURATION = r"^[0-9]+ (min|Season|Seasons)\z"


def duration_in_rating(rating: str) -> Column:
    """True where a rating holds a film duration such as ``90 min``."""
    return trim_spaces(rating).rlike(_DURATION_IN_RATING)


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged raw catalogue snapshot (``title_records``), twelve columns."""
    return read_table(spark, data_dir, "title_records").select(*RAW_COLUMNS)


def replace_null_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with every string cell equal to the missing-value text made NULL."""
    return modeling.replace_null_marker(raw_records(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with a value in every column, after markers become NULL."""
    return modeling.drop_incomplete(replace_null_marker(spark, data_dir), RAW_COLUMNS)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with outer U+0020 spaces stripped from every string column."""
    return modeling.trim_strings(raw_records(spark, data_dir))


def _list_cells(raw: DataFrame, with_show: bool) -> DataFrame:
    """One row per (record, list column) with a usable cell, in a single scan."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("list_column"), F.col(c).alias("cell")) for c in LIST_COLUMNS]))
    cols = ["show_id"] if with_show else []
    return (raw.select(*cols, cells.alias("c"))
            .select(*cols, "c.list_column", "c.cell")
            .where(~is_missing("cell")))


def explode_list_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (list_column, token) over the four list columns of the raw records."""
    cells = _list_cells(raw_records(spark, data_dir), with_show=False)
    return (cells.select("list_column", F.explode(split_tokens("cell")).alias("token"))
            .distinct())


def explode_show_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (show_id, list_column, token) over the raw records."""
    cells = _list_cells(raw_records(spark, data_dir), with_show=True)
    return (cells.select("show_id", "list_column", F.explode(split_tokens("cell")).alias("token"))
            .distinct())


def raw_token_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens exactly as a bare comma split gives them, with the rows yielding each."""
    cells = _list_cells(raw_records(spark, data_dir), with_show=False)
    pieces = F.array_distinct(split_tokens("cell", trim=False, drop_empty=False))
    return (cells.select("list_column", F.explode(pieces).alias("raw_token"))
            .groupBy("list_column", "raw_token").agg(F.count(F.lit(1)).alias("rows")))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's date_added text next to the date it reads as (or NULL)."""
    return raw_records(spark, data_dir).select(
        "show_id", F.col("date_added").alias("date_added_raw"),
        parse_date_added("date_added").alias("date_added"))


def collapse_description_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's description made single-line."""
    return raw_records(spark, data_dir).select(
        "show_id", collapse_newlines("description").alias("description"))


def parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's duration split into leading amount and unit."""
    amount, unit = parse_amount_unit("duration")
    return raw_records(spark, data_dir).select(
        "show_id", F.col("duration").alias("duration_raw"),
        amount.alias("amount"), unit.alias("unit"))


def dedupe_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with exact repeats removed (NULLs equal)."""
    return raw_records(spark, data_dir).distinct()


def _versions(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with their multiplicity: exact copies collapse map-side."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))


def record_occurrence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of each show id 1..copies in a fixed column order.

    Exact copies are counted first (map-side), then each distinct version
    is numbered from its global position in (show_id, columns) order, so a
    show id with a huge number of rows is spread over many tasks; identical
    rows take consecutive numbers.
    """
    versions = _versions(raw_records(spark, data_dir))
    numbered = occurrence_numbers(versions, ["show_id"], RAW_COLUMNS[1:], "_copies", "_first_no")
    start = F.col("_first_no")
    return (numbered.select("show_id", "title", "description",
                            F.explode(F.sequence(start, start + F.col("_copies") - 1)).alias("occurrence"),
                            "copies")
            .withColumn("occurrence", F.col("occurrence").cast("int")))


def raw_show_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show ids held by more than one raw row, with copies and distinct versions."""
    return (_versions(raw_records(spark, data_dir))
            .groupBy("show_id").agg(F.sum("_copies").alias("copies"),
                                    F.count(F.lit(1)).alias("versions"))
            .where("copies > 1"))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, NULLs, markers, empty and padded cells, distinct values."""
    raw = raw_records(spark, data_dir)
    strings = {f.name for f in raw.schema.fields if f.dataType.typeName() == "string"}
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"),
                 F.lit(c in strings).alias("is_text")) for c in RAW_COLUMNS]))
    long = raw.select(cells.alias("c")).select("c.*")
    counts = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.col("is_text") & (F.col("v") == F.lit(NULL_MARKER))).alias("markers"),
        F.count_if(F.col("is_text") & (F.col("v") == F.lit(""))).alias("empties"),
        F.count_if(F.col("is_text") & (F.col("v").startswith(" ") | F.col("v").endswith(" ")))
        .alias("padded"))
    distinct = (long.where(F.col("v").isNotNull()).select("column_name", "v").distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (counts.join(distinct, "column_name", "left")
            .select("column_name", "rows", "nulls", "markers", "empties", "padded",
                    F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")))


def validate_records(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reasons`` (sorted, unique) and ``valid`` (no reason).

    Reasons: ``missing_<column>``, ``bad_date``, ``bad_duration``,
    ``duration_in_rating`` and ``repeated_show_id`` (the id's rows differ).
    """
    row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    mixed = (raw.groupBy("show_id")
             .agg((~F.min(row).eqNullSafe(F.max(row))).alias("_mixed")))
    text = {f.name for f in raw.schema.fields if f.dataType.typeName() == "string"}
    checks = [F.when(is_missing(c) if c in text else F.col(c).isNull(), F.lit(f"missing_{c}"))
              for c in RAW_COLUMNS]
    date_present = ~is_missing("date_added")
    checks.append(F.when(date_present & parse_date_added("date_added").isNull(), F.lit("bad_date")))
    checks.append(F.when(~is_missing("duration") & ~F.col("duration").rlike(_GOOD_DURATION),
                         F.lit("bad_duration")))
    checks.append(F.when(~is_missing("rating") & trim_spaces("rating").rlike(_DURATION_IN_RATING),
                         F.lit("duration_in_rating")))
    checks.append(F.when(F.col("_mixed"), F.lit("repeated_show_id")))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(*checks), lambda r: r.isNotNull())))
    return (raw.join(mixed, raw["show_id"].eqNullSafe(mixed["show_id"]), "left")
            .drop(mixed["show_id"])
            .withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop("_mixed"))


def quarantine_invalid_records(spark: SparkSession, data_dir: str,
                               store: TableStore | None = None) -> DataFrame:
    """Split raw records into a clean table and a quarantine table with reasons.

    Writes ``clean_records`` (valid rows, raw columns) and
    ``quarantined_records`` (invalid rows with reasons) and returns one
    ``(show_id, valid, reasons)`` row per input row.
    """
    store = store or TableStore(spark, new_work_dir(spark, "quarantine"))
    checked = store.overwrite("_checked_records", validate_records(raw_records(spark, data_dir)))
    store.overwrite("clean_records", checked.where("valid").select(*RAW_COLUMNS))
    store.overwrite("quarantined_records", checked.where("NOT valid").select(*RAW_COLUMNS, "reasons"))
    return checked.select("show_id", "valid", "reasons")


def invalid_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct date_added texts that are present but unreadable, with their counts."""
    raw = raw_records(spark, data_dir)
    bad = raw.where(~is_missing("date_added") & parse_date_added("date_added").isNull())
    return bad.groupBy(F.col("date_added").alias("date_added_raw")).agg(
        F.count(F.lit(1)).alias("rows"))


def rating_duration_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose rating holds a film duration such as ``90 min``."""
    raw = raw_records(spark, data_dir)
    return (raw.where(duration_in_rating("rating"))
            .select("show_id", "rating", "duration"))
