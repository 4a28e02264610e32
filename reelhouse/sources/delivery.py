"""Delivered catalogue files (CSV and ZIP of CSV) to raw records.

The files arrive as rows ``(path, delivered_at, size_bytes, content)``.
Spark's CSV reader cannot open bytes held in a column or inside a ZIP, and
a file with quoted line breaks cannot be split, so each file is parsed
whole inside ``mapInArrow``: files are spread over tasks by Spark, parsing
is per file, and every task streams its output as Arrow batches.  Nothing
passes through the driver.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelhouse.functions.text import RAW_COLUMNS

PARSED_SCHEMA = StructType(
    [StructField("source_path", StringType()), StructField("member_name", StringType()),
     StructField("problem", StringType())]
    + [StructField(c, LongType() if c == "release_year" else StringType()) for c in RAW_COLUMNS])

_ARROW_SCHEMA = pa.schema([pa.field(f.name, pa.int64() if f.dataType == LongType() else pa.string())
                           for f in PARSED_SCHEMA.fields])


def file_kind(path: str) -> str | None:
    lower = path.lower()
    if lower.endswith(".csv"):
        return "csv"
    if lower.endswith(".zip"):
        return "zip"
    return None


def _year(text: str | None) -> int | None:
    if text is None:
        return None
    try:
        return int(text.strip(" "))
    except ValueError:
        return None


def parse_csv_bytes(data: bytes):
    """Records of one CSV file as lists of 12 values, or raise ValueError('bad_header').

    A row with more than 12 cells gives a record of its first 12; after the last
    record of such a file ValueError('surplus_cells') reports it.
    """
    csv.field_size_limit(sys.maxsize)
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError as err:
        raise ValueError("bad_header") from err
    if text.startswith("\ufeff"):
        text = text[1:]
    rows = csv.reader(io.StringIO(text, newline=""))
    header = next(rows, None)
    if header != RAW_COLUMNS:
        raise ValueError("bad_header")
    surplus = False
    for row in rows:
        if not row:
            continue
        surplus |= len(row) > len(RAW_COLUMNS)
        row = (row + [""] * len(RAW_COLUMNS))[: len(RAW_COLUMNS)]
        values = [v if v != "" else None for v in row]
        values[RAW_COLUMNS.index("release_year")] = _year(values[RAW_COLUMNS.index("release_year")])
        yield values
    if surplus:
        raise ValueError("surplus_cells")


def parse_file(path: str, content: bytes):
    """(member_name, problem, values) for every record or problem of one file."""
    kind = file_kind(path)
    if kind is None:
        yield None, "unknown_extension", None
        return
    if kind == "csv":
        try:
            for values in parse_csv_bytes(content):
                yield None, None, values
        except ValueError as err:
            yield None, str(err), None
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [m for m in archive.namelist() if m.lower().endswith(".csv")]
    except (zipfile.BadZipFile, EOFError, OSError, ValueError):
        yield None, "corrupt_archive", None
        return
    if not members:
        yield None, "no_csv_member", None
        return
    for member in members:
        try:
            data = archive.read(member)
        except (zipfile.BadZipFile, EOFError, OSError, zlib.error, ValueError, RuntimeError):
            yield member, "corrupt_archive", None
            continue
        try:
            for values in parse_csv_bytes(data):
                yield member, None, values
        except ValueError as err:
            yield member, str(err), None


def _parse_batches(batches, chunk_rows: int = 4096):
    names = [f.name for f in PARSED_SCHEMA.fields]
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        out = {n: [] for n in names}
        for path, content in zip(paths, contents):
            for member, problem, values in parse_file(path, content or b""):
                out["source_path"].append(path)
                out["member_name"].append(member)
                out["problem"].append(problem)
                for c, v in zip(RAW_COLUMNS, values or [None] * len(RAW_COLUMNS)):
                    out[c].append(v)
                if len(out["source_path"]) >= chunk_rows:
                    yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)
                    out = {n: [] for n in names}
        if out["source_path"]:
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW_SCHEMA)


def parse_delivered_files(files: DataFrame) -> DataFrame:
    """Every record and every problem of the delivered files.

    Rows with ``problem`` NULL are records (``member_name`` is the archive
    member, NULL for a plain CSV); other rows name a file (or member) that
    could not be read: ``unknown_extension``, ``corrupt_archive``,
    ``no_csv_member`` or ``bad_header``.
    """
    return files.select("path", "content").mapInArrow(_parse_batches, PARSED_SCHEMA)


def records_of(parsed: DataFrame, with_member: bool = True) -> DataFrame:
    cols = ["source_path"] + (["member_name"] if with_member else []) + RAW_COLUMNS
    return parsed.where(F.col("problem").isNull()).select(*cols)


def problems_of(parsed: DataFrame) -> DataFrame:
    """One ``(path, reason)`` per unreadable file (the first reason if several)."""
    return (parsed.where(F.col("problem").isNotNull())
            .groupBy(F.col("source_path").alias("path"))
            .agg(F.min("problem").alias("reason")))


def unreadable_files(parsed: DataFrame) -> DataFrame:
    """Files that yield no record at all, with the reason."""
    has_rows = parsed.where(F.col("problem").isNull()).select(
        F.col("source_path").alias("path")).distinct()
    return problems_of(parsed).join(has_rows, "path", "left_anti")


def redelivered(files: DataFrame) -> DataFrame:
    """Files whose bytes repeat an earlier delivery: ``(path, original_path, copies)``.

    Files are grouped by a SHA-256 digest of their content (with the size),
    so only digests, not contents, are shuffled.  The original is the
    earliest delivery, ties to the smaller path.
    """
    keyed = files.select("path", "delivered_at", "size_bytes",
                        F.sha2(F.col("content"), 256).alias("digest"))
    groups = keyed.groupBy("digest", "size_bytes").agg(
        F.min_by("path", F.struct("delivered_at", "path")).alias("original_path"),
        F.count(F.lit(1)).alias("copies"))
    return (keyed.join(groups, ["digest", "size_bytes"])
            .where(F.col("path") != F.col("original_path"))
            .select("path", "original_path", "copies"))
