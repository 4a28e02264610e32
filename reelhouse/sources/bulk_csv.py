"""One very large CSV file, parsed by many tasks at once.

A line feed ends a record only outside quotes, and whether a byte lies in
quotes depends on every quote before it.  So the quotes of all pieces are
counted first, and their running sum tells for each piece how it begins.  A
second running sum numbers the records.  Each piece then parses the records
that lie in it; those cut by its ends are put together from their parts.  No
task holds more than a piece or a record.
"""

from __future__ import annotations

import csv
import io
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.operators.keys import ordered_positions
from reelhouse.session import cut_lineage
from reelhouse.sources.delivery import _year

QUOTE, LINE_FEED = 34, 10
RECORD_SCHEMA = "record_no bigint, " + ", ".join(
    f"`{c}` {'bigint' if c == 'release_year' else 'string'}" for c in RAW_COLUMNS)


def file_pieces(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file on shared storage as ``(piece_no, content)``, read in byte ranges by many tasks.

    Spark hands out whole lines of each range; the lines that one task reads
    together make a piece.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("line"))

    def join(batches):
        start, lines_before = None, 0
        for batch in batches:
            starts = batch.column("start").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(starts)) + 1).tolist(), len(starts)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if starts[a] != start:
                    start, lines_before = starts[a], 0
                content = b"\n".join([*batch.column("line").slice(a, b - a).to_pylist(), b""])
                # a range of n bytes has n lines at most, so twice its start keeps the order of the file
                yield pa.RecordBatch.from_arrays(
                    [pa.array([2 * int(start) + lines_before]), pa.array([content], pa.binary())], ["piece_no", "content"])
                lines_before += b - a

    return lines.mapInArrow(join, "piece_no bigint, content binary")


def _record_ends(content: bytes, quoted: bool) -> np.ndarray:
    """Places after each line feed outside quotes; ``quoted`` tells whether the piece begins inside."""
    data = np.frombuffer(content, np.uint8)
    inside = (np.cumsum(data == QUOTE) + quoted) % 2 == 1
    return np.flatnonzero((data == LINE_FEED) & ~inside) + 1


def _count(batches):
    """Quotes of each piece, and the records that end in it if it begins outside or inside quotes."""
    for batch in batches:
        contents = [c or b"" for c in batch.column("content").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("piece_no"), pa.array([c.count(b'"') for c in contents], pa.int64()),
             *(pa.array([len(_record_ends(c, quoted)) for c in contents], pa.int64()) for quoted in (False, True))],
            ["piece_no", "quotes", "ends_outside", "ends_inside"])


def _cells(text: bytes) -> list[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return list(csv.reader(io.StringIO(text.decode("utf-8"), newline="")))


def _records(rows: list[tuple[int, list[str]]], places: list[int | None]) -> pa.RecordBatch:
    """Numbered rows as an Arrow batch; ``places`` has the column of each field, None if there is none."""
    rows = [(n, cells) for n, cells in rows if cells]
    columns = [pa.array([n for n, _ in rows], pa.int64())]
    for name, place in zip(RAW_COLUMNS, places):
        values = [(cells[place] or None) if place is not None and place < len(cells) else None for _, cells in rows]
        columns.append(pa.array([_year(v) for v in values], pa.int64()) if name == "release_year" else pa.array(values, pa.string()))
    return pa.RecordBatch.from_arrays(columns, ["record_no", *RAW_COLUMNS])


def _whole_records(places: list[int | None]):
    """The records that begin and end in one piece."""
    def run(batches):
        for batch in batches:
            for content, quoted, number in zip(*(batch.column(c).to_pylist() for c in ("content", "quoted", "records_before"))):
                ends = _record_ends(content or b"", quoted)
                if len(ends) > 1:
                    rows = _cells(content[ends[0]: ends[-1]])
                    yield _records(list(enumerate(rows, number + 1)), places)
    return run


def _parts(batches):
    """What a piece holds of records that begin before it or end after it."""
    for batch in batches:
        numbers, pieces, parts = [], [], []
        for content, quoted, number, piece in zip(*(batch.column(c).to_pylist() for c in ("content", "quoted", "records_before", "piece_no"))):
            ends = _record_ends(content or b"", quoted)
            head = content[: ends[0]] if len(ends) else content
            tail = content[ends[-1]:] if len(ends) else b""
            for n, part in ((number, head), (number + len(ends), tail)):
                if part:
                    numbers.append(n)
                    pieces.append(piece)
                    parts.append(part)
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(pieces, pa.int64()), pa.array(parts, pa.binary())],
                                         ["record_no", "piece_no", "part"])


def _joined(places: list[int | None]):
    def run(batches):
        for batch in batches:
            for number, parts in zip(batch.column("record_no").to_pylist(), batch.column("parts").to_pylist()):
                yield _records([(number, row) for row in _cells(b"".join(p["part"] for p in parts))], places)
    return run


def parse_pieces(pieces: DataFrame) -> DataFrame:
    """Raw records of the CSV file that ``pieces`` (piece_no, content) make in ascending order.

    ``record_no`` is a record's place in the file, from 1.  Fields are
    matched by the names in the header; one that it lacks is null, and so is
    an empty cell.  The pieces may be cut anywhere, and the same bytes cut in
    other places give the same rows.  A blank line is no record but keeps its
    number.
    """
    counts = cut_lineage(pieces.mapInArrow(_count, "piece_no bigint, quotes bigint, ends_outside bigint, ends_inside bigint"))
    quotes = ordered_positions(counts, ["piece_no"], "quotes", "quotes_before")
    ends = quotes.select("piece_no", (F.col("quotes_before") % 2 == 1).alias("quoted"),
                         F.when(F.col("quotes_before") % 2 == 1, F.col("ends_inside")).otherwise(F.col("ends_outside")).alias("ends"))
    begins = cut_lineage(ordered_positions(ends, ["piece_no"], "ends", "records_before").drop("ends"))
    placed = pieces.join(begins, "piece_no").select("piece_no", "content", "quoted", "records_before")
    cut = (placed.mapInArrow(_parts, "record_no bigint, piece_no bigint, part binary")
           .groupBy("record_no").agg(F.array_sort(F.collect_list(F.struct("piece_no", "part"))).alias("parts")))
    # one record; it begins the first piece with content and so is always among the cut ones
    first = cut.where("record_no = 0").select("parts.part").first()
    if first is None:
        return pieces.sparkSession.createDataFrame([], RECORD_SCHEMA)
    header = [name.removeprefix("\ufeff") for name in (_cells(b"".join(first[0])) or [[]])[0]]
    if "show_id" not in header:
        raise ValueError("the file's first record is no header of catalogue records")
    places = [header.index(c) if c in header else None for c in RAW_COLUMNS]
    return (placed.mapInArrow(_whole_records(places), RECORD_SCHEMA)
            .unionByName(cut.where("record_no > 0").mapInArrow(_joined(places), RECORD_SCHEMA)))
