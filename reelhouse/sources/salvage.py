"""Whole records of delivered files that were cut short or have unusual headers.

``sources.delivery`` rejects such files.  Here a file gives every record whose
closing line end arrived: an archive is read from its front, member by member,
so its directory at the end is not needed, and a header may name the columns in
any order.  Files are spread over tasks by Spark and each is read on its own.
"""

from __future__ import annotations

import csv
import struct
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.sources.delivery import file_kind

_TYPES = {c: pa.int64() if c == "release_year" else pa.string() for c in RAW_COLUMNS}
_ARROW_SCHEMA = pa.schema([("path", pa.string()), ("record_no", pa.int64()), ("problem", pa.string()),
                           ("cut_short", pa.bool_()), *_TYPES.items()])
SALVAGED_SCHEMA = "path string, record_no bigint, problem string, cut_short boolean, " + ", ".join(
    f"`{c}` {'bigint' if c == 'release_year' else 'string'}" for c in RAW_COLUMNS)

# A member of a ZIP archive starts with this mark and the header fields after it:
# version, flags, method, time, date, checksum, packed size, size, lengths of name and extra field.
_MEMBER, _MEMBER_HEADER = b"PK\x03\x04", struct.Struct("<4s5H3I2H")
_DIRECTORY_END = b"PK\x05\x06"
_STORED, _DEFLATED = 0, 8
_END = "\0end of data"


def archive_members(data: bytes) -> Iterator[tuple[str, bytes]]:
    """``(name, content)`` of each member as far as its bytes are there and decompress."""
    at = data.find(_MEMBER)
    while 0 <= at <= len(data) - _MEMBER_HEADER.size:
        _, _, flags, method, _, _, _, packed, _, name_size, extra_size = _MEMBER_HEADER.unpack_from(data, at)
        start = at + _MEMBER_HEADER.size
        name = data[start:start + name_size].decode("utf-8", "replace")
        start += name_size + extra_size
        end, content = start + packed, b""
        if method == _DEFLATED and not flags & 1:
            content, end = _inflate(data, start)
        elif method == _STORED and not flags & 1:
            content = data[start:end]
        yield name, content
        at = data.find(_MEMBER, end)


def _inflate(data: bytes, start: int, step: int = 1 << 16) -> tuple[bytes, int]:
    """What decompresses from ``start`` on, and where the compressed bytes end."""
    unpacker, parts, at = zlib.decompressobj(-zlib.MAX_WBITS), [], start
    try:
        while at < len(data) and not unpacker.eof:
            parts.append(unpacker.decompress(data[at:at + step]))
            at += step
    except zlib.error:
        pass
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data)


def whole_records(data: bytes) -> Iterator[list[str] | None]:
    """The CSV records whose closing LF is there; then None if something follows the last one."""
    csv.field_size_limit(sys.maxsize)
    text = data[:data.rfind(b"\n") + 1].decode("utf-8-sig", "replace")

    def lines():
        at = 0
        while at < len(text):
            end = text.index("\n", at) + 1
            yield text[at:end]
            at = end
        # an open quote takes this line into the last record
        yield _END

    held = None
    try:
        for record in csv.reader(lines()):
            if held:
                yield held
            held = record
    except csv.Error:
        held = None
    if held != [_END] or not data.endswith(b"\n"):
        yield None


def _year(text: str | None) -> int | None:
    try:
        year = int(text.strip(" ")) if text else None
    except ValueError:
        return None
    return year if year is None or abs(year) < 1 << 63 else None


def salvage_file(path: str, content: bytes) -> Iterator[tuple[str | None, bool, list | None]]:
    """``(problem, cut_short, values)``: every record's values, then one entry on the file as a whole."""
    kind = file_kind(path)
    sources, cut, problem = [content], False, None
    if kind == "zip":
        cut = _DIRECTORY_END not in content
        sources = (member for name, member in archive_members(content) if name.lower().endswith(".csv"))
        problem = "no_csv_member"
    elif kind is None:
        sources, problem = [], "unknown_extension"
    found = False
    for source in sources:
        places, problem = None, "no_whole_header"
        for record in whole_records(source):
            if record is None:
                cut = True
            elif places is None:
                names = [name.strip(" ").lower() for name in record]
                places = [names.index(c) if c in names else None for c in RAW_COLUMNS]
                if "show_id" not in names:
                    problem = "no_show_id_in_header"
                    break
                problem = "no_whole_record"
            else:
                values = [(record[at] or None) if at is not None and at < len(record) else None for at in places]
                values[RAW_COLUMNS.index("release_year")] = _year(values[RAW_COLUMNS.index("release_year")])
                found = True
                yield None, False, values
    yield None if found else problem, cut, None


def _salvage_batches(batches, chunk_rows: int = 4096):
    rows = []
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            for number, (problem, cut, values) in enumerate(salvage_file(path, content.as_py() or b""), 1):
                rows.append((path, number if values else None, problem, cut, *(values or [None] * len(RAW_COLUMNS))))
                if len(rows) >= chunk_rows:
                    yield _batch(rows)
                    rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)


def salvage(files: DataFrame) -> DataFrame:
    """Every whole record of the files ``(path, content)``, numbered within its file.

    Each file has one more row, without ``record_no``: ``problem`` says why it
    gave no record (NULL if it did) and ``cut_short`` whether its end is missing.
    """
    return files.select("path", "content").mapInArrow(_salvage_batches, SALVAGED_SCHEMA)
