"""Damaged files give the records that arrived whole, wherever they were cut."""

from __future__ import annotations

import csv
import io
import zipfile

import pytest

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.sources.delivery import parse_file
from reelhouse.sources.salvage import salvage_file


def _csv(header, rows, quoting=csv.QUOTE_MINIMAL):
    out = io.StringIO()
    csv.writer(out, quoting=quoting).writerows([header, *rows])
    return out.getvalue().encode("utf-8")


def _zip(data, method=zipfile.ZIP_DEFLATED):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as archive:
        archive.writestr("README.txt", "made up for this test\n" * 3)
        archive.writestr("titles.CSV", data)
    return out.getvalue()


def _records(path, data):
    return [values for _, _, values in salvage_file(path, data) if values]


ROWS = [[f"s{i}", "Movie", 'a "quoted"\r\ntitle, Zoë', "", "x,y", "", "", str(1990 + i), "PG", "9 min", "Drama", "b\n" * i]
        for i in range(6)]
WHOLE = [[int(v) if c == "release_year" else v or None for c, v in zip(RAW_COLUMNS, r)] for r in ROWS]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_cut_anywhere(quoting):
    data = _csv(RAW_COLUMNS, ROWS, quoting)
    ends = [len(_csv(RAW_COLUMNS, ROWS[:n], quoting)) for n in range(len(ROWS) + 1)]
    for size in range(len(data) + 1):
        assert _records("a.csv", data[:size]) == WHOLE[:max(sum(end <= size for end in ends) - 1, 0)], size


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])
def test_archive_cut_anywhere(method):
    data = _zip(_csv(RAW_COLUMNS, ROWS), method)
    assert _records("a.ZIP", data) == WHOLE
    assert _records("a.zip", data[:data.index(b"PK\x01\x02")]) == WHOLE
    found = 0
    for size in range(len(data) + 1):
        got = _records("a.zip", data[:size])
        assert got == WHOLE[:len(got)] and len(got) >= found
        found = len(got)


def test_headers_and_reasons():
    header = ["source_note", " Title ", "SHOW_ID"]
    assert [v[:3] for v in _records("a.csv", b"\xef\xbb\xbf" + _csv(header, [["n", " t ", "s1"], ["n"]]))] == [
        ["s1", None, " t "], [None, None, None]]
    reasons = {"a.csv": b"show_id,title", "b.csv": b"title\nx\n", "c.txt": b"", "d.zip": b"PK", "e.csv": b"show_id\ns1"}
    assert {p: list(salvage_file(p, d))[-1][:2] for p, d in reasons.items()} == {
        "a.csv": ("no_whole_header", True), "b.csv": ("no_show_id_in_header", False), "c.txt": ("unknown_extension", False),
        "d.zip": ("no_csv_member", True), "e.csv": ("no_whole_record", True)}


def test_undamaged_files_give_what_ingestion_gives(spark, sf001):
    for r in spark.read.parquet(f"{sf001}/delivery_files.parquet").select("path", "content").collect():
        parsed = list(parse_file(r.path, bytes(r.content)))
        if all(problem is None for _, problem, _ in parsed):
            assert _records(r.path, bytes(r.content)) == [values for _, _, values in parsed], r.path
