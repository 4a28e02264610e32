"""One large CSV file gives the same records however it is cut."""

from __future__ import annotations

import csv
import io
import os

import numpy as np

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.sources.bulk_csv import file_pieces, parse_pieces


def expected(data: bytes) -> list[tuple]:
    rows = csv.reader(io.StringIO(data.decode("utf-8"), newline=""))
    header = next(rows)
    out = []
    for n, row in enumerate(rows, 1):
        named = {k: v or None for k, v in zip(header, row)}
        out.append((n, *(int(named[c]) if c == "release_year" and named[c] else named.get(c) for c in RAW_COLUMNS)))
    return out


def rows_of(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def made_up_file() -> bytes:
    """Records quoted in records, line ends, quotes and commas in fields, long fields and missing cells."""
    rng = np.random.default_rng(8)
    parts = ['"', ",", "\r\n", "\n", "é🙂", "word ", "s9,Movie,\r\n", '""', " "]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    writer.writerow(RAW_COLUMNS)
    for i in range(60):
        text = "".join(rng.choice(parts, rng.integers(0, 300 if i % 20 == 0 else 12)))
        writer.writerow([f"s{i}", "Movie", text, "", None, "France", " May 1, 2020", 1990 + i, "PG", "90 min", "Dramas", text[::-1]])
    return out.getvalue().encode()


def test_any_cut_gives_the_same_records(spark):
    data = made_up_file()
    want = expected(data)
    rng = np.random.default_rng(9)
    for cuts in ([], range(1, len(data), 7), sorted(rng.integers(0, len(data), 40).tolist())):
        edges = [0, *cuts, len(data)]
        pieces = [(3 * i, data[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        shuffled = [pieces[i] for i in rng.permutation(len(pieces))]
        assert rows_of(parse_pieces(spark.createDataFrame(shuffled, "piece_no long, content binary"))) == want
    open_end = spark.createDataFrame([(1, data[:-2]), (2, None)], "piece_no long, content binary")
    assert rows_of(parse_pieces(open_end)) == want
    assert parse_pieces(open_end.limit(0)).count() == 0


def test_file_read_in_byte_ranges(spark, workdir):
    data, path = made_up_file(), os.path.join(workdir, "catalogue.csv")
    with open(path, "wb") as f:
        f.write(data)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        for ranges in (1, 3, 11):
            spark.conf.set(size, str(len(data) // ranges + 1))
            pieces = file_pieces(spark, path)
            assert pieces.rdd.getNumPartitions() >= ranges
            assert rows_of(parse_pieces(pieces)) == expected(data)
    finally:
        spark.conf.set(size, before)
