"""Delivered files, staged documents and the table store, checked against independent parsers."""

from __future__ import annotations

import hashlib
import io
import json
import os
import zipfile

import pandas as pd
import pytest

from reelhouse.functions.text import RAW_COLUMNS
from reelhouse.sources.store import TableStore
from tests.support import _norm


def _folders(root):
    return [os.path.join(root, n) for n in ("sf0.001", "sf0.01", "odd")
            if os.path.isdir(os.path.join(root, n))]


def _pandas_records(data: bytes):
    frame = pd.read_csv(io.BytesIO(data), dtype=str, keep_default_na=False, encoding="utf-8-sig")
    assert list(frame.columns) == RAW_COLUMNS
    out = []
    for rec in frame.itertuples(index=False, name=None):
        vals = [v if v != "" else None for v in rec]
        i = RAW_COLUMNS.index("release_year")
        vals[i] = int(vals[i]) if vals[i] is not None else None
        out.append(vals)
    return out


def _expected(folder, kind):
    files = pd.read_parquet(os.path.join(folder, "delivery_files.parquet"))
    rows = []
    for path, content in zip(files["path"], files["content"]):
        if not path.lower().endswith("." + kind):
            continue
        if kind == "csv":
            rows += [[path] + r for r in _pandas_records(content)]
            continue
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
            members = [m for m in archive.namelist() if m.lower().endswith(".csv")]
            datas = [(m, archive.read(m)) for m in members]
        except Exception:
            continue
        for m, data in datas:
            rows += [[path, m] + r for r in _pandas_records(data)]
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_unreadable_files(spark):
    # made-up files for the test: a truncated archive, an archive without CSV,
    # a CSV with a wrong header and a file of unknown kind
    good = io.BytesIO()
    with zipfile.ZipFile(good, "w") as z:
        z.writestr("README.txt", "x")
        z.writestr("a.CSV", ",".join(RAW_COLUMNS) + "\r\n" + ",".join(["s1"] + [""] * 11) + "\r\n")
    no_csv = io.BytesIO()
    with zipfile.ZipFile(no_csv, "w") as z:
        z.writestr("README.txt", "x")
    rows = [("in/a.zip", good.getvalue()), ("in/b.zip", good.getvalue()[:40]),
            ("in/c.zip", no_csv.getvalue()), ("in/d.csv", b"x,y\n1,2\n"), ("in/e.txt", b"")]
    files = spark.createDataFrame(rows, "path string, content binary")
    from reelhouse.sources import delivery
    parsed = delivery.parse_delivered_files(files)
    got = dict(delivery.unreadable_files(parsed).collect())
    assert got == {"in/b.zip": "corrupt_archive", "in/c.zip": "no_csv_member",
                   "in/d.csv": "bad_header", "in/e.txt": "unknown_extension"}
    recs = delivery.records_of(parsed).collect()
    assert [(r.source_path, r.member_name, r.show_id, r.type) for r in recs] == [
        ("in/a.zip", "a.CSV", "s1", None)]


def test_csv_round_trip_keeps_every_value(spark, workdir):
    from reelhouse.sources import csv_export
    # made-up awkward values for the test
    rows = [("a\"b", "", None, " x ", "l1\nl2", "c,d", "\r\n", 1),
            ("", None, "", "", " ", "\"", "x", None),
            (None, "é ", "tab\there", "\"\"", ",", "a\r\nb", "", 3)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, "
                                     "g string, n long")
    back = csv_export.write_csv(df, os.path.join(workdir, "t"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_export_round_trips_every_table(spark, sf001, workdir):
    from reelhouse.plans import business
    from reelhouse.sources import csv_export
    counts = dict(business.export_catalogue_csv(spark, sf001, workdir).collect())
    assert len(counts) == 10
    for name, n in counts.items():
        stored = TableStore(spark, os.path.join(workdir, "_tables")).read(name)
        back = csv_export.read_csv(spark, os.path.join(workdir, name), stored.schema)
        assert back.count() == n == stored.count()
        assert back.exceptAll(stored).isEmpty() and stored.exceptAll(back).isEmpty()


def test_csv_files_stay_small(spark, workdir, monkeypatch):
    from reelhouse.sources import csv_export
    monkeypatch.setattr(csv_export, "FILE_ROWS", 100)
    rows = spark.range(0, 1_000, 1, 1)
    back = csv_export.write_csv(rows, os.path.join(workdir, "many"))
    assert len(back.inputFiles()) == 10 and back.count() == 1_000
    assert len(csv_export.write_csv(rows, os.path.join(workdir, "one"), single_file=True).inputFiles()) == 1
