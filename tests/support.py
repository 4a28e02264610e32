"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return ("", None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("", None)
        return ("f", round(v, 6))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return ("d", v.strftime("%Y-%m-%d %H:%M:%S.%f"))
    if isinstance(v, datetime.date):
        return ("d", v.strftime("%Y-%m-%d 00:00:00.000000"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    recs = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted((tuple(_norm(v) for v in rec) for rec in recs), key=repr)


def assert_same(df, data_dir: str, sql: str, columns: list[str] | None = None):
    expected = duckdb_frame(data_dir, sql)
    if columns is None:
        columns = list(expected.columns)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns], (df.columns, columns)
    got = spark_rows(df)
    want = rows_of(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first: {str(diff)[:1500]}")
