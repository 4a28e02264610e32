"""Scalar expressions on hand-made values, including awkward ones."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from reelhouse.functions import (
    NULL_MARKER, collapse_newlines, leading_int, parse_amount_unit, parse_date_added,
    rounded_mean, split_tokens, trim_spaces,
)


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()[0]


def test_dates(spark):
    good = {"May 4, 2019": datetime.date(2019, 5, 4), "May 04, 2019": datetime.date(2019, 5, 4),
            "may 4, 2019": datetime.date(2019, 5, 4), " May 4, 2019": datetime.date(2019, 5, 4),
            "MAY 4, 2019  ": datetime.date(2019, 5, 4), "Sep 5, 2020": datetime.date(2020, 9, 5),
            "September 05, 2021": datetime.date(2021, 9, 5), "February 29, 2020": datetime.date(2020, 2, 29)}
    bad = ["February 30, 2020", "2020-01-05", "unknown", "May 4, 2019 x", "", "Sept 5, 2020",
           "May 4,2019", "May  4, 2019", "\tMay 4, 2019", "February 29, 2019", NULL_MARKER, None]
    for text, want in good.items():
        assert _one(spark, text, parse_date_added) == want, text
    for text in bad:
        assert _one(spark, text, parse_date_added) is None, text


def test_trim_only_spaces(spark):
    assert _one(spark, " \ta\t ", trim_spaces) == "\ta\t"
    assert _one(spark, "\u00a0x\u00a0", trim_spaces) == "\u00a0x\u00a0"
    once = _one(spark, "  a b  ", trim_spaces)
    assert _one(spark, once, trim_spaces) == once == "a b"


def test_newlines(spark):
    assert _one(spark, "one\r\n\ntwo\rthree \n four", collapse_newlines) == "one two three   four"


def test_tokens(spark):
    assert _one(spark, ",a, b ,, c,", split_tokens) == ["a", "b", "c"]
    assert _one(spark, ",a, b", lambda c: split_tokens(c, trim=False, drop_empty=False)) == ["", "a", " b"]
    assert _one(spark, "a.b,c|d", split_tokens) == ["a.b", "c|d"]


def test_durations(spark):
    df = spark.createDataFrame([("90 min",), (" 2 Seasons ",), ("abc",), ("90min",), (None,),
                                ("99999999999 min",), ("3 Séasons",)], "v string")
    amount, unit = parse_amount_unit("v")
    got = [tuple(r) for r in df.select(amount, unit).collect()]
    assert got == [(90, "min"), (2, "Seasons"), (None, None), (None, None), (None, None),
                   (None, None), (3, "Séasons")]
    assert _one(spark, "90 min", leading_int) == 90
    assert _one(spark, "abc", leading_int) is None


def test_rounded_mean_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (202, 201), (-201, 200), (1, 3), (2, 3), (0, 5)],
                               "s long, n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [1.01, 1.0, -1.01, 0.33, 0.67, 0.0]


def test_text_after_the_value_is_refused(spark):
    from reelhouse.functions.dates import parse_date_added

    df = spark.createDataFrame([("May 4, 2019",), ("May 4, 2019\n",), ("May 4, 2019\r\n",)], "d string")
    assert [r[0] is None for r in df.select(parse_date_added("d")).collect()] == [False, True, True]


def test_long_fields_and_surplus_cells():
    from reelhouse.functions.text import RAW_COLUMNS
    from reelhouse.sources.delivery import parse_file

    row = ["x"] * 7 + ["2020"] + ["x"] * 3 + ["d" * 200_000]
    lines = [",".join(RAW_COLUMNS), ",".join(row), ",".join(row + ["surplus"])]
    found = list(parse_file("a.csv", "\n".join(lines).encode()))
    assert [p for _, p, _ in found] == [None, None, "surplus_cells"]
    assert [len(v[11]) for _, _, v in found if v] == [200_000, 200_000]
