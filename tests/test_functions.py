"""Column functions: strict integers, code-point lengths, blank text and archive landing times."""

from __future__ import annotations

import datetime


from tablesync.functions.files import landing_time
from tablesync.functions.text import code_points, is_blank, longer_than, strict_bigint


def test_strict_bigint(spark):
    cases = [("42", 42), (" 7\t", 7), ("+5", 5), ("-0", 0), ("007", 7), ("9223372036854775807", 2**63 - 1),
             ("-9223372036854775808", -(2**63)), ("9223372036854775808", None), ("1.0", None), ("1e3", None),
             ("", None), (" ", None), ("٣", None), ("12a", None), ("- 1", None), (None, None)]
    df = spark.createDataFrame(cases, "text string, expected long")
    got = df.select("text", "expected", strict_bigint("text").alias("got")).collect()
    assert [(r.text, r.got) for r in got if r.got != r.expected] == []


def test_code_points_count_characters_not_bytes(spark):
    df = spark.createDataFrame([("é",), ("😀😀",), ("a" * 255 + "😀",), (None,)], "t string")
    got = df.select(code_points("t").alias("n"), longer_than("t", 255).alias("over")).collect()
    assert [(r.n, r.over) for r in got] == [(1, False), (2, False), (256, True), (None, False)]


def test_blank(spark):
    texts = ["", "  \t", " x ", " ", "\u00a0", "\u2003\n", "\u00a0x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.b for r in df.select(is_blank("t").alias("b")).collect()] == [True, True, False, True, True, True, False]


def test_landing_time_from_archive_paths(spark):
    df = spark.createDataFrame(
        [("2026-03-02-1.json.gz",), ("activity/2026-03-02-13/writer-000.json",), ("no-date.json",)], "p string")
    got = [r.t for r in df.select(landing_time("p").alias("t")).collect()]
    assert got == [datetime.datetime(2026, 3, 2, 1), datetime.datetime(2026, 3, 2, 13), None]
