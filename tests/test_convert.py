"""Text-to-type conversions and scan-time formatting on hand-written cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airwaves.functions.convert import (
    parse_content_id,
    parse_play_time,
    parse_scan_time,
    scan_time_text,
)


def _one(spark, expr, *values, schema):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first()["x"]


def test_content_ids(spark):
    cases = {
        "007": 7, " 12 ": 12, "+5": 5, "-3": -3, "\t42\n": 42, "2147483647": 2147483647,
        "": None, "abc": None, "1.5": None, "1e3": None, "2147483648": None, "4294967296": None,
        "1 2": None, "12\u0085": None, "12\u2028": None, "ad-0171": None, " 12": None,
    }
    rows = [(k,) for k in cases]
    got = {
        r["t"]: r["v"]
        for r in spark.createDataFrame(rows, "t string").select("t", parse_content_id("t").alias("v")).collect()
    }
    assert got == cases


def test_scan_times(spark):
    cases = {
        "Monday, 27-Nov-17 15:10:00 CST": dt.datetime(2017, 11, 27, 15, 10),
        "Friday, 27-Nov-70 15:10:00 UTC": dt.datetime(1970, 11, 27, 15, 10),
        "Sunday, 01-jan-69 00:00:01 CDT": dt.datetime(2069, 1, 1, 0, 0, 1),
        "Tuesday, 29-Feb-17 10:00:00 CST": None,
        "Monday, 27-Nov-17 24:10:00 CST": None,
        "Monday, 27-Nov-17 15:10 CST": None,
        "27-Nov-17 15:10:00 CST": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_scan_time("t").alias("v")).collect()}
    assert got == cases


def test_play_times(spark):
    cases = [
        ("Monday, Nov 27", "12:05 AM", 2017, dt.datetime(2017, 11, 27, 0, 5)),
        ("Monday, Nov 27", "12:05 PM", 2017, dt.datetime(2017, 11, 27, 12, 5)),
        ("Monday, Nov 27", "3:04PM", 2017, dt.datetime(2017, 11, 27, 15, 4)),
        ("Monday, Nov 27", "", 2017, dt.datetime(2017, 11, 27, 0, 0)),
        ("Monday, Nov 27", "  \n", 2017, dt.datetime(2017, 11, 27, 0, 0)),
        ("Friday, nov-27", "3:04 pm", 2017, dt.datetime(2017, 11, 27, 15, 4)),
        ("Monday, Nov 27", " \n  3:04 PM ", 2017, dt.datetime(2017, 11, 27, 15, 4)),
        ("Thursday, Feb 29", "1:00 PM", 2017, None),
        ("Thursday, Feb 29", "1:00 PM", 2024, dt.datetime(2024, 2, 29, 13, 0)),
        ("", "1:00 PM", 2017, None),
        ("Monday, Nov 27", "13:04 PM", 2017, None),
        ("Monday, Nov 27", "0:04 AM", 2017, None),
        ("Monday, Nov 27", "3:64 AM", 2017, None),
    ]
    df = spark.createDataFrame(cases, "d string, t string, y int, want timestamp_ntz")
    got = df.select("want", parse_play_time("d", "t", F.col("y")).alias("v")).collect()
    assert [r["v"] for r in got] == [r["want"] for r in got]


def test_scan_time_text_follows_daylight_saving(spark):
    rows = [
        (dt.datetime(2017, 11, 27, 21, 10, 0, 999999, tzinfo=dt.timezone.utc), "Monday, 27-Nov-17 15:10:00 CST"),
        (dt.datetime(2017, 11, 5, 6, 59, 59, tzinfo=dt.timezone.utc), "Sunday, 05-Nov-17 01:59:59 CDT"),
        (dt.datetime(2017, 11, 5, 7, 0, 0, tzinfo=dt.timezone.utc), "Sunday, 05-Nov-17 01:00:00 CST"),
        (dt.datetime(2017, 9, 1, 5, 0, 0, tzinfo=dt.timezone.utc), "Friday, 01-Sep-17 00:00:00 CDT"),
    ]
    df = spark.createDataFrame(rows, "ts timestamp, want string")
    got = df.select("want", scan_time_text("ts").alias("v")).collect()
    assert [r["v"] for r in got] == [r["want"] for r in got]


def test_scan_time_text_ignores_session_zone(spark):
    ts = dt.datetime(2017, 11, 27, 21, 10, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(scan_time_text("ts").alias("v")).first()["v"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "Monday, 27-Nov-17 15:10:00 CST"


def test_a_final_line_break_or_second_60_is_no_time(spark):
    good, date, time = "Monday, 27-Nov-17 15:10:59 CST", "Monday, Nov 27", "3:04 PM"
    rows = [(good, date), (good.replace(":59", ":60"), date), (good + "\n", date + "\n"), (good, date + "\u0085")]
    df = spark.createDataFrame(rows, "scan string, date string")
    got = df.select(parse_scan_time("scan"), parse_play_time("date", F.lit(time))).collect()
    assert [r[0] for r in got] == [dt.datetime(2017, 11, 27, 15, 10, 59), None, None, dt.datetime(2017, 11, 27, 15, 10, 59)]
    assert [r[1] for r in got] == [dt.datetime(2017, 11, 27, 15, 4), dt.datetime(2017, 11, 27, 15, 4), None, None]
