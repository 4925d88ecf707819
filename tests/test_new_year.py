"""Play dates without a year, dated by their scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airwaves import queries
from airwaves.functions.convert import parse_play_time, play_year, year_at_scan
from airwaves.operators.staging import type_staging
from airwaves.sources.playlog import decode_log


def latest(month: int, day: int, scan: dt.date) -> dt.date | None:
    for year in range(scan.year, scan.year - 9, -1):
        try:
            if dt.date(year, month, day) <= scan:
                return dt.date(year, month, day)
        except ValueError:
            pass
    return None


def test_latest_year_that_has_the_date(spark):
    scans = [dt.date(*d) for d in [(2018, 1, 1), (2017, 12, 31), (2020, 2, 28), (2020, 2, 29), (2021, 3, 1), (2001, 1, 5), (2003, 7, 7)]]
    dates = [("Jan", 1, 1), ("Dec", 12, 31), ("Feb", 2, 28), ("Feb", 2, 29), ("MAR", 3, 1), ("Jul", 7, 8), ("Feb", 2, 30)]
    rows = [(f"Sunday, {name} {d}", f"{s:%A, %d-%b-%y} 00:10:00 CST", latest(m, d, s)) for s in scans for name, m, d in dates]
    rows += [("", rows[0][1], None), (rows[0][0], "", None)]
    frame = spark.createDataFrame(rows, "playdate string, scantime string, want date")
    got = frame.select("want", parse_play_time("playdate", F.lit("11:59 PM"), play_year("playdate", "scantime")).cast("date"))
    assert [tuple(r) for r in got.collect()] == [(want, want) for _, _, want in rows]


def test_scan_time_is_read_once_for_all_that_depends_on_it(spark, tmp_path, capsys):
    row = (1, "Monday, 01-Jan-18 00:10:00 CST", "Sunday, Dec 31", "11:59 PM", "7", False)
    names = "seq long, scantime string, playdate string, playtime string, contentid string, corrupt boolean"
    spark.createDataFrame([row], names).write.parquet(f"{tmp_path}/decoded")
    typed = type_staging(spark.read.parquet(f"{tmp_path}/decoded"), year_at_scan("playdate", "scan_ts"))
    assert typed.select("play_ts").first()[0] == dt.datetime(2017, 12, 31, 23, 59)
    typed.explain()
    assert capsys.readouterr().out.count("-([A-Za-z]{3})-") == 1
