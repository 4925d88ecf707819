"""Closing event-time windows: once each, when they end, the last with the stream."""

from __future__ import annotations

import datetime as dt
import json

from airwaves.schemas import LOG_TABLE
from airwaves.session import work_dir
from airwaves.streaming import airplay


def record(seq, day, time, station="k", song=1):
    """A made-up log row, scanned at the end of its day."""
    fields = {
        "ScanTime": f"{day:%A, %d-%b-%y} 23:59:00 CST", "Station": station, "PlayDate": f"{day:%A, %b} {day.day}",
        "PlayTime": time, "TrackTitle": "T", "TrackArtist": "A", "ContentID": str(song),
    }
    return seq, dt.datetime(2017, 12, 1), json.dumps(fields)


def test_windows_come_out_once_and_the_last_with_the_end(spark):
    base = work_dir(spark, "test-hourly")
    first, later = dt.date(2017, 10, 1), dt.date(2017, 10, 20)
    steps = [
        [record(1, first, "3:04 PM"), record(1, first, "3:04 PM"), record(2, first, "3:50 PM", song=2), record(3, first, "4:00 PM")],
        [record(4, first, "3:04 PM"), record(5, later, "1:00 AM"), record(6, later, "1:10 AM", station="m")],
        [record(7, later, "1:00 AM", song=3)],
    ]
    windows = None
    emitted = []
    for rows in steps:
        spark.createDataFrame(rows, LOG_TABLE).coalesce(1).write.mode("append").parquet(f"{base}/log")
        if windows is None:
            windows = airplay.hourly_airplay(airplay.read_log_stream(spark, f"{base}/log"), airplay.read_closings(spark, f"{base}/closings"))
        airplay.write_changes(windows, f"{base}/out", f"{base}/checkpoint")
        emitted.append(spark.read.parquet(f"{base}/out").count())
    assert emitted == [0, 2, 2]
    airplay.close_windows(spark, f"{base}/closings")
    airplay.write_changes(windows, f"{base}/out", f"{base}/checkpoint")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{base}/out").select("station", "window_start", "airings", "scans").collect())
    at = dt.datetime
    assert got == [
        ("k", at(2017, 10, 1, 15), 2, 1),
        ("k", at(2017, 10, 1, 16), 1, 1),
        ("k", at(2017, 10, 20, 1), 2, 1),
        ("m", at(2017, 10, 20, 1), 1, 1),
    ]


def test_each_airing_comes_out_once_with_its_first_record(spark):
    base = work_dir(spark, "test-airings")
    day, next_day = dt.date(2017, 10, 1), dt.date(2017, 10, 2)
    steps = [
        [record(3, day, "3:04 PM"), record(1, day, "3:04 PM"), record(2, day, "3:04 PM", station="m"), record(4, day, "3:05 PM", song=-1)],
        [record(5, day, "3:04 PM"), record(6, day, "3:04 PM", station="a"), record(7, next_day, "3:04 PM"), record(8, day, "3:05 PM", song=-1)],
        [record(9, day, "3:04 PM", station="m"), record(10, day, "3:04 PM", station="a"), record(11, day, "3:04 AM", station="a")],
    ]
    airings = None
    for rows in steps:
        spark.createDataFrame(rows, LOG_TABLE).coalesce(1).write.mode("append").parquet(f"{base}/log")
        airings = airings or airplay.first_airings(airplay.read_log_stream(spark, f"{base}/log"))
        airplay.write_changes(airings, f"{base}/out", f"{base}/checkpoint")
    out = spark.read.parquet(f"{base}/out")
    assert sorted(r["seq"] for r in out.collect()) == [1, 2, 4, 6, 7, 11]
    assert out.where("seq = 11").first()["playtime"] == dt.datetime(2017, 10, 1, 3, 4)


def test_stations_of_a_day_share_their_calls(spark):
    """A call costs far more than a row, so their number must not grow with that of the stations."""
    base = work_dir(spark, "test-calls")
    rows = [record(n, dt.date(2017, 10, 1), "3:04 PM", station=f"s{n}") for n in range(200)]
    spark.createDataFrame(rows, LOG_TABLE).coalesce(1).write.parquet(f"{base}/log")
    query = airplay.write_changes(airplay.first_airings(airplay.read_log_stream(spark, f"{base}/log")), f"{base}/out", f"{base}/checkpoint")
    assert spark.read.parquet(f"{base}/out").count() == 200
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) <= 32
