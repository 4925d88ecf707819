"""The load job on a small hand-built log: step counts, tables, fail mode and repeat loads."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airwaves.plans.load import LoadRejected, WarehouseStore, publish_songs, refresh_warehouse
from airwaves.operators import ids, warehouse as wh
from airwaves.sources import playlog

SCAN_A = "Monday, 27-Nov-17 15:10:00 CST"
SCAN_B = "Monday, 27-Nov-17 15:40:00 CST"
# seq, scan, station, play time, title, artist, content id
ROWS = [
    (1, SCAN_A, "st1", "3:04 PM", "Alpha", "Ann", "101"),
    (2, SCAN_A, "st1", "3:04 PM", "Alpha", "Ann", "101"),
    (3, SCAN_B, "st1", "3:04 PM", "Alpha", "Ann", "101"),
    (4, SCAN_A, "st1", "12:05 AM", "Beta", "Bob", "102"),
    (5, SCAN_A, "st2", "12:05 PM", "Beta (Live)", "Bob", "102"),
    (6, SCAN_A, "st2", "1:00 PM", "Gamma", "Cy", "007"),
    (7, SCAN_A, "st2", "1:05 PM", "Gamma", "Ann", "7"),
    (8, SCAN_A, "st2", "1:10 PM", "Delta", "", "103"),
    (9, SCAN_A, "st2", "1:15 PM", "Eps", "Dee", ""),
]


def _log(spark, rows=ROWS, extra=()):
    at = dt.datetime(2017, 11, 27, 21, 45, tzinfo=dt.timezone.utc)
    out = []
    for seq, scan, station, ptime, title, artist, cid in rows:
        rec = {
            "ScanTime": scan, "Station": station, "PlayDate": "Monday, Nov 27", "PlayTime": ptime,
            "TrackTitle": title, "TrackArtist": artist, "ContentID": cid,
        }
        out.append((seq, at, json.dumps(rec)))
    out.extend(extra)
    return spark.createDataFrame(out, "seq long, appended_at timestamp, record string")


def _store(spark):
    return WarehouseStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh", new=True)


def test_first_and_repeat_load(spark):
    store = _store(spark)
    log = _log(spark)
    first = refresh_warehouse(log, store, on_error="quarantine")
    assert first.counts() == (9, 1, 4, 6, 8, 6, 1, 7)
    t = store.tables()
    assert sorted(tuple(r) for r in t["artist"].collect()) == [(1, ""), (2, "Ann"), (3, "Bob"), (4, "Cy")]
    assert sorted(tuple(r) for r in t["song"].collect()) == sorted(
        [("Alpha", 101, 2), ("Beta", 102, 3), ("Beta (Live)", 102, 3), ("Delta", 103, 1), ("Gamma", 7, 2), ("Gamma", 7, 2)]
    )
    assert sorted(r.id for r in t["play"].collect()) == [1, 3, 4, 5, 6, 7, 8]
    assert [tuple(r) for r in store.quarantine().collect()][0][2] == "contentid"
    snapshot = {k: sorted(tuple(r) for r in v.collect()) for k, v in t.items()}

    repeat = refresh_warehouse(log, store, on_error="quarantine")
    assert repeat.counts() == (9, 1, 0, 0, 8, 0, 8, 7)
    again = {k: sorted(tuple(r) for r in v.collect()) for k, v in store.tables().items()}
    assert again == snapshot
    assert store.version() == repeat.version > first.version


def test_new_songs_are_published_beside_the_same_play_files(spark):
    store = _store(spark)
    refresh_warehouse(_log(spark), store)
    folders, songs = store.play_folders(), store.tables()["song"].limit(2)
    assert publish_songs(store, songs) == 2
    assert store.play_folders() == folders and store.tables()["song"].count() == 2
    assert store.quarantine().count() == 1
    assert refresh_warehouse(_log(spark), store).duplicates_removed == 8


def test_fail_mode_publishes_nothing(spark):
    store = _store(spark)
    with pytest.raises(LoadRejected):
        refresh_warehouse(_log(spark), store, on_error="fail")
    assert store.version() is None
    clean = _log(spark, ROWS[:8])
    report = refresh_warehouse(clean, store, on_error="fail")
    assert report.rejected == 0 and report.play_rows == 7
    version = store.version()
    with pytest.raises(LoadRejected):
        refresh_warehouse(_log(spark), store, on_error="fail")
    assert store.version() == version
    assert store.tables()["play"].count() == 7


def test_corrupt_and_repeated_rows(spark):
    at = dt.datetime(2017, 11, 27, 21, 45, tzinfo=dt.timezone.utc)
    # A torn record, as a collector crash would leave it (made up for the test).
    torn = (10, at, '{"ScanTime":"Monday, 27-Nov-17 15:10:00 CST","Station":"st1","TrackTitle":"Ze')
    log = _log(spark, extra=[torn])
    log = log.unionByName(log.where("seq = 4"))
    store = _store(spark)
    report = refresh_warehouse(log, store)
    assert (report.staged, report.rejected, report.plays_added) == (10, 2, 8)
    reasons = sorted((r.seq, r.reason) for r in store.quarantine().collect())
    assert reasons == [(9, "contentid"), (10, "corrupt")]


def test_listing_total_counts_rows(spark, tmp_path):
    from airwaves.plans.reports import list_log
    from airwaves.sources.playlog import decode_log

    at = dt.datetime(2017, 11, 27, 21, 45, tzinfo=dt.timezone.utc)
    log = _log(spark, extra=[(10, at, "{oops")])  # a broken record, made up for the test
    listing, total = list_log(decode_log(log), f"{tmp_path}/listing")
    assert total == 9 == listing.count()
    assert [r.seq for r in listing.collect()] == list(range(1, 10))


def test_only_a_single_object_decodes(spark):
    from airwaves.sources.playlog import decode_log, is_corrupt

    one = '{"Station":"st1","TrackTitle":"a } b"}'
    cases = {  # deliberately broken records, made up for the test
        one: False, one + " \n": False, "{}": False, '{"Station":"x"}': False,
        one + one: True, one + "}": True, one + " junk }": True, one + "," + one: True,
        '{"Station":"x"}{"Station":"y"}': True, "[" + one + "]": True, one[:-3]: True, "": True, "null": True,
        "{'Station':'x'}": True, '{"Station":"a\tb"}': True, '{"Station":"a\\tb"}': False, '{"Station":NaN}': True,
        '{"Station":"x","Station":"y"}': False, '{"Station":"x","Other":{"a":[1]}}': False, "{Station:1}": True,
    }
    at = dt.datetime(2017, 11, 27, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(i, at, r) for i, r in enumerate(cases)], "seq long, appended_at timestamp, record string")
    got = {r.seq: r.corrupt for r in decode_log(log).collect()}
    assert got == dict(enumerate(cases.values()))
    assert {r.seq: r.c for r in log.select("seq", is_corrupt("record").alias("c")).collect()} == got


def test_airings_are_counted_without_moving_record_texts(spark, sf001):
    from airwaves import queries

    plan = queries.station_daily_spins(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange") :]
    assert "record#" in below and "record#" not in plan[: plan.rindex("Exchange")]
    assert "tracktitle" not in plan[: plan.rindex("Exchange")]


def test_loads_at_the_same_time_lose_nothing(spark):
    from concurrent.futures import ThreadPoolExecutor
    from threading import Barrier

    from airwaves.plans import load

    root = _store(spark).root
    log, stores, ready = _log(spark), [WarehouseStore(spark, root) for _ in range(3)], Barrier(3)

    def run(k):
        stores[k].tables()  # all start from the same, empty state
        ready.wait()
        return load.refresh_warehouse(log.where(f"seq % 3 = {k}"), stores[k])

    with ThreadPoolExecutor(3) as pool:
        reports = list(pool.map(run, range(3)))
    assert sorted(r.version for r in reports) == [1, 2, 3]
    tables, once = WarehouseStore(spark, root).tables(), _store(spark)
    refresh_warehouse(log, once)
    for name, columns in (("artist", ["name"]), ("play", ["scantime", "station", "contentid", "playtime"])):
        got, expected = (sorted(tuple(r) for r in t[name].select(columns).collect()) for t in (tables, once.tables()))
        assert got == expected
    ids = [r.id for r in tables["play"].collect()]
    assert len(set(ids)) == len(ids)


def test_a_commit_number_is_taken_once(spark):
    from concurrent.futures import ThreadPoolExecutor

    from airwaves.sources.commits import CommitLog, Overtaken

    path = _store(spark).root
    logs = [CommitLog(spark, path) for _ in range(6)]
    with ThreadPoolExecutor(6) as pool:
        numbers = list(pool.map(lambda c: [c.commit({"kind": "staging", "path": "x"}) for _ in range(3)], logs))
    assert sorted(n for own in numbers for n in own) == list(range(1, 19))
    late = CommitLog(spark, path)
    assert late.commit({"kind": "warehouse"}, after=0) == 19
    with pytest.raises(Overtaken):
        logs[0].commit({"kind": "warehouse"}, after=0)


@pytest.mark.parametrize("many", [0, 1000])
def test_only_copied_records_are_compared(spark, monkeypatch, many):
    monkeypatch.setattr(playlog, "MANY_COPIES", many)
    record = '{"Station": "s"}'
    seqs = [*range(500), 7, 7, 30, None, None]
    log = spark.createDataFrame([(s, record) for s in seqs], "seq long, record string").coalesce(1)
    got = [r.seq for r in playlog.decode_log(log).collect()]
    assert len(got) == 501 and set(got) == {*range(500), None}
    if many:  # the others stay in place
        assert [s for s in got if s not in (7, 30, None)] == [s for s in range(500) if s not in (7, 30)]


def test_numbers_are_compared_only_near_repeated_ones(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(playlog, "store", lambda df, name: kept.setdefault(name, df))
    seqs = [*range(-100, 5000), -7, 15, 15, 4000, None, None]
    log = spark.createDataFrame([(s,) for s in seqs], "seq long")
    assert {r.seq for r in playlog.repeated_numbers(log).collect()} == {-7, 15, 4000, None}
    assert {r.block for r in kept["blocks"].collect()} == {-1, 0, 250, None}


def test_copies_are_removed_while_the_days_are_written(spark, tmp_path, monkeypatch):
    day = dt.datetime(2017, 11, 27, 15)
    rows = [(i, day + dt.timedelta(days=i % 3) if i % 4 else None, "s", i % 2, day) for i in range(1, 49)]
    plays = spark.createDataFrame(rows, "id long, scantime timestamp_ntz, station string, contentid int, playtime timestamp_ntz")
    store, hints = WarehouseStore(spark, f"{tmp_path}/store", new=True), []
    monkeypatch.setattr(type(plays), "hint", lambda frame, *given: hints.append(given) or frame)
    folders, count = store.write_plays(plays, f"{tmp_path}/version", repeated=True)
    lowest = {}
    for i, *key in rows:
        lowest.setdefault(tuple(key), i)
    assert sorted(r.id for r in spark.read.parquet(*folders).collect()) == sorted(lowest.values())
    assert count == len(lowest) and len(folders) == 4
    assert not hints  # no second shuffle by day


def _plays(spark, n: int):
    day = dt.datetime(2017, 11, 27)
    rows = [(i, day + dt.timedelta(minutes=i), "s", i, day) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "id long, scantime timestamp_ntz, station string, contentid int, playtime timestamp_ntz")


def test_more_plays_are_numbered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ids, "TASK_ROWS", 20)
    good = _plays(spark, 800).withColumnsRenamed({"id": "seq", "scantime": "scan_ts", "playtime": "play_ts"})
    numbered = wh.typed_plays(good, 5).select("seq", "id", F.spark_partition_id().alias("task")).collect()
    assert all(r.id == r.seq + 5 for r in numbered) and len(numbered) == 800
    assert max(Counter(r.task for r in numbered).values()) < 60


def test_more_plays_are_compared_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ids, "TASK_ROWS", 20)
    store = WarehouseStore(spark, f"{tmp_path}/store", new=True)
    plays = _plays(spark, 800)
    again = plays.withColumn("id", F.col("id") + 1000)
    folders, count = store.write_plays(plays.unionByName(again), f"{tmp_path}/version", repeated=True)
    files = spark.read.parquet(*folders).groupBy(F.input_file_name()).count().collect()
    assert count == 800 and max(r["count"] for r in files) < 60
    # Plays that are stored already are compared, but not written again.
    newer = again.where("id > 1790").withColumn("contentid", F.col("contentid") + 1)
    folders, count = store.write_plays(plays.unionByName(again).unionByName(newer), f"{tmp_path}/next", repeated=True, after=1000)
    assert count == 10 and {r.id for r in spark.read.parquet(*folders).collect()} == set(range(1791, 1801))
