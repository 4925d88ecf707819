"""Replacing the plays of some scan days."""

from __future__ import annotations

import datetime as dt

from airwaves import queries
from airwaves.operators.airings import good_plays
from airwaves.plans.load import WarehouseStore, day_of, publish_tables, refresh_warehouse
from airwaves.plans.reload import reload_scan_days
from airwaves.plans.upkeep import maintain_warehouse
from airwaves.schemas import PLAY
from airwaves.session import work_dir
from test_load import ROWS, _log, _store


def test_only_the_given_days_change(spark, odd):
    first, last = dt.date(2017, 10, 25), dt.date(2017, 10, 31)

    def inside(scan):
        return scan is not None and first <= scan.date() <= last

    old = [tuple(r) for r in spark.read.parquet(f"{odd}/warehouse_play.parquet").select("id", "scantime", "station", "contentid", "playtime").collect()]
    fresh = {}
    for r in good_plays(queries._good(spark, odd)).collect():
        if inside(r["scantime"]):
            key = (r["scantime"], r["station"], r["contentid"], r["playtime"])
            fresh[key] = min(fresh.get(key, r["seq"]), r["seq"])
    highest = max(r[0] for r in old)
    new = [(highest + n, *key) for n, key in enumerate(sorted(fresh, key=fresh.get), 1)]
    got = [tuple(r) for r in queries.reload_scan_days(spark, odd, first, last).collect()]
    assert new and sorted(got, key=repr) == sorted([r for r in old if not inside(r[1])] + new, key=repr)


def test_folders_without_the_days_are_kept_as_they_are(spark, odd):
    store = WarehouseStore(spark, work_dir(spark, "test-reload"), new=True)
    at = dt.datetime
    play = spark.createDataFrame([(1, at(2017, 9, 1, 8), "k", 1, at(2017, 9, 1, 7)), (2, at(2017, 10, 26, 8), "k", 1, at(2017, 10, 26, 7))], PLAY)
    tables = store.tables()
    publish_tables(store, tables | {"play": play.where("id = 1")})
    kept = store.play_folders()
    other = store.new_version_folder()
    for name in ("artist", "song"):
        tables[name].write.parquet(f"{other}/{name}")
    play.where("id = 2").write.parquet(f"{other}/play")
    store.publish(other, [*kept, f"{other}/play"], play_id_high=2)
    log = spark.read.parquet(f"{odd}/play_log.parquet").limit(0)
    report = reload_scan_days(log, store, dt.date(2017, 10, 26), dt.date(2017, 10, 26))
    assert (report.removed, report.added, report.version) == (1, 0, 3)
    assert kept[0] in store.play_folders() and f"{other}/play" not in store.play_folders()
    assert [r["id"] for r in store.tables()["play"].collect()] == [1]


def test_upkeep_after_a_reload_brings_no_replaced_play_back(spark):
    store, log = _store(spark), _log(spark)
    for part in ("seq < 3", "seq between 3 and 5"):
        refresh_warehouse(log.where(part), store)
    day = dt.date(2017, 11, 27)
    assert (reload_scan_days(log.where("seq = 6"), store, day, day).removed, store.play_rows()) == (4, 1)
    before = [sorted(store.tables_of(row)["play"].collect()) for row in store.versions()]
    assert [len(plays) for plays in before] == [1, 4, 1]
    maintain_warehouse(store, keep=3)
    assert [sorted(store.tables_of(row)["play"].collect()) for row in store.versions()] == before


def test_a_load_reads_old_plays_of_its_own_days_only(spark):
    store = _store(spark)
    later = [(n + 10, scan.replace("Monday, 27", "Tuesday, 28"), *rest) for n, scan, *rest in ROWS]
    refresh_warehouse(_log(spark, ROWS), store)
    first = store.play_folders()
    refresh_warehouse(_log(spark, later), store)
    assert [day_of(f) for f in store.play_folders()] == ["2017-11-27", "2017-11-28"]
    assert set(store.play_folders()) > set(first)
    read = store.plays_of_days({"2017-11-28"})
    assert all("scan_day=2017-11-28" in path for path in read.inputFiles()) and read.count() == 7
    assert refresh_warehouse(_log(spark, ROWS + later), store).play_rows == 14 == store.tables()["play"].count()
