"""Version upkeep, repeated records in a stream of loads, and artist merges."""

from __future__ import annotations

import os

from airwaves import queries
from airwaves.plans import repairs
from airwaves.plans.load import WarehouseStore, refresh_warehouse
from airwaves.plans.upkeep import maintain_warehouse
from airwaves.streaming.airplay import load_log_stream, read_log_stream
from test_load import ROWS, _log, _store


def _rows(df):
    return sorted(map(str, df.collect()))


def test_upkeep_changes_no_kept_version(spark):
    store = _store(spark)
    for end in (2, 4, 6, 9):
        refresh_warehouse(_log(spark, ROWS[:end]), store)
    assert len(store.play_folders()) == 4
    before = [{k: _rows(t) for k, t in store.tables_of(row).items()} for row in store.versions()[:2]]
    report = maintain_warehouse(store, keep=2)
    after = [{k: _rows(t) for k, t in store.tables_of(row).items()} for row in store.versions()]
    assert after == before and report.dropped_versions == [2, 1] and report.merged == 3
    assert len(store.play_folders()) == 2 and report.removed and not report.left
    assert not any(os.path.exists(path.removeprefix("file:")) for path in report.removed)
    again = maintain_warehouse(store, keep=2)
    assert (again.merged, again.dropped_versions, again.removed, again.left) == (0, [], [], [])
    refresh_warehouse(_log(spark), store)
    assert store.version() == 5 and _rows(store.tables()["play"]) == before[0]["play"]


def test_folders_of_earlier_runs_are_reported_not_removed(spark):
    store = _store(spark)
    for end in (2, 4, 9):
        refresh_warehouse(_log(spark, ROWS[:end]), store)
    report = maintain_warehouse(WarehouseStore(spark, store.root), keep=1)
    assert report.left and not report.removed
    assert all(os.path.exists(path.removeprefix("file:")) for path in report.left)


def test_records_repeated_in_a_later_batch_count_once(spark, tmp_path):
    log = _log(spark)
    for low, high in ((1, 4), (3, 9), (8, 9)):
        log.where(f"seq between {low} and {high}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    whole, store = _store(spark), _store(spark)
    refresh_warehouse(log, whole)
    for _ in range(2):  # started again, nothing is left to load
        load_log_stream(read_log_stream(spark, f"{tmp_path}/in"), store, f"{tmp_path}/checkpoint")
        assert _rows(store.tables()["play"]) == _rows(whole.tables()["play"])


def test_maintained_versions_equal_loads_of_the_log(spark, sf001):
    facts = lambda df: _rows(df.select("scantime", "station", "contentid", "playtime"))
    got = queries.maintain_warehouse(spark, sf001)
    assert facts(got.where("age = 0")) == facts(queries.loaded_play_facts(spark, sf001))
    assert {r.age for r in got.select("age").distinct().collect()} == {0, 1}


def test_artists_are_merged_into_the_most_played(spark):
    artist = spark.createDataFrame([(1, "Ann"), (2, "ANN "), (3, "ann"), (4, "Bob"), (5, None)], "id long, name string")
    song = spark.createDataFrame([("a", 10, 1), ("b", 11, 2), ("b", 11, 2), ("c", 12, 2), ("a", 10, 3), ("d", 13, 4), ("e", 14, None)], "title string, contentid int, artistid long")
    play = spark.createDataFrame([(i, c) for i, c in enumerate([10, 11, 12, 12, 13, 14, None])], "id long, contentid int")
    found = {r.id: (r.norm_name, r.plays, r.absorbed) for r in repairs.merge_candidates(artist, song, play).collect()}
    assert found == {1: ("ann", 1, 3), 2: ("ann", 3, 1), 3: ("ann", 1, 3)}
    merged = repairs.surviving_artists(artist, song, play)
    assert sorted(map(tuple, merged.collect())) == [(1, 2), (3, 2)]
    songs, left = repairs.point_to_survivors(song, merged), artist.join(merged, "id", "left_anti")
    got = {r.id: (r.name, r.merged_ids, r.songs, r.plays) for r in repairs.artist_summary(left, songs, play, merged).collect()}
    assert got == {2: ("ANN ", [1, 3], 5, 4), 4: ("Bob", [], 1, 1), 5: (None, [], 0, 0)}
    assert repairs.surviving_artists(left, songs, play).count() == 0
