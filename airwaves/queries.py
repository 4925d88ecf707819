"""Every named job as a function of ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
(staging, warehouse versions, log batches) write into a fresh folder inside the
session's checkpoint folder, never next to the inputs.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from airwaves.functions.convert import utc_wall_clock, year_at_scan
from airwaves.functions.text import normal_form, trim_unicode
from airwaves.operators import pages as pg
from airwaves.operators import warehouse as wh
from airwaves.operators.airings import airings_from_plays, good_plays
from airwaves.operators.components import connected_components
from airwaves.operators.staging import good_rows, type_staging
from airwaves.plans import load, markup as classes, reload, repairs, reports, timeline, typed, upkeep
from airwaves.schemas import TEXT_COLUMNS
from airwaves.session import checkpoint, store as stored, work_dir
from airwaves.sources import stations as st
from airwaves.sources import retries
from airwaves.sources.pages import fetch_pages, http_get, store_pages
from airwaves.sources.playlog import PlayLog, decode_log, decode_records
from airwaves.tables import read_table

logger = logging.getLogger(__name__)


def _log(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "play_log")


def _warehouse_base(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {
        "artist": read_table(spark, d, "warehouse_artist"),
        "song": read_table(spark, d, "warehouse_song"),
        "play": read_table(spark, d, "warehouse_play"),
    }


def _store(spark: SparkSession, d: str, name: str, empty: bool = False) -> load.WarehouseStore:
    base = None if empty else _warehouse_base(spark, d)
    return load.WarehouseStore(spark, work_dir(spark, name), base=base, new=True)


def _typed(spark: SparkSession, d: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return type_staging(decode_log(_log(spark, d), keep))


def _good(spark: SparkSession, d: str) -> DataFrame:
    return good_rows(_typed(spark, d))


# -- decoding and conversion --------------------------------------------------

def decode_play_log(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct seq decoded into its seven text fields, with a corrupt flag."""
    return decode_log(_log(spark, d))


def parse_content_ids(spark: SparkSession, d: str) -> DataFrame:
    """Content id text of each decodable record and its INT value (NULL when invalid)."""
    t = _typed(spark, d).where(~F.col("corrupt"))
    return t.select("seq", "contentid_text", "contentid")


def parse_scan_times(spark: SparkSession, d: str) -> DataFrame:
    """Scan time text of each decodable record and its wall-clock timestamp."""
    t = _typed(spark, d).where(~F.col("corrupt"))
    return t.select("seq", F.col("scantime").alias("scantime_text"), F.col("scan_ts").alias("scantime"))


def parse_play_times(spark: SparkSession, d: str, year: int = 2017) -> DataFrame:
    """Play date and time text of each decodable record and the timestamp in ``year``."""
    t = type_staging(decode_log(_log(spark, d)), year).where(~F.col("corrupt"))
    return t.select(
        "seq",
        F.col("playdate").alias("playdate_text"),
        F.col("playtime").alias("playtime_text"),
        F.col("play_ts").alias("playtime"),
    )


def quarantine_bad_log_rows(spark: SparkSession, d: str) -> DataFrame:
    """Records a load would reject, with the raw text and the first fault found."""
    rejected = type_staging(decode_records(_log(spark, d), keep=("record",))).where(F.col("reason").isNotNull())
    return rejected.select("seq", "record", "reason").distinct()


def stage_play_log(spark: SparkSession, d: str) -> DataFrame:
    """Replace the staging table with the whole decoded log and return it as written."""
    store = _store(spark, d, "staging")
    _cleared, _loaded, staging = load.stage_play_log(_log(spark, d), store)
    return load.staging_text(staging)


# -- load steps -----------------------------------------------------------------

def find_new_artists(spark: SparkSession, d: str) -> DataFrame:
    """Staged artist names missing from the artist table, with their new ids."""
    return wh.new_artists(_good(spark, d), read_table(spark, d, "warehouse_artist"))


def find_new_songs(spark: SparkSession, d: str) -> DataFrame:
    """Staged (title, content id text) pairs whose integer id has no song row yet."""
    return wh.new_songs(_good(spark, d), read_table(spark, d, "warehouse_song"))


def _typed_plays(spark: SparkSession, d: str) -> DataFrame:
    good = stored(_good(spark, d).select("seq", "scan_ts", "station", "contentid", "play_ts"), "good")
    return wh.typed_plays(good, wh.max_id(read_table(spark, d, "warehouse_play")))


def assign_play_ids(spark: SparkSession, d: str) -> DataFrame:
    """Play ids for every good staged row, after the highest stored id, in seq order."""
    return _typed_plays(spark, d).select("seq", "id")


def append_typed_plays(spark: SparkSession, d: str) -> DataFrame:
    """Every good staged row as a typed play fact with its new id."""
    return _typed_plays(spark, d).drop("seq")


def backfill_song_artists(spark: SparkSession, d: str) -> DataFrame:
    """Stored plus new song rows with NULL artist ids filled from matching staged names."""
    good = _good(spark, d)
    artist = read_table(spark, d, "warehouse_artist").select("id", "name")
    song = read_table(spark, d, "warehouse_song").select("title", "contentid", "artistid")
    artists = artist.unionByName(wh.new_artists(good, artist))
    songs = song.unionByName(wh.new_songs(good, song).select("title", "contentid", "artistid"))
    return wh.backfill_song_artists(songs, good, artists).drop("filled")


def _loaded(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    store = _store(spark, d, "load")
    load.refresh_warehouse(_log(spark, d), store)
    return store.tables()


def loaded_artist_dimension(spark: SparkSession, d: str) -> DataFrame:
    """The artist table a load publishes."""
    return _loaded(spark, d)["artist"]


def loaded_song_dimension(spark: SparkSession, d: str) -> DataFrame:
    """The song table a load publishes."""
    return _loaded(spark, d)["song"]


def loaded_play_facts(spark: SparkSession, d: str) -> DataFrame:
    """The play table a load publishes."""
    return _loaded(spark, d)["play"]


def refresh_warehouse(spark: SparkSession, d: str) -> DataFrame:
    """Whole load into the stored warehouse; one row of step counts."""
    store = _store(spark, d, "load")
    return load.refresh_warehouse(_log(spark, d), store).to_frame(spark)


def refresh_warehouse_from_empty(spark: SparkSession, d: str) -> DataFrame:
    """First load into an empty warehouse; one row of step counts."""
    store = _store(spark, d, "load-empty", empty=True)
    return load.refresh_warehouse(_log(spark, d), store).to_frame(spark)


def repeat_load_idempotent(spark: SparkSession, d: str) -> DataFrame:
    """The step counts of a second load of the same log, which must change no table."""
    store = _store(spark, d, "load-twice")
    log = _log(spark, d)
    load.refresh_warehouse(log, store)
    return load.refresh_warehouse(log, store).to_frame(spark)


def reload_scan_days(
    spark: SparkSession, d: str, first: dt.date = dt.date(2017, 10, 25), last: dt.date = dt.date(2017, 10, 31)
) -> DataFrame:
    """The play table after the plays of some scan days were replaced by what the log holds for them."""
    store = _store(spark, d, "reload")
    logger.info("%s", reload.reload_scan_days(_log(spark, d), store, first, last))
    return store.tables()["play"]


# -- warehouse checks -------------------------------------------------------------

def dedupe_play_facts(spark: SparkSession, d: str) -> DataFrame:
    """Stored plays without repeats: lowest id per scan time, station, content id, play time."""
    return wh.dedupe_plays(read_table(spark, d, "warehouse_play"))


def dedupe_airings(spark: SparkSession, d: str) -> DataFrame:
    """One stored play per airing (station, content id, play time), with its scan count."""
    return wh.dedupe_airings(read_table(spark, d, "warehouse_play"))


def orphan_plays(spark: SparkSession, d: str) -> DataFrame:
    """Stored plays whose content id has no song row (or is NULL)."""
    play = read_table(spark, d, "warehouse_play")
    song = read_table(spark, d, "warehouse_song").select("contentid").where(F.col("contentid").isNotNull())
    return play.join(song.distinct(), "contentid", "left_anti").select(*play.columns)


def play_with_song_details(spark: SparkSession, d: str) -> DataFrame:
    """Each stored play with each of its song rows and the song's artist name."""
    play = read_table(spark, d, "warehouse_play").select("id", "station", "playtime", "contentid")
    song = read_table(spark, d, "warehouse_song").select("contentid", "title", "artistid")
    artist = read_table(spark, d, "warehouse_artist").select(
        F.col("id").alias("artistid"), F.col("name").alias("artist_name")
    )
    songs = song.join(artist, "artistid", "left")
    return play.join(songs, "contentid", "left").select(
        "id", "station", "playtime", "contentid", "title", "artistid", "artist_name"
    )


# -- listings --------------------------------------------------------------------

def _listing(spark: SparkSession, d: str, columns: tuple[str, ...]) -> DataFrame:
    listing, total = reports.list_log(decode_log(_log(spark, d)), work_dir(spark, "listing"), columns)
    logger.info("%d records listed", total)
    return listing


def list_plays(spark: SparkSession, d: str) -> DataFrame:
    """Decodable log records in seq order: seq, play date, play time, title."""
    return _listing(spark, d, ("seq", "playdate", "playtime", "tracktitle"))


def list_station_titles(spark: SparkSession, d: str) -> DataFrame:
    """Decodable log records in seq order: seq, station, title."""
    return _listing(spark, d, ("seq", "station", "tracktitle"))


# -- stations and pages -------------------------------------------------------------

def read_station_list(spark: SparkSession, d: str) -> DataFrame:
    """Usable station lines, trimmed; blank lines dropped, duplicates kept."""
    return st.read_station_list(read_table(spark, d, "station_list"))


def build_station_urls(spark: SparkSession, d: str) -> DataFrame:
    """Each listed station's recently-played page URL."""
    stations = st.read_station_list(read_table(spark, d, "station_list"))
    return st.station_urls(stations).select("line_no", "station", "url")


def _pages(spark: SparkSession, d: str, table: str = "fetched_pages") -> DataFrame:
    return read_table(spark, d, table)


def _page_counts(spark: SparkSession, d: str, table: str = "fetched_pages") -> DataFrame:
    return pg.page_track_counts(_pages(spark, d, table), keys=["page_id", "station", "fetched_at", "status"])


def extract_play_date(spark: SparkSession, d: str) -> DataFrame:
    """Each page's play date: first span of the first date header, or ''."""
    return pg.extract_play_date(_pages(spark, d))


def extract_page_tracks(spark: SparkSession, d: str) -> DataFrame:
    """One row per track container of each page, raw (NULL where an element is missing)."""
    return pg.extract_tracks(_pages(spark, d))


def carry_forward_track_fields(spark: SparkSession, d: str) -> DataFrame:
    """Extracted tracks with missing title, artist and time carried forward within the page."""
    return pg.carry_forward(pg.extract_tracks(_pages(spark, d)))


def count_tracks_per_page(spark: SparkSession, d: str) -> DataFrame:
    """Per stored page: station, status and the number of tracks extracted (0 allowed)."""
    return _page_counts(spark, d).select("page_id", "station", "status", "tracks")


def missing_artist_fill_report(spark: SparkSession, d: str) -> DataFrame:
    """Per station: tracks without an artist element and what carrying forward made of them."""
    raw = pg.extract_tracks(_pages(spark, d), keys=["page_id", "station"])
    flagged = raw.withColumn("_missing", F.col("trackartist").isNull())
    carried = pg.carry_forward(flagged)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return carried.groupBy("station").agg(
        F.count(F.lit(1)).alias("tracks"),
        n(F.col("_missing")).alias("no_artist"),
        n(F.col("_missing") & (F.col("trackartist") != "")).alias("filled"),
        n(F.col("_missing") & (F.col("trackartist") == "")).alias("left_empty"),
    )


def page_fetch_health(spark: SparkSession, d: str) -> DataFrame:
    """Per station: fetch outcomes, empty bodies, pages without tracks, last success."""
    return reports.page_fetch_health(_page_counts(spark, d))


def station_page_drift(spark: SparkSession, d: str) -> DataFrame:
    """Per station: pages whose tracks all lack a title, as after a redesign of the station's page."""
    pages = _pages(spark, d).unionByName(_pages(spark, d, "later_pages"))
    return reports.station_page_drift(pg.page_track_counts(pages, keys=["page_id", "station", "fetched_at"]))


def _scratch_log(spark: SparkSession, d: str, name: str) -> PlayLog:
    return PlayLog(spark, work_dir(spark, name), seed=_log(spark, d), new=True)


# -- airings and reports ---------------------------------------------------------------

def _plays(spark: SparkSession, d: str) -> DataFrame:
    return good_plays(_good(spark, d))


def _airings(spark: SparkSession, d: str) -> DataFrame:
    """Airings without their number of records, which alone would change with repeated log rows."""
    rows = good_rows(type_staging(decode_records(_log(spark, d))))
    return airings_from_plays(good_plays(rows)).drop("records")


def airings_from_log(spark: SparkSession, d: str) -> DataFrame:
    """One row per airing (station, content id, play time) with its scans and records."""
    return airings_from_plays(_plays(spark, d).drop("tracktitle", "trackartist"))


def station_daily_spins(spark: SparkSession, d: str) -> DataFrame:
    """Airings and distinct songs per station per play date."""
    return reports.station_daily_spins(_airings(spark, d))


def approx_distinct_songs_per_station_day(spark: SparkSession, d: str) -> DataFrame:
    """Sketch-estimated distinct songs per station per play date."""
    return reports.approx_distinct_songs_per_station_day(_airings(spark, d))


def song_spin_counts(spark: SparkSession, d: str) -> DataFrame:
    """Airings, reach and first/last play per song."""
    return reports.song_spin_counts(_airings(spark, d))


def approx_top_songs(spark: SparkSession, d: str) -> DataFrame:
    """The most-aired songs with their airing counts (at most 100)."""
    return reports.approx_top_songs(_airings(spark, d))


def top_songs_per_station_week(spark: SparkSession, d: str) -> DataFrame:
    """Ten most-aired songs per station per week."""
    return reports.top_songs_per_station_week(_airings(spark, d))


def artist_spin_share(spark: SparkSession, d: str) -> DataFrame:
    """Airings credited to each artist name and their share of all airings."""
    airings = _airings(spark, d)
    return reports.artist_spin_share(_plays(spark, d), airings.count())


def artist_spin_momentum(spark: SparkSession, d: str) -> DataFrame:
    """Artists by how fast their monthly airings grow or fall, against their usual level."""
    return reports.artist_spin_momentum(_plays(spark, d))


def stations_breaking_new_songs(spark: SparkSession, d: str) -> DataFrame:
    """Which stations air new songs before the others, and how far the rest lag behind."""
    return reports.stations_breaking_new_songs(_airings(spark, d), read_table(spark, d, "warehouse_song"))


def rebuild_station_timeline(spark: SparkSession, d: str) -> DataFrame:
    """Each station's scans joined into one playlist, every airing once, with the holes marked."""
    good = good_rows(type_staging(decode_log(_log(spark, d), keep=("appended_at",))))
    playlist, aside = timeline.rebuild_timeline(good)
    logger.info("%d tracks without a time were set aside", stored(aside, "timeline-aside").count())
    return stored(playlist, "timeline")


def load_typed_playlists(spark: SparkSession, d: str, most: int = 2) -> DataFrame:
    """Find the songs that hand-typed playlists mean, and load them as plays; one row per line."""
    tables = _warehouse_base(spark, d)
    lines = typed.identify_songs(read_table(spark, d, "typed_playlists"), tables["artist"], tables["song"], most)
    lines = stored(lines, "typed-lines")
    logger.info("Lines without a play are in %s", typed.load_lines(lines, _store(spark, d, "typed")))
    return lines.select("line_id", "contentid", "distance", "candidates")


def song_title_variants(spark: SparkSession, d: str) -> DataFrame:
    """Content ids carrying two or more titles across the log and the song table."""
    return reports.song_title_variants(_plays(spark, d), read_table(spark, d, "warehouse_song"))


def song_artist_conflicts(spark: SparkSession, d: str) -> DataFrame:
    """Content ids staged with two or more artist names."""
    return reports.song_artist_conflicts(_plays(spark, d))


def rescanned_airings_report(spark: SparkSession, d: str) -> DataFrame:
    """Per station: airings seen by several scans and the extra play facts they leave."""
    return reports.rescanned_airings_report(_airings(spark, d))


def scan_gaps_per_station(spark: SparkSession, d: str) -> DataFrame:
    """Per station: scans taken and the longest time between consecutive scans."""
    return reports.scan_gaps_per_station(_plays(spark, d))


def rotation_intervals(spark: SparkSession, d: str) -> DataFrame:
    """Per station and repeated song: airings, shortest and mean gap."""
    return reports.rotation_intervals(_airings(spark, d))


def approx_rotation_gap_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Per station: approximate median, 90th and 99th percentile repeat gap."""
    return reports.approx_rotation_gap_quantiles(_airings(spark, d))


def first_airing_per_song(spark: SparkSession, d: str) -> DataFrame:
    """When and where each song was first aired."""
    return reports.first_airing_per_song(_airings(spark, d))


def new_songs_per_week(spark: SparkSession, d: str) -> DataFrame:
    """Songs first aired in each week, with the running total."""
    return reports.new_songs_per_week(reports.first_airing_per_song(_airings(spark, d)))


def hourly_airplay_profile(spark: SparkSession, d: str) -> DataFrame:
    """Airings per station by hour of day."""
    return reports.hourly_airplay_profile(_airings(spark, d))


def station_overlap(spark: SparkSession, d: str) -> DataFrame:
    """Shared songs and Jaccard index for each pair of stations."""
    return reports.station_overlap(_airings(spark, d))


def station_week_playlist_changes(spark: SparkSession, d: str) -> DataFrame:
    """Per station and week: songs, songs added and dropped since the previous week."""
    return reports.station_week_playlist_changes(_airings(spark, d))


def sample_log_for_audit(spark: SparkSession, d: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible random sample of decoded log records."""
    return reports.sample_log_for_audit(decode_log(_log(spark, d)), fraction, seed)


def log_ingest_lag(spark: SparkSession, d: str) -> DataFrame:
    """Per station and UTC append day: records, late records, largest lag."""
    return reports.log_ingest_lag(decode_log(_log(spark, d), keep=("appended_at",)).where(~F.col("corrupt")))


def corrupt_record_report(spark: SparkSession, d: str) -> DataFrame:
    """Per UTC append day: records, corrupt records, objects missing keys, repeated rows."""
    return reports.corrupt_record_report(_log(spark, d))


def duplicate_scan_report(spark: SparkSession, d: str) -> DataFrame:
    """Page scans appended to the log more than once."""
    return reports.duplicate_scan_report(decode_log(_log(spark, d), keep=("appended_at",)))


def artist_name_variants(spark: SparkSession, d: str) -> DataFrame:
    """Stored artists whose names differ only in case or white space."""
    return reports.artist_name_variants(read_table(spark, d, "warehouse_artist"))


# -- graphs -------------------------------------------------------------------------------

def song_identity_groups(spark: SparkSession, d: str) -> DataFrame:
    """Content ids connected through a shared normalised (title, artist) pair."""
    plays = _plays(spark, d)
    # Normalise distinct (id, title, artist) triples, not every log row; the
    # triples feed both the nodes and the edges, so they are materialised once.
    triples = checkpoint(plays.select("contentid", "tracktitle", "trackartist").distinct())
    keyed = triples.select(
        "contentid",
        normal_form("tracktitle").alias("_t"),
        normal_form("trackartist").alias("_a"),
    )
    keyed = keyed.where((F.col("_t") != "") & (F.col("_a") != "")).distinct()
    # Link every id of a pair key to the key's smallest id: a star, not all pairs.
    hub = keyed.groupBy("_t", "_a").agg(F.min("contentid").alias("_hub"))
    edges = keyed.join(hub, ["_t", "_a"]).select(F.col("contentid").alias("src"), F.col("_hub").alias("dst"))
    nodes = triples.select(F.col("contentid").alias("node")).distinct()
    cc = connected_components(nodes, edges)
    return cc.select(
        F.col("node").alias("contentid"), F.col("component").alias("group_id"), F.col("size").alias("group_size")
    )


def artist_collaboration_components(spark: SparkSession, d: str) -> DataFrame:
    """Artist names connected through ' feat. ' credits, with each name's component."""
    plays = _plays(spark, d)
    names = (
        plays.select(F.col("trackartist").alias("node"))
        .unionByName(read_table(spark, d, "warehouse_artist").select(F.col("name").alias("node")))
        .where(F.col("node").isNotNull() & (F.col("node") != ""))
        .distinct()
    )
    featured = names.where(F.col("node").contains(" feat. "))
    parts = featured.select(
        F.col("node").alias("src"), F.explode(F.split("node", r" feat\. ", -1)).alias("_part")
    ).select("src", trim_unicode("_part").alias("dst"))
    edges = parts.where(F.col("dst") != "")
    cc = connected_components(names, edges)
    return cc.select(F.col("node").alias("name"), "component", "size")


# -- open-ended analyses ----------------------------------------------------------------------

def airplay_anomaly_detection(spark: SparkSession, d: str) -> DataFrame:
    """Station-hours whose airings or scans stray from the station's usual level, or whose fetches failed."""
    from airwaves.plans import insights

    return insights.airplay_anomalies(insights.station_hour_activity(_plays(spark, d), _page_counts(spark, d)))


def forecast_station_hourly_spins(spark: SparkSession, d: str) -> DataFrame:
    """Airings per station and hour for the week after the log ends (seasonal average)."""
    from airwaves.plans import insights

    return insights.forecast_hourly_spins(_airings(spark, d))


def infer_missing_artist(spark: SparkSession, d: str) -> DataFrame:
    """Predicted artist for good records whose artist is empty."""
    from airwaves.plans import insights

    return insights.infer_missing_artists(
        _plays(spark, d), read_table(spark, d, "warehouse_song"), read_table(spark, d, "warehouse_artist")
    )


def station_format_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Stations clustered by the artists and songs they air."""
    from airwaves.plans import insights

    return insights.station_format_clusters(_plays(spark, d))


def fetch_station_pages(spark: SparkSession, d: str) -> DataFrame:
    """Fetch every listed station's page once, in parallel, and store the pages before use.

    Each row records the HTTP status and body, or the transport error; a failed
    fetch does not stop the others.
    """
    urls = st.station_urls(st.read_station_list(read_table(spark, d, "station_list")))
    fetched = fetch_pages(urls, fetch=lambda u: http_get(u, timeout=10.0))
    return store_pages(fetched, work_dir(spark, "pages"))


# -- the whole run, and upkeep -------------------------------------------------------------------

def _stored_responses(spark: SparkSession, d: str):
    """A transport that answers each URL with its latest stored page."""
    pages = _pages(spark, d)
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_last")).select("_last.page_id")

    def fetch(urls: DataFrame) -> DataFrame:
        return pages.drop("station").join(latest, "page_id", "left_semi").join(urls, "url")

    return fetch


def maintain_warehouse(spark: SparkSession, d: str, keep: int = 2) -> DataFrame:
    """Load the log month by month, then merge files and drop old versions; the plays of those kept."""
    store = load.WarehouseStore(spark, work_dir(spark, "upkeep"), new=True)
    load.publish_tables(store, _warehouse_base(spark, d))
    log = _log(spark, d).withColumn("_month", F.date_trunc("month", utc_wall_clock("appended_at")))
    for month in sorted(r["_month"] for r in log.select("_month").distinct().collect()):
        load.refresh_warehouse(log.where(F.col("_month") == F.lit(month).cast("timestamp_ntz")).drop("_month"), store)
    logger.info("%s", upkeep.maintain_warehouse(store, keep))
    plays = [store.tables_of(row)["play"].withColumn("age", F.lit(age)) for age, row in enumerate(store.versions())]
    return reduce(DataFrame.unionByName, plays).select("age", "scantime", "station", "contentid", "playtime")


# -- repairs ---------------------------------------------------------------------------------------

def _publish(spark: SparkSession, d: str, name: str, **changed: DataFrame) -> load.WarehouseStore:
    """A new warehouse version of the stored tables with some of them ``changed``."""
    store = _store(spark, d, name)
    load.publish_tables(store, store.tables() | changed)
    return store


def artist_merge_candidates_by_play(spark: SparkSession, d: str) -> DataFrame:
    """Artists whose names differ only in case or spacing, with the plays each would absorb if merged."""
    return repairs.merge_candidates(*_warehouse_base(spark, d).values())


def merge_duplicate_artists(spark: SparkSession, d: str) -> DataFrame:
    """Merge artists whose names differ only in case or spacing; the artists that are left."""
    artist, song, play = _warehouse_base(spark, d).values()
    merged = checkpoint(repairs.surviving_artists(artist, song, play))
    kept = artist.select("id", "name").join(merged.select("id"), "id", "left_anti")
    store = _publish(spark, d, "merge", artist=kept, song=repairs.point_to_survivors(song, merged))
    return repairs.artist_summary(store.tables()["artist"], store.tables()["song"], play, merged)


def consolidate_song_table(spark: SparkSession, d: str) -> DataFrame:
    """One song row per content id, with the title most often aired."""
    store = _store(spark, d, "songs")
    load.refresh_warehouse(_log(spark, d), store)
    songs = stored(repairs.unique_songs(store.tables()["song"], good_plays(good_rows(store.staging()))), "unique-songs")
    load.publish_songs(store, songs.select("title", "contentid", "artistid"))
    return songs


def repair_misdated_plays(spark: SparkSession, d: str) -> DataFrame:
    """Stored plays with those dated after their own scan moved back by whole days."""
    play = read_table(spark, d, "warehouse_play")
    repaired = checkpoint(repairs.redate_plays(play))
    _publish(spark, d, "dates", play=repaired.drop("days_moved"))
    moved = repaired.where("days_moved > 0").count()
    logger.info("%d plays moved, %d duplicates removed", moved, play.count() - repaired.count())
    return repaired


def relearn_page_markup(spark: SparkSession, d: str) -> DataFrame:
    """Learn each station's title and artist classes from known songs, and append the tracks they give to the log."""
    tracks = stored(pg.extract_elements(_pages(spark, d, "later_pages"), ["page_id", "station", "fetched_at"]), "elements")
    learned = stored(classes.learn_classes(tracks, _plays(spark, d)), "classes")
    logger.info("Classes learned for %d stations", learned.count())
    found = stored(classes.recover_tracks(tracks, learned), "recovered")
    classes.append_tracks(found, _scratch_log(spark, d, "log-relearn"))
    return found.select("page_id", "pos", "contentid", "tracktitle", "trackartist")


def fetch_with_retries(spark: SparkSession, d: str, most: int = 5, wait: float = 0.1) -> DataFrame:
    """Fetch every listed URL until it is answered; a URL's stored pages answer its attempts one after the other."""
    tries = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    responses = _pages(spark, d).drop("station").withColumn("attempt", F.row_number().over(tries)).where(F.col("attempt") <= most)
    urls = st.station_urls(st.read_station_list(read_table(spark, d, "station_list")))
    return retries.fetch_with_retries(
        urls, work_dir(spark, "attempts"), lambda requests, _: requests.join(responses, ["url", "attempt"], "left"), most, wait
    )


def weekly_airplay_chart(spark: SparkSession, d: str) -> DataFrame:
    """Every song's rank per week over all stations, with last week's rank, peak and weeks on the chart."""
    return reports.weekly_airplay_chart(_airings(spark, d))


def recommend_songs_to_station(spark: SparkSession, d: str) -> DataFrame:
    """Songs that stations like this one air and this one has not aired yet, best first."""
    from airwaves.plans import insights

    return insights.recommend_songs(_airings(spark, d))


def load_history_report(spark: SparkSession, d: str) -> DataFrame:
    """Per load version: the row count of each step, and when it was published."""
    return reports.load_history(read_table(spark, d, "load_commits"))
