"""Playlists typed by hand: finding the songs that misspelt lines mean, and loading them as plays."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from airwaves.functions.text import normal_form
from airwaves.operators.ids import assign_ids
from airwaves.operators.near_texts import nearest_texts
from airwaves.operators.warehouse import dedupe_plays
from airwaves.plans.load import NO_DAY, WarehouseStore
from airwaves.session import ship_package
from airwaves.sources.commits import Overtaken

logger = logging.getLogger(__name__)

NAMES = ["title", "artist"]


def _normal_names(rows: DataFrame) -> DataFrame:
    """``rows`` with title and artist in their normal form, NULL where nothing is left."""
    return rows.withColumns({c: F.nullif(normal_form(c), F.lit("")) for c in NAMES})


def identify_songs(lines: DataFrame, artist: DataFrame, song: DataFrame, most: int = 2) -> DataFrame:
    """Each line (``line_id``, ``station``, ``playtime``, ``artist``, ``title``) with the song that it means.

    Adds ``distance``, the edits from the line to the nearest songs in title and artist together (NULL beyond
    ``most``), ``candidates``, how many content ids are that near, and ``contentid`` if it is only one. Case and spacing do
    not count. Lines and songs without a title or an artist match nothing.
    """
    ship_package(lines.sparkSession)
    credited = song.join(artist.select(F.col("id").alias("artistid"), F.col("name").alias("artist")), "artistid")
    catalogue = _normal_names(credited.select("contentid", *NAMES).distinct()).dropna()
    typed = _normal_names(lines)
    near = nearest_texts(typed, catalogue, NAMES, most)
    listed = catalogue.select("contentid", *[F.col(c).alias(f"near_{c}") for c in NAMES]).distinct()
    meant = near.join(listed, [f"near_{c}" for c in NAMES]).groupBy(NAMES).agg(
        F.first("distance").alias("distance"), F.count_distinct("contentid").alias("candidates"), F.min("contentid").alias("contentid")
    )
    return typed.join(meant, NAMES, "left").select(
        "line_id", "station", "playtime",
        F.when(F.col("candidates") == 1, F.col("contentid")).alias("contentid"),
        "distance",
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
    )


def load_lines(identified: DataFrame, store: WarehouseStore) -> str:
    """Publish the lines with a song and a time as plays without a scan time, ids in order of ``line_id``.

    A line that was sent twice, or is stored already, gives one play. The other lines are set aside in a table; returns its path.
    """
    complete = F.col("contentid").isNotNull() & F.col("playtime").isNotNull()
    plays = identified.where(complete).groupBy("station", "contentid", "playtime").agg(F.min("line_id").alias("line_id"))
    aside = f"{store.new_version_folder()}/lines"
    identified.where(~complete).write.parquet(aside)
    while True:
        try:
            logger.info("Version %d has the typed plays", _publish(plays, store))
            return aside
        except Overtaken as newer:
            logger.info("Adding the typed plays again: %s", newer)


def _publish(plays: DataFrame, store: WarehouseStore) -> int:
    after, current, highest = store.newest_commit(), store.tables(), store.play_id_high()
    folders, folder = store.play_folders(), store.new_version_folder()
    stored = store.plays_of_days({NO_DAY}).where("scantime IS NULL").select("station", "contentid", "playtime")
    fresh = assign_ids(plays.join(stored, ["station", "contentid", "playtime"], "left_anti"), ["line_id"], start=highest)
    fresh = fresh.withColumn("scantime", F.lit(None).cast("timestamp_ntz")).select(current["play"].columns)
    for name in ("artist", "song"):
        current[name].write.parquet(f"{folder}/{name}")
    # A published play table has each play once; one from elsewhere may not, and is written anew.
    plays = fresh if folders is not None else dedupe_plays(current["play"]).unionByName(fresh)
    written, _ = store.write_plays(plays, folder)
    return store.publish(folder, [*(folders or []), *written], highest + fresh.count(), after=after)
