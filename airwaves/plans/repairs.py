"""Repairs of the stored warehouse: duplicate artists, repeated songs, misdated plays.

Plays are counted per content id first, so no step ever pairs plays with song rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from airwaves.functions.text import normal_form, trim_unicode
from airwaves.operators.warehouse import dedupe_plays
from airwaves.session import ship_package


def _artist_songs(song: DataFrame, play: DataFrame) -> DataFrame:
    """Each artist's distinct content ids (``id``, ``contentid``) with the plays of each (``n``)."""
    counts = play.where(F.col("contentid").isNotNull()).groupBy("contentid").agg(F.count(F.lit(1)).alias("n"))
    return song.select(F.col("artistid").alias("id"), "contentid").distinct().join(counts, "contentid")


def merge_candidates(artist: DataFrame, song: DataFrame, play: DataFrame) -> DataFrame:
    """Artists whose names have the same normal form: ``norm_name``, ``id``, ``name``, ``plays``
    and ``absorbed``, the plays of the others of the group that are not its own."""
    ship_package(artist.sparkSession)
    named = artist.select("id", "name").where(F.col("name").isNotNull()).withColumn("norm_name", normal_form("name"))
    groups = named.groupBy("norm_name").count().where("count >= 2").select("norm_name")
    grouped = named.join(groups, "norm_name")
    songs = grouped.select("norm_name", "id").join(_artist_songs(song, play), "id")
    own = songs.groupBy("id").agg(F.sum("n").alias("plays"))
    whole = songs.select("norm_name", "contentid", "n").distinct().groupBy("norm_name").agg(F.sum("n").alias("_all"))
    plays = F.coalesce("plays", F.lit(0)).cast("long")
    return grouped.join(own, "id", "left").join(whole, "norm_name", "left").select(
        "norm_name", "id", "name", plays.alias("plays"), (F.coalesce("_all", F.lit(0)) - plays).cast("long").alias("absorbed")
    )


def surviving_artists(artist: DataFrame, song: DataFrame, play: DataFrame) -> DataFrame:
    """The artists to be merged away (``id``) and the one each becomes (``survivor``): of a
    group, the artist with the most plays, then the smallest id."""
    candidates = merge_candidates(artist, song, play).select("norm_name", "id", "plays")
    best = candidates.groupBy("norm_name").agg(F.min(F.struct(-F.col("plays"), "id"))["id"].alias("survivor"))
    return candidates.join(best, "norm_name").where(F.col("id") != F.col("survivor")).select("id", "survivor")


def point_to_survivors(song: DataFrame, merged: DataFrame) -> DataFrame:
    """Song rows with the ids of merged artists replaced by their survivors'."""
    moved = merged.withColumnRenamed("id", "artistid")
    return song.select("title", "contentid", "artistid").join(moved, "artistid", "left").select(
        "title", "contentid", F.coalesce("survivor", "artistid").alias("artistid")
    )


def artist_summary(artist: DataFrame, song: DataFrame, play: DataFrame, merged: DataFrame) -> DataFrame:
    """Each artist with the ids it took over (``merged_ids``), its song rows and its plays."""
    taken = merged.groupBy(F.col("survivor").alias("id")).agg(F.array_sort(F.collect_list("id")).alias("merged_ids"))
    songs = song.groupBy(F.col("artistid").alias("id")).agg(F.count(F.lit(1)).alias("songs"))
    plays = _artist_songs(song, play).groupBy("id").agg(F.sum("n").alias("plays"))
    found = artist.select("id", "name").join(taken, "id", "left").join(songs, "id", "left").join(plays, "id", "left")
    return found.select(
        "id",
        "name",
        F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("songs", "plays")],
    )


def unique_songs(song: DataFrame, plays: DataFrame) -> DataFrame:
    """One row per content id: the stored title that most good log rows have (ties: the smallest),
    the smallest artist id, and the number of song rows it stands for (``song_rows``)."""
    rows = song.groupBy("contentid").agg(F.min("artistid").alias("artistid"), F.count(F.lit(1)).alias("song_rows"))
    aired = plays.groupBy("contentid", F.col("tracktitle").alias("title")).agg(F.count(F.lit(1)).alias("n"))
    titles = song.select("contentid", "title").where(trim_unicode("title") != "").distinct()
    rank = F.struct(-F.coalesce("n", F.lit(0)), "title")
    best = titles.join(aired, ["contentid", "title"], "left").groupBy("contentid").agg(F.min(rank)["title"].alias("title"))
    return rows.join(best, "contentid", "left").select("contentid", "title", "artistid", "song_rows")


def days_late(scantime: str, playtime: str) -> Column:
    """The fewest whole days by which a play time must move back so that it is not after its scan."""
    late = F.timestamp_diff("MICROSECOND", F.col(scantime), F.col(playtime))
    return F.when(late > 0, F.ceil(late / F.lit(86_400_000_000))).otherwise(0).cast("int")


def redate_plays(play: DataFrame) -> DataFrame:
    """Plays dated after their own scan, moved back by the fewest whole days; then each play once.

    A page dates all its tracks by its first header, so a track aired before midnight may be
    a day late. ``days_moved`` is 0 for plays that stay.
    """
    moved = play.withColumn("days_moved", days_late("scantime", "playtime"))
    return dedupe_plays(moved.withColumn("playtime", F.timestamp_add("DAY", -F.col("days_moved"), F.col("playtime"))))
