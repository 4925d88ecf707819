"""Learning the title and artist classes of redesigned pages from songs that the log knows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from airwaves.functions.convert import parse_content_id
from airwaves.functions.text import normal_form, trim_unicode
from airwaves.operators.pages import carry_forward
from airwaves.plans.collect import DEFAULT_ZONE, number_records, stamp_scan_time
from airwaves.schemas import TEXT_COLUMNS
from airwaves.session import ship_package
from airwaves.sources.playlog import PlayLog


def _known_names(plays: DataFrame) -> DataFrame:
    """Per content id and name in its normal form, whether good log rows have it as title and as artist."""
    names = F.inline(F.array(*[
        F.struct(F.col(c).alias("text"), F.lit(c == "tracktitle").alias("title"), F.lit(c == "trackartist").alias("artist"))
        for c in ("tracktitle", "trackartist")
    ]))
    return plays.select("contentid", names).distinct().select("contentid", normal_form("text").alias("name"), "title", "artist").groupBy(
        "contentid", "name"
    ).agg(F.max("title").alias("title"), F.max("artist").alias("artist"))


def learn_classes(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """Per station its ``titles`` and ``artists``: the classes whose elements mostly hold known titles and artists.

    ``tracks`` come from :func:`airwaves.operators.pages.extract_elements`, ``plays`` are good log rows. Elements count in
    tracks whose content id the log knows, if they have text; more than half of a class's elements must
    show a known name of their own track. Stations where nothing is learned have no row.
    """
    ship_package(tracks.sparkSession)
    known = _known_names(plays)
    elements = tracks.select("station", parse_content_id("contentid").alias("contentid"), F.explode("elements").alias("e"))
    classes = F.explode(F.array_distinct("e.classes")).alias("class")
    # The same songs stand on page after page, so equal elements are counted before anything is compared.
    counted = (
        elements.where(trim_unicode(F.col("e.text")) != "")
        .select("station", "contentid", F.col("e.text").alias("text"), classes)
        .groupBy("station", "contentid", "text", "class")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(known.select("contentid").distinct(), "contentid", "left_semi")
        .withColumn("name", normal_form("text"))
    )

    def most(flag: str) -> Column:
        return 2 * F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)) > F.sum("n")

    votes = counted.join(known, ["contentid", "name"], "left").groupBy("station", "class").agg(
        most("title").alias("title"), most("artist").alias("artist")
    )
    return votes.where("title OR artist").groupBy("station").agg(
        *[F.array_sort(F.collect_list(F.when(F.col(c), F.col("class")))).alias(f"{c}s") for c in ("title", "artist")]
    )


def recover_tracks(tracks: DataFrame, classes: DataFrame) -> DataFrame:
    """``tracks`` with ``tracktitle`` and ``trackartist`` from the first element that has a learned class, else NULL."""

    def first(learned: str) -> Column:
        return F.get(F.filter("elements", lambda e: F.arrays_overlap(e["classes"], F.col(learned))), F.lit(0))["text"]

    return tracks.join(classes, "station", "left").select(
        *[c for c in tracks.columns if c != "elements"], first("titles").alias("tracktitle"), first("artists").alias("trackartist")
    )


def append_tracks(tracks: DataFrame, log: PlayLog, zone: str = DEFAULT_ZONE) -> None:
    """Append recovered tracks to the log, missing fields carried forward as when a page is collected."""
    records = stamp_scan_time(carry_forward(tracks), zone).select("page_id", "fetched_at", "pos", *TEXT_COLUMNS)
    log.append(number_records(records, log.max_seq()).select("seq", "record", "page_id"))
