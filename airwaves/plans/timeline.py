"""One continuous playlist per station, joined from the overlapping lists of its page scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airwaves.functions.text import trim_unicode
from airwaves.plans.repairs import days_late
from airwaves.session import store

PAGE = ["station", "scantime", "appended_at"]
AIRING = ["station", "played_at", "contentid"]


def rebuild_timeline(good: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The timeline of good log rows (typed, with ``appended_at``), and the rows that have no place in it.

    A page dates all its tracks by its first header, so a time after the scan moves back by whole days.
    A row without a time lies between its neighbours on the page: it is the airing of its song that other
    rows time there (the latest), else it takes the earlier neighbour's time. Without a neighbour on
    either side it is set aside.

    Timeline: one row per airing with ``scans``, the scan times that list it, and ``linked``, whether one of
    them also lists the station's previous airing. Where it does not, airings may be missing.
    """
    played = F.timestamp_add("DAY", -days_late("scan_ts", "play_ts"), F.col("play_ts"))
    timed = F.when(trim_unicode("playtime") != "", played).alias("played_at")
    rows = store(good.select("seq", "station", "contentid", F.col("scan_ts").alias("scantime"), "appended_at", timed), "scans")
    untimed = store(_between_neighbours(rows), "untimed")
    timed = rows.where("played_at IS NOT NULL").select(*AIRING, "scantime")
    placed = _place(untimed.where("earlier IS NOT NULL"), timed.select(AIRING))
    return _link(timed.unionByName(placed)), untimed.where("earlier IS NULL").select("seq", "station", "contentid", "scantime")


def _between_neighbours(rows: DataFrame) -> DataFrame:
    """Rows without a time, with the ``earlier`` and ``later`` time of their two neighbours (both NULL if one is missing)."""
    pages = rows.where("played_at IS NULL").select(PAGE).distinct()
    page = Window.partitionBy(PAGE)
    # The last value before a row costs one step per row in either direction; the first value after it would not.
    before, after = (
        F.last("played_at", ignorenulls=True).over(page.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
        for order in (F.asc("seq"), F.desc("seq"))
    )
    near = rows.join(pages, PAGE, "left_semi").withColumns({"_before": before, "_after": after})
    both = F.col("_before").isNotNull() & F.col("_after").isNotNull()
    return near.where("played_at IS NULL").select(
        "seq", "station", "contentid", "scantime",
        F.when(both, F.least("_before", "_after")).alias("earlier"),
        F.when(both, F.greatest("_before", "_after")).alias("later"),
    )


def _place(untimed: DataFrame, airings: DataFrame) -> DataFrame:
    """Each row at the latest airing of its song between its neighbours, else at the earlier neighbour's time.

    Rows and airings, which may repeat, meet by day, so a song that a station airs all the time makes no large group.
    """
    song_day = ["station", "contentid", "day"]
    days = F.sequence(F.to_date("earlier"), F.to_date("later"))
    wanted = untimed.select("seq", "station", "contentid", "earlier", "later", F.explode(days).alias("day"))
    # Repeats are removed where the join needs the rows, so that they move once.
    aired = airings.withColumn("day", F.to_date("played_at")).repartition(*song_day).distinct()
    found = (
        wanted.join(aired, song_day)
        .where("played_at > earlier AND played_at < later")
        .groupBy("seq")
        .agg(F.max("played_at").alias("_found"))
    )
    return untimed.join(found, "seq", "left").select(
        "station", F.coalesce("_found", "earlier").alias("played_at"), "contentid", "scantime"
    )


def _link(seen: DataFrame) -> DataFrame:
    """Airings from (airing, ``scantime``) rows, which may repeat, each linked to the one before if a scan lists both.

    Neighbours are compared within a station's day, so the rows move once and only those of a day have to meet in
    one task. A day's first airing is then compared with the last one of an earlier day.
    """
    day = ["station", "day"]
    order = Window.partitionBy(day).orderBy("played_at", "contentid")
    airings = (
        seen.withColumn("day", F.to_date("played_at"))
        .repartition(*day)
        .groupBy(*day, "played_at", "contentid")
        .agg(F.collect_set("scantime").alias("_listed"))
        .withColumns({"linked": _overlap(F.lag("_listed").over(order)), "_last": F.lead("played_at").over(order).isNull()})
    )
    at_end = F.col("linked").isNull() | F.col("_last")
    days = store(
        airings.select(*AIRING, F.size("_listed").cast("long").alias("scans"), "linked", F.when(at_end, F.col("_listed")).alias("_listed")),
        "timeline-days",
    )
    earlier = F.lag("_listed").over(Window.partitionBy("station").orderBy("played_at", "contentid"))
    ends = days.where("_listed IS NOT NULL").withColumn("_linked", F.coalesce(_overlap(earlier), F.lit(False)))
    first = ends.where("linked IS NULL").select(*AIRING, "scans", F.col("_linked").alias("linked"))
    return days.where("linked IS NOT NULL").drop("_listed").unionByName(first)


def _overlap(earlier: Column) -> Column:
    """Whether a scan that lists the airing is among the ``earlier`` one's; NULL where there is no earlier one."""
    return F.arrays_overlap("_listed", earlier)
