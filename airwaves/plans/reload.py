"""Loading single scan days again, after the log has been corrected.

The play folders of these days are replaced; the others pass into the new version as they are.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from airwaves.operators import warehouse as wh
from airwaves.operators.staging import good_rows, type_staging
from airwaves.plans.load import WarehouseStore, day_of, scan_day, write_names
from airwaves.session import store as stored
from airwaves.sources.commits import Overtaken
from airwaves.sources.playlog import decode_log

logger = logging.getLogger(__name__)


@dataclass
class ReloadReport:
    removed: int
    added: int
    version: int


def reload_scan_days(log: DataFrame, store: WarehouseStore, first: dt.date, last: dt.date, year: int = 2017) -> ReloadReport:
    """Replace the plays scanned from ``first`` to ``last`` by what ``log`` holds for these days.

    Of equal good rows the one with the smallest ``seq`` comes in, with ids after the highest so far in order of
    ``seq``. Artists and songs that the rows need are added. All other plays stay unchanged, also
    those without a scan time and those that repeat each other. If another load publishes meanwhile, the
    days are replaced in its version.
    """
    start, end = F.lit(first).cast("timestamp_ntz"), F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")
    good = good_rows(type_staging(decode_log(log), year)).where((F.col("scan_ts") >= start) & (F.col("scan_ts") < end))
    good = stored(good, "reload")
    once = good.groupBy("scan_ts", "station", "contentid", "play_ts").agg(F.min("seq").alias("seq"))
    while True:
        try:
            return _replace_days(good, once, first, last, store)
        except Overtaken as newer:
            logger.info("Replacing the days again: %s", newer)


def _replace_days(good: DataFrame, once: DataFrame, first: dt.date, last: dt.date, store: WarehouseStore) -> ReloadReport:
    after, current, highest = store.newest_commit(), store.tables(), store.play_id_high()
    folders, days = store.play_folders(), {str(first + dt.timedelta(n)) for n in range((last - first).days + 1)}
    if folders is None:
        left, play = [], current["play"]
    else:
        # Folders of these days go as a whole; only folders of no single day are written anew.
        left = [f for f in folders if day_of(f) is not None and day_of(f) not in days]
        play = store.plays_of_days(days)
    inside = scan_day("scantime").isin(sorted(days))
    removed, added, before = play.where(inside).count(), once.count(), store.play_rows()
    folder = store.new_version_folder()
    write_names(good, current, folder)
    plays = wh.typed_plays(once, start=highest).drop("seq")
    written, _ = store.write_plays(play.where(~inside).unionByName(plays), folder)
    version = store.publish(folder, [*left, *written], highest + added, after=after, play_rows=before - removed + added)
    return ReloadReport(removed, added, version)
