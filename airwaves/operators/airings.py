"""Airings: the log reduced to one row per (station, content id, play time).

One airing is usually seen by several scans of a station's page, and some scans
are appended twice, so most analyses first reduce good log rows to airings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

AIRING_KEY = ["station", "contentid", "playtime"]


def good_plays(good: DataFrame) -> DataFrame:
    """Good typed rows as (seq, station, contentid, playtime, scantime, tracktitle, trackartist)."""
    return good.select(
        "seq",
        "station",
        "contentid",
        F.col("play_ts").alias("playtime"),
        F.col("scan_ts").alias("scantime"),
        "tracktitle",
        "trackartist",
    )


def airings_from_plays(plays: DataFrame) -> DataFrame:
    """One row per airing: scans (distinct scan times), first_scan, records (good rows)."""
    return plays.groupBy(*AIRING_KEY).agg(
        F.count_distinct("scantime").alias("scans"),
        F.min("scantime").alias("first_scan"),
        F.count(F.lit(1)).alias("records"),
    )


def consecutive_gaps(
    df: DataFrame,
    group: list[str],
    order_col: str,
    bucket: Column,
    unit: str = "MINUTE",
) -> DataFrame:
    """Gaps between consecutive values of ``order_col`` within each ``group``, in ``unit``.

    Skew-safe: a window over a whole group would put a hot group (a station with a
    third of all rows) in one task. Instead rows are windowed within
    (group, bucket) - ``bucket`` must not decrease as ``order_col`` grows, e.g. the
    day - and the gap across each bucket boundary comes from a much smaller
    per-bucket summary (first and last value), windowed per group.
    Returns ``group`` columns, ``gap`` (BIGINT) and the later value ``at``.
    """
    keyed = df.select(*group, F.col(order_col).alias("_v"), bucket.alias("_b"))
    inner_w = Window.partitionBy(*group, "_b").orderBy("_v")
    inner = (
        keyed.withColumn("_prev", F.lag("_v").over(inner_w))
        .where(F.col("_prev").isNotNull())
        .select(*group, F.timestamp_diff(unit, F.col("_prev"), F.col("_v")).alias("gap"), F.col("_v").alias("at"))
    )
    summary = keyed.groupBy(*group, "_b").agg(F.min("_v").alias("_first"), F.max("_v").alias("_last"))
    outer_w = Window.partitionBy(*group).orderBy("_b")
    across = (
        summary.withColumn("_prev_last", F.lag("_last").over(outer_w))
        .where(F.col("_prev_last").isNotNull())
        .select(
            *group,
            F.timestamp_diff(unit, F.col("_prev_last"), F.col("_first")).alias("gap"),
            F.col("_first").alias("at"),
        )
    )
    return inner.unionByName(across)
