"""Typed staging: the decoded log with its conversions and the reason a row is rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from airwaves.functions.convert import parse_content_id, parse_play_time, parse_scan_time


def rejection_reason(typed: DataFrame) -> Column:
    """First fault that would break a load: corrupt JSON, then content id, scan time, play time."""
    return (
        F.when(F.col("corrupt"), F.lit("corrupt"))
        .when(F.col("contentid").isNull(), F.lit("contentid"))
        .when(F.col("scan_ts").isNull(), F.lit("scantime"))
        .when(F.col("play_ts").isNull(), F.lit("playtime"))
    )


def _add_once(df: DataFrame, column: Column) -> DataFrame:
    """``df`` with ``column``, which is evaluated once per row however often later steps refer to it."""
    return df.select("*", F.inline(F.array(F.struct(column))))


def type_staging(decoded: DataFrame, year: int | Column = 2017) -> DataFrame:
    """Add the typed values to decoded log rows.

    The raw content id text moves to ``contentid_text``; ``contentid`` is its INT
    value, ``scan_ts`` and ``play_ts`` the parsed times, and ``reason`` is NULL for
    a good row. Other columns pass through. ``year`` may be an expression over the decoded columns and ``scan_ts``.
    """
    others = [c for c in decoded.columns if c != "contentid"]
    scan = parse_scan_time("scantime")
    if isinstance(year, Column):
        # The year is made from the scan time and is used in turn, so each is worked out in a step of its own.
        decoded = _add_once(_add_once(decoded, scan.alias("scan_ts")), year.alias("_year"))
        scan, year = F.col("scan_ts"), F.col("_year")
    row = F.struct(
        *[F.col(c) for c in others],
        F.col("contentid").alias("contentid_text"),
        parse_content_id("contentid").alias("contentid"),
        scan.alias("scan_ts"),
        parse_play_time("playdate", "playtime", year).alias("play_ts"),
    )
    # The conversions are evaluated once per row inside one struct and come out as
    # plain columns; otherwise the optimizer copies each conversion into every filter
    # and projection that refers to it (and into one oversized generated method).
    typed = decoded.select(F.inline(F.array(row)))
    return typed.withColumn("reason", rejection_reason(typed))


def good_rows(typed: DataFrame) -> DataFrame:
    """Rows a load accepts: decoded, with a valid content id, scan time and play time."""
    return typed.where(F.col("reason").isNull())
