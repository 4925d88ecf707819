"""The five load steps over typed staging: artists, songs, plays, artist backfill, de-duplication.

Each step is a DataFrame-to-DataFrame function. The anti-joins are written as
``left_anti`` (a left join plus a null test stays an outer join in Catalyst),
distincts come before joins, and de-duplication is one grouped minimum rather
than a ``NOT IN`` over all surviving ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airwaves.operators.ids import assign_ids, tasks_for

PLAY_KEY = ("scantime", "station", "contentid", "playtime")
AIRING_KEY = ("station", "contentid", "playtime")


def max_id(df: DataFrame, col: str = "id") -> int:
    """Highest id in ``df``, or 0 when it is empty."""
    row = df.agg(F.max(col).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"])


def new_artists(good: DataFrame, artist: DataFrame) -> DataFrame:
    """Distinct staged artist names that equal no stored name, with the next ids in name order.

    Names compare exactly ('' is a name like any other); ids continue after the
    highest stored id, ascending by name in Unicode code point order.
    """
    names = good.select(F.col("trackartist").alias("name")).distinct()
    fresh = names.join(artist.select("name").where(F.col("name").isNotNull()), "name", "left_anti")
    return assign_ids(fresh, ["name"], start=max_id(artist)).select("name", "id")


def new_songs(good: DataFrame, song: DataFrame) -> DataFrame:
    """Distinct (title, raw content id text) pairs whose integer id is not yet in ``song``.

    Distinctness is on the raw text, so '7' and '007' are two rows for id 7, and
    two titles of one new id are two rows. ``artistid`` starts NULL.
    """
    pairs = good.select(
        F.col("tracktitle").alias("title"), "contentid_text", "contentid"
    ).distinct()
    stored = song.select("contentid").where(F.col("contentid").isNotNull())
    fresh = pairs.join(stored, "contentid", "left_anti")
    return fresh.select(
        "title", "contentid_text", "contentid", F.lit(None).cast("long").alias("artistid")
    )


def typed_plays(good: DataFrame, start: int) -> DataFrame:
    """Every good staged row as a play fact, with ids after ``start`` in ``seq`` order.

    No join, filter or de-duplication: repeats stay. Keeps ``seq``. ``good`` is read three times, so it should be stored.
    """
    facts = good.select(
        "seq",
        F.col("scan_ts").alias("scantime"),
        "station",
        "contentid",
        F.col("play_ts").alias("playtime"),
    )
    numbered = assign_ids(facts, ["seq"], start=start, partitions=tasks_for(good.count()))
    return numbered.select("id", "seq", "scantime", "station", "contentid", "playtime")


def artist_candidates(good: DataFrame, artist: DataFrame) -> DataFrame:
    """Per integer content id, the smallest id of an artist named on one of its staged rows."""
    named = good.select("contentid", F.col("trackartist").alias("name")).distinct()
    return (
        named.join(artist.select("id", "name"), "name")
        .groupBy("contentid")
        .agg(F.min("id").alias("_candidate"))
    )


def backfill_song_artists(song: DataFrame, good: DataFrame, artist: DataFrame) -> DataFrame:
    """Fill NULL ``artistid`` from staged rows whose artist name matches an artist.

    The smallest matching artist id wins. Filled ids never change and the row
    count is kept (repeated rows included). Adds ``filled`` (true where a NULL
    became a value) for counting.
    """
    cand = artist_candidates(good, artist)
    joined = song.join(cand, "contentid", "left")
    filled = F.col("artistid").isNull() & F.col("_candidate").isNotNull()
    return joined.select(
        "title",
        "contentid",
        F.coalesce("artistid", "_candidate").alias("artistid"),
        filled.alias("filled"),
    )


def dedupe_plays(play: DataFrame, keys: tuple[str, ...] = PLAY_KEY) -> DataFrame:
    """Keep the lowest ``id`` per ``keys`` (NULL equal to NULL), other columns from that row.

    With the default key - every column but ``id`` - this is one grouped minimum,
    computed partially before the shuffle.
    """
    rest = [c for c in play.columns if c != "id" and c not in keys]
    if not rest:
        out = play.groupBy(*keys).agg(F.min("id").alias("id"))
    else:
        best = F.min(F.struct("id", *rest)).alias("_best")
        out = play.groupBy(*keys).agg(best).select(*keys, "_best.*")
    return out.select(*play.columns)


def dedupe_airings(play: DataFrame) -> DataFrame:
    """One fact per airing (station, content id, play time): the lowest-id row, plus ``scans``."""
    out = play.groupBy(*AIRING_KEY).agg(
        F.min(F.struct("id", "scantime")).alias("_best"), F.count(F.lit(1)).alias("scans")
    )
    return out.select(
        "_best.id", "_best.scantime", "station", "contentid", "playtime", "scans"
    )
