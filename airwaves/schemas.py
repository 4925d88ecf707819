"""Schemas of the log, staging and warehouse tables."""

from pyspark.sql import types as T

# JSON keys of one play log record, in the collector's field order, paired with
# the staging column that holds each value.
LOG_KEYS = (
    ("ScanTime", "scantime"),
    ("Station", "station"),
    ("PlayDate", "playdate"),
    ("PlayTime", "playtime"),
    ("TrackTitle", "tracktitle"),
    ("TrackArtist", "trackartist"),
    ("ContentID", "contentid"),
)
TEXT_COLUMNS = [c for _k, c in LOG_KEYS]

LOG_TABLE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("appended_at", T.TimestampType()),
        T.StructField("record", T.StringType()),
    ]
)

DECODED = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField("corrupt", T.BooleanType())]
)

ARTIST = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

SONG = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("contentid", T.IntegerType()),
        T.StructField("artistid", T.LongType()),
    ]
)

PLAY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("scantime", T.TimestampNTZType()),
        T.StructField("station", T.StringType()),
        T.StructField("contentid", T.IntegerType()),
        T.StructField("playtime", T.TimestampNTZType()),
    ]
)

PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

TRACK_FIELDS = [
    T.StructField("pos", T.IntegerType()),
    T.StructField("playdate", T.StringType()),
    T.StructField("contentid", T.StringType()),
    T.StructField("tracktitle", T.StringType()),
    T.StructField("trackartist", T.StringType()),
    T.StructField("playtime", T.StringType()),
]

LOAD_COUNTS = T.StructType(
    [
        T.StructField(name, T.LongType())
        for name in (
            "staged",
            "rejected",
            "artists_added",
            "songs_added",
            "plays_added",
            "artist_ids_filled",
            "duplicates_removed",
            "play_rows",
        )
    ]
)
