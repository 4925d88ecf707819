"""Station lists and their page URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airwaves.functions.text import trim_unicode

DEFAULT_URL_PREFIX = "https://"
DEFAULT_URL_SUFFIX = ".radio.example/music/recently-played/"


def read_station_list(lines: DataFrame) -> DataFrame:
    """Station lines (``line_no``, ``line``) to ``line_no``, ``station``.

    Each line is trimmed of Unicode white space (spaces, tabs, CR, LF, no-break
    spaces); blank lines are dropped. Case is kept, duplicates stay, and no line
    has a special meaning.
    """
    trimmed = lines.select("line_no", trim_unicode("line").alias("station"))
    return trimmed.where(F.col("station") != "")


def read_station_file(spark: SparkSession, path: str) -> DataFrame:
    """A station file, one name per line (the last line may lack a newline), as
    ``line_no``, ``station``. The file is read whole: station files are small."""
    text = spark.read.text(path, wholetext=True)
    lines = text.select(F.posexplode(F.split("value", "\n")).alias("pos", "line"))
    return read_station_list(lines.select((F.col("pos") + 1).cast("long").alias("line_no"), "line"))


def station_urls(
    stations: DataFrame,
    prefix: str = DEFAULT_URL_PREFIX,
    suffix: str = DEFAULT_URL_SUFFIX,
) -> DataFrame:
    """Adds ``url`` = prefix || station || suffix: the station as a subdomain, no escaping."""
    return stations.withColumn("url", F.concat(F.lit(prefix), F.col("station"), F.lit(suffix)))
