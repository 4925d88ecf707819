"""Open-ended analyses of airplay: anomalies, forecasts, missing artists, station formats.

Each is a Spark job over aggregated tables whose size is set by stations x hours
(or stations x feature buckets), not by the number of log rows; the log itself is
only ever aggregated with partial aggregation before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window, functions as F

from airwaves.functions.text import normal_form
from airwaves.operators.likeness import station_likeness
from airwaves.session import checkpoint, ship_package, store


def station_hour_activity(plays: DataFrame, counts: DataFrame) -> DataFrame:
    """Per station and hour (station's local scan clock) with any scan or fetch: airings
    seen, scans, failed fetches and successful fetches whose page held no tracks.

    ``counts`` are page track counts keyed by page_id, station, fetched_at and status.
    """
    from airwaves.functions.convert import utc_wall_clock

    hour = F.date_trunc("hour", F.col("scantime"))
    seen = plays.groupBy("station", hour.alias("hour_start")).agg(
        F.count_distinct("contentid", "playtime").alias("airings"),
        F.count_distinct("scantime").alias("scans"),
    )
    local = F.convert_timezone(F.lit("UTC"), F.lit("America/Chicago"), utc_wall_clock("fetched_at"))
    fetched = (
        counts.groupBy("station", F.date_trunc("hour", local).alias("hour_start"))
        .agg(
            F.sum(F.when(F.col("status").isNull() | (F.col("status") != 200), 1).otherwise(0)).alias("failed_fetches"),
            F.sum(F.when((F.col("status") == 200) & (F.col("tracks") == 0), 1).otherwise(0)).alias("empty_pages"),
        )
    )
    both = seen.join(fetched, ["station", "hour_start"], "full")
    return both.select(
        "station", "hour_start",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("airings", "scans", "failed_fetches", "empty_pages")],
    )


def airplay_anomalies(activity: DataFrame, z: float = 3.5, gap_factor: float = 4.0, min_gap_hours: int = 6) -> DataFrame:
    """Station-hours that deviate from the station's usual pattern.

    * ``failed_fetches`` / ``empty_pages`` - fetches that failed, or succeeded with
      a page holding no tracks (a broken scrape);
    * ``few_airings`` / ``many_airings`` - airings per scan more than ``z`` scaled
      median absolute deviations from the station's median (approximate
      percentiles, combined before the shuffle);
    * ``outage_before`` - the silence since the station's previous active hour is
      over ``gap_factor`` times its median silence (and at least ``min_gap_hours``).

    The window for silences runs over one row per active station-hour, whose
    number is bounded by the time span.
    """
    rate = F.when(F.col("scans") > 0, F.col("airings") / F.col("scans"))
    act = activity.withColumn("per_scan", rate)
    w = Window.partitionBy("station").orderBy("hour_start")
    act = act.withColumn(
        "gap_hours", F.timestamp_diff("HOUR", F.lag("hour_start").over(w), F.col("hour_start"))
    )
    base = act.groupBy("station").agg(
        F.percentile_approx("per_scan", 0.5).alias("med_rate"),
        F.percentile_approx("gap_hours", 0.5).alias("med_gap"),
    )
    dev = act.join(base, "station").withColumn("_d", F.abs(F.col("per_scan") - F.col("med_rate")))
    mad = dev.groupBy("station").agg(F.percentile_approx("_d", 0.5).alias("mad_rate"))
    scored = dev.join(mad, "station")
    # 1.4826 scales a median absolute deviation to a standard deviation for normal data.
    scale = F.greatest(F.col("mad_rate") * 1.4826, F.lit(1.0))
    zr = (F.col("per_scan") - F.col("med_rate")) / scale
    long_gap = F.col("gap_hours") > F.greatest(F.col("med_gap") * gap_factor, F.lit(min_gap_hours))
    reason = (
        F.when(F.col("failed_fetches") > 0, "failed_fetches")
        .when(F.col("empty_pages") > 0, "empty_pages")
        .when(zr < -z, "few_airings")
        .when(zr > z, "many_airings")
        .when(long_gap, "outage_before")
    )
    return scored.select(
        "station", "hour_start", "airings", "scans", "failed_fetches", "empty_pages",
        F.col("med_rate").cast("double").alias("usual_airings_per_scan"),
        zr.alias("airings_per_scan_z"), "gap_hours", reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def forecast_hourly_spins(airings: DataFrame, half_life: float = 14.0, horizon_start=None) -> DataFrame:
    """Next week's airings per station and hour: the station's mean airings at that hour of
    day over its whole history, where a day counts half as much for each ``half_life`` days of age.

    Hours without airings count as zero from the station's first hour to the end of the log,
    so a station that fell silent is forecast lower each week. On logs where airings are
    only seen when a page is scanned, the hour-of-day profile is steadier than
    an hour-of-week one. ``horizon_start`` is the first day of the forecast week; by
    default the Monday after the last play time.
    """
    hour = F.date_trunc("hour", "playtime")
    counts = airings.groupBy("station", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("spins"))
    if horizon_start is None:
        last = counts.agg(F.max("hour_start").alias("m")).first()["m"]
        if last is None:
            return counts.selectExpr("station", "hour_start", "double(spins) forecast_spins", "spins days_used").limit(0)
        horizon = last.date() - dt.timedelta(days=last.weekday()) + dt.timedelta(days=7)
    else:
        horizon = horizon_start
    start = F.lit(horizon).cast("timestamp_ntz")
    known = counts.where(F.col("hour_start") < start)
    # The weights of silent days follow from the first hour alone, so zeros need no rows.
    age = F.datediff(start, "hour_start") - 1
    weight = F.pow(F.lit(0.5), age / F.lit(half_life))
    seen = known.groupBy("station", F.hour("hour_start").alias("_h")).agg(F.sum(F.col("spins") * weight).alias("_spins"))
    decay = 0.5 ** (1 / half_life)
    days = F.datediff(start, F.min("hour_start")).cast("long")
    span = known.groupBy("station").agg(days.alias("days_used"))
    total = (1 - F.pow(F.lit(decay), F.col("days_used"))) / F.lit(1 - decay)
    week = span.select(
        "station", "days_used", total.alias("_total"), F.explode(F.sequence(F.lit(0), F.lit(167))).alias("_k")
    ).withColumn("hour_start", F.timestamp_add("HOUR", F.col("_k"), start))
    return week.withColumn("_h", F.hour("hour_start")).join(seen, ["station", "_h"], "left").select(
        "station", "hour_start", (F.coalesce("_spins", F.lit(0.0)) / F.col("_total")).alias("forecast_spins"), "days_used"
    )


def infer_missing_artists(plays: DataFrame, song: DataFrame, artist: DataFrame) -> DataFrame:
    """Predicted artist for good records with an empty artist.

    Evidence, strongest first: the artist most often named on other records of
    the same content id; the stored song's artist; the artist most often named
    with the same normalised title on the same station, then on any station.
    Votes are grouped counts (partial aggregation); only the winner per key is kept.
    Output: seq, station, contentid, tracktitle, artist, source, support (votes
    for the winner, or 1 for the song table) and share (winner's share of votes).
    """
    ship_package(plays.sparkSession)
    named = plays.where(F.col("trackartist") != "")
    blank = plays.where(F.col("trackartist") == "").select("seq", "station", "contentid", "tracktitle")

    def winner(votes: DataFrame, keys: list[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(F.col("_n").desc(), F.col("_artist"))
        total = Window.partitionBy(*keys)
        ranked = votes.withColumn("_rank", F.row_number().over(w)).withColumn("_all", F.sum("_n").over(total))
        return ranked.where(F.col("_rank") == 1).select(
            *keys, "_artist", F.col("_n").alias("_support"), (F.col("_n") / F.col("_all")).alias("_share")
        )

    by_id = winner(
        named.groupBy("contentid", F.col("trackartist").alias("_artist")).agg(F.count(F.lit(1)).alias("_n")),
        ["contentid"],
    )
    stored = (
        song.where(F.col("artistid").isNotNull())
        .groupBy("contentid").agg(F.min("artistid").alias("_aid"))
        .join(artist.select(F.col("id").alias("_aid"), F.col("name").alias("_artist")), "_aid")
        .where(F.col("_artist").isNotNull() & (F.col("_artist") != ""))
        .select("contentid", "_artist", F.lit(1).cast("long").alias("_support"), F.lit(1.0).alias("_share"))
    )
    # Count per raw title first and normalise the (much fewer) grouped titles.
    raw_votes = named.groupBy("station", "tracktitle", F.col("trackartist").alias("_artist")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    titled = raw_votes.withColumn("_title", normal_form("tracktitle")).where(F.col("_title") != "")  # no title is no evidence
    by_station_title = winner(
        titled.groupBy("station", "_title", "_artist").agg(F.sum("_n").alias("_n")), ["station", "_title"]
    )
    by_title = winner(titled.groupBy("_title", "_artist").agg(F.sum("_n").alias("_n")), ["_title"])
    b = blank.withColumn("_title", normal_form("tracktitle"))  # blank-artist records only

    def pick(df, src, keys, tag):
        return df.select(*keys, *[F.col(c).alias(f"{tag}{c}") for c in ("_artist", "_support", "_share")])

    out = (
        b.join(pick(by_id, "id", ["contentid"], "a"), "contentid", "left")
        .join(pick(stored, "song", ["contentid"], "b"), "contentid", "left")
        .join(pick(by_station_title, "st", ["station", "_title"], "c"), ["station", "_title"], "left")
        .join(pick(by_title, "t", ["_title"], "d"), "_title", "left")
    )
    order = [("a", "content_id_votes"), ("b", "song_table"), ("c", "station_title_votes"), ("d", "title_votes")]

    def first_of(field):
        return F.coalesce(*[F.col(f"{t}{field}") for t, _s in order])

    source = F.coalesce(*[F.when(F.col(f"{t}_artist").isNotNull(), F.lit(s)) for t, s in order])
    return out.select(
        "seq", "station", "contentid", "tracktitle",
        first_of("_artist").alias("artist"), source.alias("source"),
        first_of("_support").cast("long").alias("support"), first_of("_share").cast("double").alias("share"),
    )


def recommend_songs(airings: DataFrame, neighbours: int = 10, songs: int = 20) -> DataFrame:
    """For each station the ``songs`` best songs it has not aired, by what its ``neighbours`` most similar stations air.

    A song's score is the sum over those stations of their likeness times the song's share of
    their airings. Output: station, rank, contentid, score, aired_by (similar stations airing it).
    """
    counts = checkpoint(airings.groupBy("station", F.col("contentid").alias("_f")).agg(F.count(F.lit(1)).alias("_n")))
    alike = checkpoint(station_likeness(counts)).where(F.col("station") != F.col("_other"))
    nearest = F.row_number().over(Window.partitionBy("station").orderBy(F.desc("_s"), "_other"))
    near = alike.withColumn("_r", nearest).where(F.col("_r") <= neighbours).drop("_r")
    total = counts.groupBy("station").agg(F.sum("_n").alias("_all"))
    share = counts.join(total, "station").select(F.col("station").alias("_other"), "_f", (F.col("_n") / F.col("_all")).alias("_share"))
    scored = near.join(share, "_other").groupBy("station", "_f").agg(
        F.sum(F.col("_s") * F.col("_share")).alias("score"), F.count(F.lit(1)).alias("aired_by")
    )
    fresh = scored.join(counts.select("station", "_f"), ["station", "_f"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("station").orderBy(F.desc("score"), "_f"))
    return fresh.withColumn("rank", rank).where(F.col("rank") <= songs).select(
        "station", "rank", F.col("_f").alias("contentid"), "score", "aired_by"
    )


def station_format_clusters(plays: DataFrame, k: int | None = None, seed: int = 7) -> DataFrame:
    """Cluster stations by what they air, with k-means on their likeness to each other.

    A station is described by its cosine similarity to every station, over airplay counts
    of artists and of songs. So no two artists or songs are ever mixed up, and the
    description is as long as there are stations, however large the catalogue grows.
    ``k`` defaults to about sqrt(stations / 2).
    Output: station, cluster, cluster_size, top_artist (the station's most aired artist).
    """
    # Songs, artists and the top artist are all counted from these counts, so the plays are read once.
    aired = store(plays.groupBy("station", "contentid", "trackartist").agg(F.count(F.lit(1)).alias("_n")), "aired")
    songs = aired.groupBy("station", F.concat(F.lit("s:"), F.col("contentid").cast("string")).alias("_f"))
    named = aired.where(F.col("trackartist") != "")
    artists = named.groupBy("station", F.concat(F.lit("a:"), F.col("trackartist")).alias("_f"))
    n = F.sum("_n").alias("_n")
    alike = checkpoint(station_likeness(checkpoint(songs.agg(n).unionByName(artists.agg(n)))))
    stations = sorted(r["station"] for r in alike.select("station").distinct().collect())
    if not stations:
        return plays.selectExpr("station", "0 cluster", "0L cluster_size", "trackartist top_artist").limit(0)
    per_station = alike.groupBy("station").agg(F.map_from_entries(F.collect_list(F.struct("_other", "_s"))).alias("_m"))
    listed = F.array(*[F.lit(s) for s in stations])
    likeness = F.transform(listed, lambda s: F.coalesce(F.try_element_at("_m", s), F.lit(0.0)))
    vectors = checkpoint(per_station.select("station", array_to_vector(likeness).alias("features")))  # k-means reads them often
    kk = max(1, min(k or max(2, round((len(stations) / 2) ** 0.5)), len(stations)))
    model = KMeans(k=kk, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors).select("station", F.col("cluster").cast("int"))
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    top = named.groupBy("station", "trackartist").agg(n)
    w = Window.partitionBy("station").orderBy(F.col("_n").desc(), F.col("trackartist"))
    top1 = top.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "station", F.col("trackartist").alias("top_artist")
    )
    return clustered.join(sizes, "cluster").join(top1, "station", "left").select(
        "station", "cluster", "cluster_size", "top_artist"
    )
