"""Reports over airings, the log and the stored warehouse.

Every report is a grouped aggregate (partial aggregation before the shuffle) or a
window over an already aggregated, small table. Where a report needs an order
within a group that can be hot (a station with a third of all rows), the window
runs per (group, day) and stitches day boundaries from a per-day summary; see
:func:`airwaves.operators.airings.consecutive_gaps`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Observation, Window, functions as F

from airwaves.functions.convert import scan_zone_offset_minutes, utc_wall_clock, week_start
from airwaves.functions.text import normal_form
from airwaves.operators.airings import AIRING_KEY, consecutive_gaps
from airwaves.operators.ids import assign_ids
from airwaves.session import checkpoint, ship_package
from airwaves.sources.playlog import is_corrupt, missing_key


def station_daily_spins(airings: DataFrame) -> DataFrame:
    """Per station and play date: airings and distinct songs."""
    return airings.groupBy("station", F.to_date("playtime").alias("day")).agg(
        F.count(F.lit(1)).alias("spins"), F.count_distinct("contentid").alias("songs")
    )


def approx_distinct_songs_per_station_day(airings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per station and play date, the distinct song count estimated with an HLL sketch.

    The sketch keeps exact coupons while a group is small, so small counts are
    exact; at ``lg_k=14`` the relative standard error is under 1%. The sketches are
    mergeable, so daily sketches can be combined into any coarser period.
    """
    return airings.groupBy("station", F.to_date("playtime").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("contentid", lg_k)).alias("approx_songs")
    )


def song_spin_counts(airings: DataFrame) -> DataFrame:
    """Per song: airings, distinct stations, first and last play time."""
    return airings.groupBy("contentid").agg(
        F.count(F.lit(1)).alias("spins"),
        F.count_distinct("station").alias("stations"),
        F.min("playtime").alias("first_played"),
        F.max("playtime").alias("last_played"),
    )


def approx_top_songs(airings: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most-aired songs with nearly exact airing counts.

    Each task counts in a sketch of at most ``tracked`` songs, and the sketches are merged, so memory does not
    grow with the catalogue. With 10,000 a count is off by less than a thousandth of all airings.
    """
    top = airings.agg(F.expr(f"approx_top_k(contentid, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top")).toDF("contentid", "approx_spins")


def top_songs_per_station_week(airings: DataFrame, n: int = 10) -> DataFrame:
    """Per station and week (from Monday), the ``n`` most-aired songs; ties by content id."""
    counts = airings.groupBy("station", week_start("playtime").alias("week_start"), "contentid").agg(
        F.count(F.lit(1)).alias("spins")
    )
    w = Window.partitionBy("station", "week_start").orderBy(F.col("spins").desc(), F.col("contentid").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "station", "week_start", F.col("rank").cast("int"), "contentid", "spins"
    )


def artist_spin_share(plays: DataFrame, airings_total: int) -> DataFrame:
    """Airings credited to each non-empty artist text and their share of all airings."""
    credited = plays.where(F.col("trackartist") != "").select(*AIRING_KEY, "trackartist").distinct()
    spins = credited.groupBy(F.col("trackartist").alias("artist")).agg(F.count(F.lit(1)).alias("spins"))
    total = float(airings_total) if airings_total else float("nan")
    return spins.withColumn("share", F.col("spins") / F.lit(total))


def artist_spin_momentum(plays: DataFrame) -> DataFrame:
    """Each credited artist's airings per calendar month, and their change against the artist's usual month.

    All months from the log's first airing to its last count, also those in which the artist was not aired; the
    first has no change and is left out. ``rank`` orders a month's artists from growth to fall.
    """
    months = plays.agg(F.trunc(F.min("playtime"), "month").alias("first"), F.trunc(F.max("playtime"), "month").alias("last"))
    every = months.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    listed = sorted(r["month"] for r in every.where("month IS NOT NULL").collect())  # one value per month of the log
    credited = plays.where(F.col("trackartist") != "").select(*AIRING_KEY, F.col("trackartist").alias("artist")).distinct()
    counts = [F.count_if(F.trunc("playtime", "month") == F.lit(m)) for m in listed]
    spins = credited.groupBy("artist").agg(F.count(F.lit(1)).alias("_all"), F.array(*counts).cast("array<bigint>").alias("_spins"))
    dated = F.array(*[F.lit(m) for m in listed]).cast("array<date>")
    changes = F.transform(F.arrays_zip(dated.alias("month"), F.col("_spins").alias("spins")), lambda m, i: F.struct(
        m["month"].alias("month"), m["spins"].alias("spins"),
        F.when(i > 0, m["spins"] - F.get("_spins", i - 1)).alias("change"),
    ))
    rows = spins.select("artist", "_all", F.inline(changes)).where("change IS NOT NULL")
    measured = rows.select(
        "artist", "month", "spins", "change",
        (F.col("_all") / len(listed) if listed else F.lit(None).cast("double")).alias("usual"),
        (F.col("change") * len(listed) / F.col("_all")).alias("momentum"),
    )
    # A window over a month would hold all artists; places in one common order less those of earlier months do not.
    ordered = assign_ids(measured, ["month", F.desc("momentum"), "artist"], id_col="_order")
    starts = ordered.groupBy("month").agg(F.min("_order").alias("_start"))
    return ordered.join(F.broadcast(starts), "month").select(
        "artist", "month", "spins", "change", "usual", "momentum", (F.col("_order") - F.col("_start") + 1).cast("int").alias("rank")
    )


def stations_breaking_new_songs(airings: DataFrame, song: DataFrame) -> DataFrame:
    """Per station, the songs new to the warehouse that it aired, how many of them first, and its mean delay.

    ``followed`` counts its firsts that another station aired later. Stations that tie are all first.
    """
    own = airings.groupBy("station", "contentid").agg(F.min("playtime").alias("_first"), F.max("playtime").alias("_last"))
    new = own.join(song.select("contentid"), "contentid", "left_anti")
    stations = Window.partitionBy("contentid")  # one row per station
    released = new.withColumn("_release", F.min("_first").over(stations)).withColumn("_again", F.col("_last") > F.col("_release"))
    first = F.col("_first") == F.col("_release")
    others = F.count_if("_again").over(stations) - F.col("_again").cast("int")
    lag = F.timestamp_diff("SECOND", F.col("_release"), F.col("_first"))
    return released.select("station", first.alias("_is_first"), (first & (others > 0)).alias("_followed"), lag.alias("_lag")).groupBy("station").agg(
        F.count(F.lit(1)).alias("new_songs"),
        F.count_if("_is_first").alias("firsts"),
        F.count_if("_followed").alias("followed"),
        (F.sum("_lag") / F.count(F.lit(1)) / 3600).alias("avg_lag_h"),
    )


def _variants(pairs: DataFrame, key: str, value: str, n_name: str, list_name: str) -> DataFrame:
    distinct = pairs.select(key, value).distinct()
    return (
        distinct.groupBy(key)
        .agg(F.count(F.lit(1)).cast("int").alias(n_name), F.array_sort(F.collect_list(value)).alias(list_name))
        .where(F.col(n_name) >= 2)
    )


def song_title_variants(plays: DataFrame, song: DataFrame) -> DataFrame:
    """Content ids with two or more distinct titles across good log rows and the song table."""
    titles = plays.select("contentid", F.col("tracktitle").alias("title")).unionByName(
        song.select("contentid", "title").where(F.col("title").isNotNull() & F.col("contentid").isNotNull())
    )
    return _variants(titles, "contentid", "title", "n_titles", "titles")


def song_artist_conflicts(plays: DataFrame) -> DataFrame:
    """Content ids staged with two or more distinct non-empty artist names."""
    named = plays.where(F.col("trackartist") != "").select("contentid", "trackartist")
    return _variants(named, "contentid", "trackartist", "n_artists", "artists")


def rescanned_airings_report(airings: DataFrame) -> DataFrame:
    """Per station: airings, airings seen by 2+ scans, extra facts they leave, most scans."""
    return airings.groupBy("station").agg(
        F.count(F.lit(1)).alias("airings"),
        F.sum(F.when(F.col("scans") >= 2, 1).otherwise(0)).cast("long").alias("rescanned"),
        F.sum(F.col("scans") - 1).cast("long").alias("extra_facts"),
        F.max("scans").alias("max_scans"),
    )


def scan_gaps_per_station(plays: DataFrame) -> DataFrame:
    """Per station: scans, longest gap between consecutive scans (s), gaps over 2 h, first and last."""
    scans = plays.select("station", "scantime").distinct()
    per_station = scans.groupBy("station").agg(
        F.count(F.lit(1)).alias("scans"), F.min("scantime").alias("first_scan"), F.max("scantime").alias("last_scan")
    )
    gaps = consecutive_gaps(scans, ["station"], "scantime", F.to_date("scantime"), unit="SECOND")
    gap_stats = gaps.groupBy("station").agg(
        F.max("gap").alias("max_gap_s"),
        F.sum(F.when(F.col("gap") > 7200, 1).otherwise(0)).cast("long").alias("gaps_over_2h"),
    )
    return per_station.join(gap_stats, "station", "left").select(
        "station", "scans", "max_gap_s",
        F.coalesce("gaps_over_2h", F.lit(0)).cast("long").alias("gaps_over_2h"),
        "first_scan", "last_scan",
    )


def song_gaps(airings: DataFrame) -> DataFrame:
    """Minutes between consecutive airings of each song on each station."""
    return consecutive_gaps(airings, ["station", "contentid"], "playtime", F.to_date("playtime"))


def rotation_intervals(airings: DataFrame) -> DataFrame:
    """Per station and song aired 2+ times: airings, shortest and mean gap in minutes.

    The mean gap is (last - first) / (airings - 1), since consecutive gaps sum to the span.
    """
    per_song = airings.groupBy("station", "contentid").agg(
        F.count(F.lit(1)).alias("airings"), F.min("playtime").alias("_first"), F.max("playtime").alias("_last")
    ).where(F.col("airings") >= 2)
    min_gap = song_gaps(airings).groupBy("station", "contentid").agg(F.min("gap").alias("min_gap_min"))
    span = F.timestamp_diff("MINUTE", F.col("_first"), F.col("_last"))
    return per_song.join(min_gap, ["station", "contentid"]).select(
        "station", "contentid", "airings", "min_gap_min",
        (span / (F.col("airings") - 1)).cast("double").alias("avg_gap_min"),
    )


def approx_rotation_gap_quantiles(airings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station: number of repeat gaps and their approximate 50th, 90th and 99th percentiles."""
    gaps = song_gaps(airings)
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    return gaps.groupBy("station").agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q")).select(
        "station", "gaps",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def first_airing_per_song(airings: DataFrame) -> DataFrame:
    """Per song: first play time, the (smallest) station airing it then, and stations that first day.

    Two aggregations and no join: per (song, day) the earliest airing and the
    distinct stations, then per song the earliest day's row.
    """
    daily = airings.groupBy("contentid", F.to_date("playtime").alias("_day")).agg(
        F.min(F.struct("playtime", "station")).alias("_first"),
        F.count_distinct("station").alias("_stations"),
    )
    first = daily.groupBy("contentid").agg(F.min(F.struct("_day", "_first", "_stations")).alias("_f"))
    return first.select(
        "contentid",
        F.col("_f._first.playtime").alias("first_played"),
        F.col("_f._first.station").alias("first_station"),
        F.col("_f._stations").alias("stations_first_day"),
    )


def new_songs_per_week(first_airings: DataFrame) -> DataFrame:
    """Per week (from Monday): songs first aired that week and the running total."""
    weekly = first_airings.groupBy(week_start("first_played").alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_songs")
    )
    # One row per week: the running sum runs over a small table.
    w = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cumulative_songs", F.sum("new_songs").over(w).cast("long"))


def hourly_airplay_profile(airings: DataFrame) -> DataFrame:
    """Per station and hour of day of the play time: airings and share of the station's airings."""
    counts = airings.groupBy("station", F.hour("playtime").alias("hour")).agg(F.count(F.lit(1)).alias("spins"))
    w = Window.partitionBy("station")
    return counts.withColumn("share", F.col("spins") / F.sum("spins").over(w)).select(
        "station", F.col("hour").cast("int"), "spins", "share"
    )


def station_week_playlist_changes(airings: DataFrame) -> DataFrame:
    """Per station and week: songs aired, songs added and dropped since the week before.

    Each (station, week, song) is listed for its own week and, flagged as the
    previous week's, for the next week; one grouping then tells new, kept and
    dropped songs apart - no join.
    """
    sets = airings.select("station", week_start("playtime").alias("week_start"), "contentid").distinct()
    now = sets.select("station", "week_start", "contentid", F.lit(1).alias("_now"), F.lit(0).alias("_before"))
    before = sets.select(
        "station", F.date_add("week_start", 7).alias("week_start"), "contentid",
        F.lit(0).alias("_now"), F.lit(1).alias("_before"),
    )
    flags = now.unionByName(before).groupBy("station", "week_start", "contentid").agg(
        F.max("_now").alias("_now"), F.max("_before").alias("_before")
    )
    per_week = flags.groupBy("station", "week_start").agg(
        F.sum("_now").cast("long").alias("songs"),
        F.sum(F.when((F.col("_now") == 1) & (F.col("_before") == 0), 1).otherwise(0)).cast("long").alias("added"),
        F.sum(F.when((F.col("_now") == 0) & (F.col("_before") == 1), 1).otherwise(0)).cast("long").alias("dropped"),
    )
    return per_week.where(F.col("songs") > 0)


def _station_bit_sums(words: int):
    """Per batch of (idx_a, song bitmap words): per station a, how many of its songs each
    station b also aired - numpy sums of the unpacked bitmaps, grouped by a."""
    import numpy as np

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            order = np.argsort(pdf["idx_a"].to_numpy(), kind="stable")
            a = pdf["idx_a"].to_numpy()[order]
            bitmaps = np.stack([pdf[f"_w{w}"].to_numpy()[order] for w in range(words)], axis=1)
            bits = np.unpackbits(bitmaps.astype("<i8").view(np.uint8), axis=1, bitorder="little")
            starts = np.flatnonzero(np.r_[True, a[1:] != a[:-1]])
            sums = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
            rows_a, rows_b = np.nonzero(sums)
            station_a = a[starts][rows_a]
            keep = rows_b > station_a
            yield pd.DataFrame(
                {
                    "idx_a": station_a[keep].astype("int64"),
                    "idx_b": rows_b[keep].astype("int64"),
                    "shared": sums[rows_a, rows_b][keep].astype("int64"),
                }
            )

    return run


def station_overlap(airings: DataFrame) -> DataFrame:
    """Per pair of stations (a < b) sharing a song: shared songs, union size and Jaccard index.

    No pairs are formed within a song. Stations get dense indexes; each song
    carries a bitmap of the stations that aired it (a grouped bit-or, one long per
    64 stations), and each (station, song) row adds its song's bitmap to its
    station's counts - numpy sums inside each task, then one grouped sum across
    tasks. Work grows with (station, song) rows times the number of stations,
    whatever the skew; a task's output is bounded by stations squared.
    """
    ship_package(airings.sparkSession)
    # Several jobs read the pairs (index, sizes, the sums): materialise them once.
    pairs = checkpoint(airings.select("station", "contentid").distinct())
    stations = assign_ids(pairs.select("station").distinct(), ["station"], start=-1, id_col="idx")
    n = stations.count()
    if n < 2:
        return airings.sparkSession.createDataFrame(
            [], "station_a string, station_b string, shared bigint, union_songs bigint, jaccard double"
        )
    sizes = pairs.groupBy("station").agg(F.count(F.lit(1)).alias("_size"))
    indexed = pairs.join(stations, "station")
    words = (n + 63) // 64
    bit = F.expr("shiftleft(CAST(1 AS BIGINT), CAST(idx % 64 AS INT))")
    song_bits = indexed.groupBy("contentid").agg(
        *[
            F.bit_or(F.when((F.col("idx") / 64).cast("int") == w, bit).otherwise(F.lit(0).cast("long"))).alias(f"_w{w}")
            for w in range(words)
        ]
    )
    rows = indexed.select(F.col("idx").alias("idx_a"), "contentid").join(song_bits, "contentid").drop("contentid")
    schema = "idx_a bigint, idx_b bigint, shared bigint"
    partial = rows.mapInPandas(_station_bit_sums(words), schema)
    shared = partial.groupBy("idx_a", "idx_b").agg(F.sum("shared").alias("shared"))
    named = shared.join(stations.select(F.col("idx").alias("idx_a"), F.col("station").alias("station_a")), "idx_a").join(
        stations.select(F.col("idx").alias("idx_b"), F.col("station").alias("station_b")), "idx_b"
    )
    size_a = sizes.select(F.col("station").alias("station_a"), F.col("_size").alias("_size_a"))
    size_b = sizes.select(F.col("station").alias("station_b"), F.col("_size").alias("_size_b"))
    out = named.join(size_a, "station_a").join(size_b, "station_b")
    union = F.col("_size_a") + F.col("_size_b") - F.col("shared")
    return out.select(
        "station_a", "station_b", F.col("shared").cast("long"), union.cast("long").alias("union_songs"),
        (F.col("shared") / union).alias("jaccard"),
    )


def sample_log_for_audit(decoded: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each distinct seq kept independently with probability ``fraction``, decided by a seeded
    hash of the seq, so the same seed and log give the same sample on any layout."""
    u = F.xxhash64(F.col("seq"), F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return decoded.where(u < F.lit(float(fraction)))


def scan_lag(decoded: DataFrame) -> DataFrame:
    """Decoded rows with a parsable scan time and a known zone: station, appended day (UTC) and
    ``lag_s``, whole seconds from the scan instant to the append."""
    from airwaves.functions.convert import parse_scan_time

    wall = parse_scan_time("scantime")
    offset = scan_zone_offset_minutes("scantime")
    wall_s = F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), wall)
    scan_epoch = wall_s - offset * 60
    lag = F.unix_seconds("appended_at") - scan_epoch
    return decoded.select(
        "seq", "station", "appended_at",
        F.to_date(utc_wall_clock("appended_at")).alias("day"),
        lag.cast("long").alias("lag_s"),
    )


def log_ingest_lag(decoded: DataFrame) -> DataFrame:
    """Per station and UTC append day: records, records appended over an hour late, largest lag."""
    lags = scan_lag(decoded).where(F.col("lag_s").isNotNull())
    return lags.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("lag_s") > 3600, 1).otherwise(0)).cast("long").alias("late"),
        F.max("lag_s").alias("max_lag_s"),
    )


def corrupt_record_report(log: DataFrame) -> DataFrame:
    """Per UTC append day: records, corrupt ones, objects missing a key, and repeated rows."""
    corrupt = is_corrupt("record")
    # Copies of a record agree, so its flags are found before the rows are brought together.
    per_seq = (
        log.select("seq", "appended_at", corrupt.alias("_corrupt"), missing_key("record").alias("_lacks"))
        .groupBy("seq")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("appended_at").alias("appended_at"), F.max("_corrupt").alias("_corrupt"), F.max("_lacks").alias("_lacks"))
    )
    flagged = per_seq.select(
        F.to_date(utc_wall_clock("appended_at")).alias("day"), "_corrupt", (~F.col("_corrupt") & F.col("_lacks")).alias("_missing"), "_rows"
    )
    return flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("_corrupt").cast("long")).alias("corrupt"),
        F.sum(F.col("_missing").cast("long")).alias("missing_key"),
        F.sum(F.col("_rows") - 1).cast("long").alias("repeated_rows"),
    )


def duplicate_scan_report(decoded: DataFrame) -> DataFrame:
    """Scans (station, scan time text) whose records were appended in two or more commits."""
    ok = decoded.where(~F.col("corrupt"))
    return (
        ok.groupBy("station", "scantime")
        .agg(
            F.count_distinct("appended_at").alias("commits"),
            F.count(F.lit(1)).alias("records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("commits") >= 2)
    )


def artist_name_variants(artist: DataFrame) -> DataFrame:
    """Stored artists grouped by normalised name (NFKC, case folded, spaces collapsed), 2+ rows."""
    ship_package(artist.sparkSession)
    named = artist.where(F.col("name").isNotNull()).withColumn("norm_name", normal_form("name"))
    return (
        named.groupBy("norm_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.array_sort(F.collect_list("name")).alias("names"),
        )
        .where(F.col("_n") >= 2)
        .drop("_n")
    )


def page_fetch_health(counts: DataFrame) -> DataFrame:
    """Per station text: fetches, successes, HTTP and transport errors, empty bodies,
    pages without tracks and the last successful fetch.

    ``counts`` are page track counts keyed by page_id, station, fetched_at and status.
    """
    ok = F.col("status") == 200

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return counts.groupBy("station").agg(
        F.count(F.lit(1)).alias("fetches"),
        n(ok).alias("ok"),
        n(F.col("status").isNotNull() & (F.col("status") != 200)).alias("http_error"),
        n(F.col("status").isNull()).alias("transport_error"),
        n(ok & F.col("empty")).alias("empty_body"),
        n(ok & ~F.col("empty") & (F.col("tracks") == 0)).alias("no_tracks"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_ok_at"),
    )


def station_page_drift(counts: DataFrame) -> DataFrame:
    """Per station text: pages with tracks, those that have drifted (no track has a title element
    any more, as after a redesign), the first of these, and the last page with a title.

    ``counts`` are page track counts keyed by page_id, station and fetched_at.
    """
    drifted = (F.col("tracks") > 0) & (F.col("titled") == 0)
    return counts.groupBy("station").agg(
        F.count_if(F.col("tracks") > 0).alias("pages"),
        F.count_if(drifted).alias("drifted"),
        F.min(F.when(drifted, F.col("fetched_at"))).alias("first_drift_at"),
        F.max(F.when(F.col("titled") > 0, F.col("fetched_at"))).alias("last_match_at"),
    )


def list_log(
    decoded: DataFrame, path: str, columns: tuple[str, ...] = ("seq", "playdate", "playtime", "tracktitle")
) -> tuple[DataFrame, int]:
    """Write decodable records in log order to ``path``; the listing, read back in order, and its length.

    The listing is a range-partitioned sort, not one task's work. The log is decoded
    once, and the rows are counted as they are written.
    """
    written = Observation("listing")
    listed = decoded.where(~F.col("corrupt")).select(*columns)
    listed.observe(written, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return decoded.sparkSession.read.parquet(path).orderBy("seq"), int(written.get["rows"])


def weekly_airplay_chart(airings: DataFrame) -> DataFrame:
    """Per week and song aired in it: rank over all stations (most airings, then most stations, then
    the smaller content id), last week's rank, best rank so far and weeks on the chart.

    Songs are ranked by one distributed numbering of all weeks, less what earlier weeks hold.
    """
    counts = airings.groupBy(week_start("playtime").alias("week_start"), "contentid").agg(
        F.count(F.lit(1)).alias("spins"), F.count_distinct("station").alias("stations")
    )
    order = ["week_start", F.desc("spins"), F.desc("stations"), "contentid"]
    numbered = checkpoint(assign_ids(checkpoint(counts), order, id_col="_n"))
    first = numbered.groupBy("week_start").agg(F.min("_n").alias("_first"))
    ranked = numbered.join(first, "week_start").withColumn("rank", (F.col("_n") - F.col("_first") + 1).cast("int"))
    weeks = Window.partitionBy("contentid").orderBy("week_start")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, 0)
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return ranked.select(
        "week_start", "contentid", "rank", "spins", "stations",
        F.when(follows, F.lag("rank").over(weeks)).alias("last_week_rank"),
        F.min("rank").over(so_far).alias("peak_rank"),
        F.count(F.lit(1)).over(so_far).alias("weeks_on_chart"),
    )


LOAD_STEPS = (
    "staged", "rejected", "artists_added", "songs_added",
    "plays_added", "artist_ids_filled", "duplicates_removed", "play_rows",
)


def load_history(commits: DataFrame) -> DataFrame:
    """Per load version: the row count of each step, and when it was published.

    A step written more than once counts by its last entry; a step without entry is NULL.
    """

    def last(value: str, step: str):
        return F.max_by(value, F.when(F.col("step") == step, F.col("commit_id")))

    return commits.groupBy("version").agg(
        last("written_at", "published").alias("published_at"), *[last("rows", step).alias(step) for step in LOAD_STEPS]
    )
