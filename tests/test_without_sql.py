"""Queries with no reference SQL, checked against brute force in Python or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import random
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airwaves import queries as q
from airwaves.operators.airings import good_plays
from airwaves.plans import insights


@pytest.fixture(scope="module")
def airings(spark, sf01):
    return [tuple(r) for r in q.airings_from_log(spark, sf01).select("station", "contentid", "playtime").collect()]


def test_artist_name_variants(spark, sf01, odd):
    for d in (sf01, odd):
        stored = spark.read.parquet(f"{d}/warehouse_artist.parquet").collect()
        groups = defaultdict(list)
        for r in stored:
            if r.name is not None:
                key = " ".join(unicodedata.normalize("NFKC", r.name).casefold().split())
                groups[key].append((r.id, r.name))
        want = {
            k: (sorted(i for i, _ in v), sorted(n for _, n in v))
            for k, v in groups.items()
            if len(v) >= 2
        }
        got = {r.norm_name: (list(r.ids), list(r.names)) for r in q.artist_name_variants(spark, d).collect()}
        assert got == want


def test_approx_distinct_songs(spark, sf01, airings):
    exact = defaultdict(set)
    for station, cid, playtime in airings:
        exact[(station, playtime.date())].add(cid)
    got = {(r.station, r.day): r.approx_songs for r in q.approx_distinct_songs_per_station_day(spark, sf01).collect()}
    assert set(got) == set(exact)
    for key, songs in exact.items():
        n = len(songs)
        if n <= 20:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_approx_top_songs(spark, sf01, airings):
    spins = Counter(cid for _s, cid, _p in airings)
    n = len(airings)
    got = {r.contentid: r.approx_spins for r in q.approx_top_songs(spark, sf01).collect()}
    assert len(got) <= 100
    for cid, c in spins.items():
        if c > n / 100:
            assert cid in got
    for cid, approx in got.items():
        assert spins[cid] - n / 1000 <= approx <= spins[cid] + n / 1000


def test_gap_quantiles_within_rank_bounds(spark, sf01, airings):
    by_song = defaultdict(list)
    for station, cid, playtime in airings:
        by_song[(station, cid)].append(playtime)
    gaps = defaultdict(list)
    for (station, _cid), times in by_song.items():
        times.sort()
        gaps[station].extend(int((b - a).total_seconds() // 60) for a, b in zip(times, times[1:]))
    got = {r.station: r for r in q.approx_rotation_gap_quantiles(spark, sf01).collect()}
    assert set(got) == {s for s, g in gaps.items() if g}
    for station, row in got.items():
        values = sorted(gaps[station])
        assert row.gaps == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for qv, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(qv * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_sample_is_reproducible_and_sized(spark, sf01):
    a = sorted(r.seq for r in q.sample_log_for_audit(spark, sf01, 0.1, 3).collect())
    b = sorted(
        r.seq
        for r in q.sample_log_for_audit(spark, sf01, 0.1, 3).repartition(5).collect()
    )
    assert a == b and len(set(a)) == len(a)
    n = spark.read.parquet(f"{sf01}/play_log.parquet").select("seq").distinct().count()
    assert abs(len(a) - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert sorted(r.seq for r in q.sample_log_for_audit(spark, sf01, 0.1, 4).collect()) != a


def test_collaboration_components_brute_force(spark, sf01):
    plays = good_plays(q._good(spark, sf01))
    names = {r.trackartist for r in plays.select("trackartist").distinct().collect() if r.trackartist}
    names |= {r.name for r in spark.read.parquet(f"{sf01}/warehouse_artist.parquet").collect() if r.name}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for n in list(names):
        find(n)
        if " feat. " in n:
            for part in n.split(" feat. "):
                p = part.strip()
                if p:
                    a, b = find(n), find(p)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in parent}
    got = {r.name: (r.component, r.size) for r in q.artist_collaboration_components(spark, sf01).collect()}
    assert got == want


def test_missing_artist_inference_held_out(spark, sf01):
    plays = good_plays(q._good(spark, sf01))
    named = plays.where(F.col("trackartist") != "")
    # Hide the artist of every tenth named record and predict it back.
    hidden = named.where(F.col("seq") % 10 == 0)
    masked = plays.join(hidden.select("seq"), "seq", "left_anti").unionByName(
        hidden.withColumn("trackartist", F.lit(""))
    )
    song = spark.read.parquet(f"{sf01}/warehouse_song.parquet")
    artist = spark.read.parquet(f"{sf01}/warehouse_artist.parquet")
    pred = insights.infer_missing_artists(masked, song, artist)
    truth = hidden.select("seq", F.col("trackartist").alias("truth"))
    scored = pred.join(truth, "seq").select((F.col("artist") == F.col("truth")).alias("ok")).collect()
    accuracy = sum(1 for r in scored if r.ok) / len(scored)
    assert len(scored) == truth.count()
    assert accuracy >= 0.9


def test_forecast_beats_zero_on_held_out_week(spark, sf01):
    # A mean forecast is scored by squared error (absolute error rewards the median).
    airings = q.airings_from_log(spark, sf01)
    last = airings.agg(F.max("playtime")).first()[0]
    # Forecast the last complete week from the weeks before it.
    monday = (last - dt.timedelta(days=last.weekday() + 7)).replace(hour=0, minute=0, second=0, microsecond=0)
    fc = insights.forecast_hourly_spins(airings, horizon_start=monday.date())
    actual = (
        airings.where((F.col("playtime") >= F.lit(monday)) & (F.col("playtime") < F.lit(monday + dt.timedelta(days=7))))
        .groupBy("station", F.date_trunc("hour", "playtime").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("spins"))
    )
    joined = fc.join(actual, ["station", "hour_start"], "left").fillna(0, ["spins"]).collect()
    assert joined
    rmse = (sum((r.forecast_spins - r.spins) ** 2 for r in joined) / len(joined)) ** 0.5
    zero = (sum(r.spins ** 2 for r in joined) / len(joined)) ** 0.5
    assert rmse <= zero


def test_format_clusters_cover_each_station_once(spark, sf01):
    out = q.station_format_clusters(spark, sf01).collect()
    stations = [r.station for r in out]
    assert len(stations) == len(set(stations))
    sizes = Counter(r.cluster for r in out)
    assert all(sizes[r.cluster] == r.cluster_size for r in out)
    plays = good_plays(q._good(spark, sf01))
    assert set(stations) == {r.station for r in plays.select("station").distinct().collect()}


def _plays_of(spark, rows):
    return spark.createDataFrame(rows, "station string, contentid int, trackartist string")


def test_format_clusters_separate_two_planted_formats(spark):
    rng = random.Random(4)
    rows = []
    for n in range(16):  # two catalogues of 3000 songs; a few songs are on every station
        first = 3000 * (n % 2)
        rows += [(f"st{n}", c, f"artist {c // 5}") for c in rng.sample(range(first, first + 3000), 900)]
        rows += [(f"st{n}", 9000 + i, "everywhere") for i in range(20)]
    got = {r.station: r.cluster for r in insights.station_format_clusters(_plays_of(spark, rows), k=2).collect()}
    assert len({got[f"st{n}"] for n in range(0, 16, 2)}) == 1
    assert len({got[f"st{n}"] for n in range(1, 16, 2)}) == 1
    assert got["st0"] != got["st1"]


def test_forecast_covers_a_station_silent_for_two_months(spark):
    rows = [("on", dt.datetime(2017, 9, 4) + dt.timedelta(days=d, hours=7), 1) for d in range(90)]
    rows += [("off", dt.datetime(2017, 9, 4) + dt.timedelta(days=d, hours=7), 1) for d in range(28)]
    airings = spark.createDataFrame(rows, "station string, playtime timestamp_ntz, contentid int")
    start = dt.date(2017, 12, 4)
    got = insights.forecast_hourly_spins(airings, half_life=14, horizon_start=start).collect()
    assert len(got) == 2 * 168
    at_seven = {r.station: r.forecast_spins for r in got if r.hour_start.hour == 7}
    age = lambda d: (start - dt.date(2017, 9, 4)).days - d - 1
    total = sum(0.5 ** (a / 14) for a in range(91))
    assert abs(at_seven["on"] - sum(0.5 ** (age(d) / 14) for d in range(90)) / total) < 1e-9
    assert abs(at_seven["off"] - sum(0.5 ** (age(d) / 14) for d in range(28)) / total) < 1e-9
    assert all(r.forecast_spins == 0 for r in got if r.hour_start.hour != 7)


def test_anomalies_name_a_planted_outage_and_a_broken_scrape(spark):
    hour = lambda n: dt.datetime(2017, 10, 2) + dt.timedelta(hours=n)
    rows = [("a", hour(n), 10, 1, 0, 0) for n in range(100) if not 40 <= n < 60]  # silent from hour 40 to 60
    rows += [("b", hour(n), 10, 1, 0, int(n == 30)) for n in range(100)]  # one page without tracks
    rows += [("c", hour(n), 90 if n == 50 else 10, 1, int(n == 70), 0) for n in range(100)]
    schema = "station string, hour_start timestamp_ntz, airings long, scans long, failed_fetches long, empty_pages long"
    got = {(r.station, r.hour_start, r.reason) for r in insights.airplay_anomalies(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("a", hour(60), "outage_before"),
        ("b", hour(30), "empty_pages"),
        ("c", hour(50), "many_airings"),
        ("c", hour(70), "failed_fetches"),
    }


def test_song_identity_groups_brute_force(spark, odd):
    plays = good_plays(q._good(spark, odd)).select("contentid", "tracktitle", "trackartist").collect()

    def norm(v):
        return " ".join(unicodedata.normalize("NFKC", v).casefold().split())

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for r in plays:
        find(r.contentid)
        t, a = norm(r.tracktitle), norm(r.trackartist)
        if t and a:
            by_key[(t, a)].add(r.contentid)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            x, y = find(ids[0]), find(other)
            if x != y:
                parent[max(x, y)] = min(x, y)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in parent}
    got = {r.contentid: (r.group_id, r.group_size) for r in q.song_identity_groups(spark, odd).collect()}
    assert got == want
