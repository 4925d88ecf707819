"""Likeness of stations, and the songs recommended by it."""

from __future__ import annotations

import math
import random

import pytest

from airwaves.operators.likeness import station_likeness
from airwaves.plans.insights import recommend_songs, station_format_clusters


@pytest.mark.parametrize("cells", [1, 60, 8_000_000])  # one station a block, a few, all
def test_likeness_equals_the_cosine_of_every_pair(spark, cells):
    rng = random.Random(3)
    aired = {(f"s{rng.randrange(17)}", rng.randrange(40)): rng.randrange(1, 9) for _ in range(160)}
    aired[("alone", 99)] = 2
    rows = [(s, f, n) for (s, f), n in aired.items()] + [(None, 1, 5), ("s1", None, 5)]
    counts = spark.createDataFrame(rows, "station string, _f int, _n long")
    vectors = {}
    for (s, f), n in aired.items():
        vectors.setdefault(s, {})[f] = n
    norm = {s: math.sqrt(sum(n * n for n in v.values())) for s, v in vectors.items()}
    expected = {}
    for a, v in vectors.items():
        for b, w in vectors.items():
            if v.keys() & w.keys():
                expected[a, b] = sum(v[f] * w[f] for f in v.keys() & w.keys()) / norm[a] / norm[b]
    got = {(r["station"], r["_other"]): r["_s"] for r in station_likeness(counts, cells).collect()}
    assert got == pytest.approx(expected)


def test_no_stations_give_no_likeness(spark):
    assert station_likeness(spark.createDataFrame([], "station string, _f int, _n long")).collect() == []


def test_stations_get_the_songs_of_their_own_group(spark):
    # Two groups of four stations share no song; each station misses one song of its group.
    rows = [
        (f"{group}{k}", first + song)
        for group, first in (("rock", 0), ("jazz", 100)) for k in range(4) for song in range(10) if song != k
    ]
    found = recommend_songs(spark.createDataFrame(rows, "station string, contentid int")).collect()
    expected = {(f"{g}{k}", 1, first + k, 3) for g, first in (("rock", 0), ("jazz", 100)) for k in range(4)}
    assert {(r["station"], r["rank"], r["contentid"], r["aired_by"]) for r in found} == expected


def test_plays_are_read_once_for_clusters(spark):
    rows = [(f"s{i % 4}", i % 7 + 10 * (i % 2), f"a{i % 5}") for i in range(200)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    plays = spark.createDataFrame(rows, "station string, contentid int, trackartist string")
    found = station_format_clusters(plays.mapInPandas(counted, plays.schema), k=2).collect()
    assert {r.station for r in found} == {"s0", "s1", "s2", "s3"}
    assert read.value == len(rows)
