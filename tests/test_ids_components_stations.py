"""Dense ids, connected components and station lists against brute force."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from airwaves.operators.components import connected_components
from airwaves.operators.ids import assign_ids
from airwaves.sources.stations import read_station_file, read_station_list, station_urls


def test_assign_ids_dense_and_ordered(spark):
    rng = random.Random(3)
    keys = rng.sample(range(10**9), 5000)
    df = spark.createDataFrame([(k, f"n{k}") for k in keys], "k long, name string").repartition(7)
    got = assign_ids(df, ["k"], start=41, partitions=5).select("k", "id").collect()
    expected = {k: 42 + i for i, k in enumerate(sorted(keys))}
    assert {r.k: r.id for r in got} == expected


def test_assign_ids_on_strings_by_code_point(spark):
    names = ["b", "B", "", "a b", "ä", "Z", "zz", "東"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.id for r in assign_ids(df, ["name"], partitions=3).collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names))}


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in parent}
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    return {n: (min(members[c]), len(members[c])) for n, c in comp.items()}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(300))
    # A long chain plus random edges: chains need pointer jumping to converge quickly.
    edges = [(i, i + 1) for i in range(100, 180)] + [(rng.randrange(300), rng.randrange(300)) for _ in range(120)]
    n_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    e_df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: (r.component, r.size) for r in connected_components(n_df, e_df).collect()}
    assert got == _union_find(nodes, edges)


def test_components_on_strings(spark):
    edges = [("b feat. a", "b"), ("b feat. a", "a"), ("c", "d")]
    nodes = ["b feat. a", "a", "b", "c", "d", "e"]
    got = {
        r.node: (r.component, r.size)
        for r in connected_components(
            spark.createDataFrame([(n,) for n in nodes], "node string"),
            spark.createDataFrame(edges, "src string, dst string"),
        ).collect()
    }
    assert got == _union_find(nodes, edges)


def test_station_file_and_urls(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "stations.txt")
    with open(path, "w", newline="") as fh:
        fh.write("a\r\n\n b \n# c\n ABC\t\nabc")
    got = [tuple(r) for r in read_station_file(spark, path).orderBy("line_no").collect()]
    assert got == [(1, "a"), (3, "b"), (4, "# c"), (5, "ABC"), (6, "abc")]
    lines = spark.createDataFrame([(1, " x\r"), (2, "   "), (3, "x")], "line_no long, line string")
    urls = station_urls(read_station_list(lines), prefix="http://", suffix=".example/p/")
    assert [r.url for r in urls.orderBy("line_no").collect()] == ["http://x.example/p/", "http://x.example/p/"]
    assert urls.where(F.col("station") == "x").count() == 2
