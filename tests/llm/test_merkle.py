"""Manifests and proofs against a plain recursive version."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from airwaves.llm import merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_level(nodes):
    """Hash runs of eight until one node is left. Nodes are (digest, leaves below); siblings go to ``ways``."""
    ways = {}
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    ways.setdefault(leaf, []).extend(d for d, _ in run[:k] + run[k + 1 :])
            above.append((sha(*[d for d, _ in run]), [x for _, leaves in run for x in leaves]))
        nodes = above
    return nodes[0], ways


def plain_manifest(rows):
    """(group, key, digest) rows to the root, and per row its subroot and the siblings on its way."""
    trees = {}
    for i, (group, key, leaf) in sorted(enumerate(rows), key=lambda r: (r[1][1] is not None, r[1][1] or 0, r[1][2])):
        trees.setdefault(group, []).append((leaf, [i]))
    subroots, ways, own = [], {}, {}
    for group in sorted(trees, key=lambda g: (g is not None, (g or "").encode())):
        top, below = plain_level(trees[group])
        subroots.append(top)
        own |= {i: top[0] for i in top[1]}
        ways |= below
    (root, _), above = plain_level(subroots)
    return root, own, {i: ways.get(i, []) + above.get(i, []) for i in own}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 700, None: 65, "é": 64, "z": 8, "": 1, "fr": 2}, {f"g{i}": 1 + i % 3 for i in range(70)}])
def test_proofs_equal_the_plain_version(spark, sizes):
    rng = random.Random(5)
    rows = [(group, key // 2 if key else None, sha(str(group), str(key))) for group, n in sizes.items() for key in range(n)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "i long, lang string, key long, leaf string, node string")
    proven = merkle.prove(df, "lang", "key", "leaf").withColumns(
        {"folded": merkle.fold(F.col("leaf"), F.col("proof")), "wrong": merkle.fold(F.lit("0" * 64), F.col("proof")), "all": merkle.siblings_digest(F.col("proof"))}
    )
    root, subroots, ways = plain_manifest(rows)
    got = proven.collect()
    assert sorted(r["i"] for r in got) == list(range(len(rows)))
    for r in got:
        assert (r["root"], r["subroot"], r["all"]) == (root, subroots[r["i"]], sha(*ways[r["i"]]))
        assert r["folded"] == root != r["wrong"] and r["node"] == "x"


def test_row_digests_keep_values_apart(spark):
    df = spark.createDataFrame([(1, None, "é"), (None, "", "-"), (11, "1", None)], "a long, b string, c string")
    got = [r[0] for r in df.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha("1:1-2:é"), sha("-0:1:-"), sha("2:111:1-")]


def test_empty_tables_and_repeated_rows(spark):
    df = spark.createDataFrame([("en", 1, sha("a"))] * 20, "lang string, key long, leaf string")
    got = merkle.prove(df, "lang", "key", "leaf").select("root", merkle.fold(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(got) == 20 and all(r["root"] == r["folded"] for r in got)
    assert merkle.prove(df.limit(0), "lang", "key", "leaf").count() == 0
