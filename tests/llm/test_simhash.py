"""SimHash fingerprints and groups against a brute-force version."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from airwaves.llm import simhash
from rows import by_id, documents


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x y", "d.", "E", "f"] + [f"w{i}" for i in range(200)]
    texts = [None, "", " \t", "one", "One", "a b c", "a b c d"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randint(1, 150))]
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    got = by_id(simhash.near_duplicates(documents(spark, texts, extra="fingerprint id meet"), 4, 4))
    expected = {i: plain_fingerprint(t, 4) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % 2**64 for i, r in got.items()} == expected
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(expected, 4)
    assert len({r["component_id"] for r in got.values()}) < len(set(expected.values()))


def test_large_groups_in_parts_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    prints = {}
    for i in range(600):  # chains of neighbours in one corner of the space: few blocks tell them apart
        last = prints[rng.randrange(i)] if i % 20 else rng.getrandbits(64)
        prints[i] = last ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
    monkeypatch.setattr(simhash, "PART", 16)
    df = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "id long, fingerprint long")
    for blocks in (3, 4):
        links = simhash.find_links(df, 2, blocks).collect()
        expected = plain_groups(prints, 2)
        assert all(expected[r["src"]] == expected[r["dst"]] for r in links)
        root = {i: i for i in prints}
        for _ in range(len(prints)):
            before = dict(root)
            for r in links:
                root[r["src"]] = root[r["dst"]] = min(root[r["src"]], root[r["dst"]])
            if root == before:
                break
        assert root == expected


def test_linked_positions_share_roots(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 2)
    prints = np.array([0b1111, 0, 0b0111, 3 << 60, 0b0001, 1], np.uint64)
    roots = simhash.linked(prints, 1)
    assert roots[0] == roots[2] and len({roots[1], roots[4], roots[5]}) == 1 and roots[3] == 3


def test_odd_rows_have_defined_results(spark):
    docs = documents(spark, ["a b c d e", "a b c d e", None])
    docs = docs.unionByName(docs.withColumn("doc_id", F.when(F.col("doc_id") == 1, 1).cast("long")))
    got = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs, 4, 4).collect()]
    assert sorted(got, key=str) == sorted([(0, 0), (1, 0), (1, 0), (2, 2), (None, 0), (None, 2)], key=str)
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0
