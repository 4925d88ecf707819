"""Spot signatures against a plain version."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from airwaves.llm import spotsigs
from rows import documents


def plain_spots(text):
    words = re.split(r"[^\w]+|_", (text or "").lower())
    stop = {*spotsigs.ANCHORS, *spotsigs.COMMON}
    spots = set()
    for i, w in enumerate(words):
        if w in spotsigs.ANCHORS:
            chain = [x for x in words[i + 1 : i + 1 + spotsigs.REACH] if x not in stop][: spotsigs.CHAIN]
            if chain:
                spots.add((w, *chain))
    return spots or {text or ""}


def test_likeness_equals_plain_jaccard(spark):
    rng = random.Random(6)
    words = ["the", "a", "of", "die", "und", "est", "Été", "x1", "."] + [f"w{i}" for i in range(12)]
    texts = [None, "", "no anchor here", "the", "the the", "the of and"] + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150)]
    other = [texts[(i + 1) % len(texts)] if i % 2 else (t or "") + " the end of it" for i, t in enumerate(texts)]
    rows = spark.createDataFrame([(i, t, o, "x") for i, (t, o) in enumerate(zip(texts, other))], "doc_id long, text string, o string, places string")
    for least in (spotsigs.LEAST, 0.1, 0.6):
        for r in spotsigs.compare_versions(rows, {"other": "o"}, least).collect():
            a, b = plain_spots(r["text"]), plain_spots(r["o"])
            near = len(a & b) / len(a | b)
            assert abs(r["near_other"] - (near if near >= least else 0)) < 1e-9, (r["text"], r["o"])
            assert len(r["fingerprint"]) == 8 * len(a)


def test_slight_likeness_is_reported(spark):
    long, short = " ".join(f"the w{i} x{i}" for i in range(20)), "the w3 x3"
    row = spark.createDataFrame([(1, long, short)], "doc_id long, text string, o string")
    assert spotsigs.compare_versions(row, {"other": "o"}).first()["near_other"] == 1 / 20


def test_equal_texts_have_equal_fingerprints_and_odd_rows_work(spark):
    docs = documents(spark, ["The cat is a pet", "The cat is a pet", None, "", "the dog " * 50_000], extra="fingerprint")
    got = [r["f"] for r in docs.select(spotsigs.fingerprint(spotsigs.signatures(F.col("text"))).alias("f")).collect()]
    assert got[0] == got[1] != got[2] == got[3] and len(got[4]) <= 16
    assert spotsigs.compare_versions(docs.limit(0), {"other": "source"}).count() == 0
