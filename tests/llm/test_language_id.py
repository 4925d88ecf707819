"""Rank-order profiles: counts against a plain loop, held-out accuracy, odd rows."""

from __future__ import annotations

import os
from collections import Counter

from airwaves.llm import language_id
from airwaves.llm.queries import predict_languages
from rows import by_id, documents


def plain_ngrams(text):
    counts = Counter()
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        padded = f"\x01{word}\x01"
        for n in (1, 2, 3):
            counts.update(padded[i : i + n] for i in range(len(padded) - n + 1) if padded[i : i + n] != "\x01")
    return counts


def test_ngrams_equal_a_plain_count(monkeypatch):
    text = "Älter Ba, ba  bà 42x\n\U0001d49c b" * 3
    expected = plain_ngrams(text)
    for piece in (7, 1 << 20):
        monkeypatch.setattr(language_id, "PIECE", piece)
        got = {}
        for gram, n in zip(*language_id.count_ngrams(text)):
            parts = [int(gram) >> shift & 0x1FFFFF for shift in (42, 21, 0)]
            got["".join(chr(p) for p in parts if p)] = int(n)
        starts = {k: v for k, v in got.items() if k != "\x01\x01"}
        assert starts == dict(expected)


def test_held_out_documents_get_their_language(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in predict_languages(spark, tables).collect() if r["held_out"]]
    assert 250 < len(held) < 420 and all(0 <= r["score"] <= 1 for r in held)
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in held) >= 0.97 * len(held)


def test_odd_rows_have_defined_results(spark):
    docs = documents(spark, ["the cat and the hat", None, "", "42 !?", "猫" * 9, "the " * 50_000], extra="score lang_pred gram")
    profiles = language_id.learn_profiles(docs.where("doc_id = 0"))
    got = by_id(language_id.identify_languages(docs.unionByName(docs), profiles))
    assert [got[i]["lang_pred"] for i in range(6)] == ["en", "und", "und", "und", "en", "en"]
    assert got[0]["score"] == 1 and got[4]["score"] == 0
    assert language_id.learn_profiles(docs.limit(0)) == {}
    assert by_id(language_id.identify_languages(docs, {}))[0]["lang_pred"] == "und"
