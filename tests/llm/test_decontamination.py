"""Benchmark items hidden in documents, as they are and reworded; clean documents; the parts of the search."""

from __future__ import annotations

import os
import random

import numpy as np

from airwaves.llm import decontamination as dec
from airwaves.llm.queries import find_benchmark_leaks


def test_common_order_equals_the_usual_table():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randint(1, 30))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert round(dec.Sequence(a).share_in(b) * len(a)) == table[-1][-1]


def test_hidden_items_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(7)
    common, rare = ["the", "of", "and", "to", "in"], [f"word{i}" for i in range(3000)]
    prose = lambda n: [rng.choice(common) if rng.random() < 0.5 else rng.choice(rare) for _ in range(n)]
    items = [prose(rng.choice([12, 30, 60, 200])) for _ in range(60)]

    def reworded(item):  # every eighth word differs, the last fifth stands as it is
        return [w if i % 8 or i >= 0.8 * len(item) else rng.choice(rare) for i, w in enumerate(item)]

    rows, expected, short = [], set(), set()
    for i, item in enumerate(items):
        for version in (item, reworded(item)):
            (short if len(item) < 30 and version is not item else expected).add((len(rows), i))
            rows.append((len(rows), " ".join(prose(rng.randint(0, 900)) + version + prose(rng.randint(0, 900))).upper(), "x"))
    for _ in range(200):
        rows.append((len(rows), " ".join(prose(rng.randint(1, 900))), "x"))
    expected.add((len(rows), 3))
    rows.append((len(rows), " ".join(prose(40_000) + items[3] + prose(9000)), "x"))
    rows += [(len(rows), None, "x"), (len(rows) + 1, "", None), (None, " ".join(items[0]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(98, None), (99, " ?")], "item_id long, text string")
    got = [(r["doc_id"], r["item_id"]) for r in dec.find_leaks(docs, benchmark).collect()]
    # Two words of twelve may be all that tells a short item, so its reworded form may be missed.
    assert len(got) == len(set(got)) and set(got) - short == expected | {(None, 0)}
    assert dec.find_leaks(docs.limit(0), benchmark).count() == 0
    assert dec.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_copies_are_found_among_words_of_a_large_benchmark(spark):
    rng = random.Random(5)
    prose = lambda n: [f"word{int(1500 * rng.random() ** 2)}" for _ in range(n)]
    items = [prose(rng.choice([3, 10, 14, 20])) for _ in range(1500)]
    rows = [(i, " ".join(prose(rng.randint(20, 90)) + item + prose(rng.randint(20, 90)))) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in dec.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert {(i, i) for i in range(len(items))} <= got and len(got) < 1.1 * len(items)


def test_long_excerpts_are_found_without_the_answer(spark):
    rng = random.Random(8)
    prose = lambda n: [f"word{rng.randrange(3000)}" for _ in range(n)]
    items = [prose(500) for _ in range(20)]
    parts = [item[at : at + n] for item, (at, n) in zip(items, [(0, 350), (100, 200), (0, dec.EXCERPT), (37, dec.EXCERPT), (490, 8)] * 4)]
    docs = spark.createDataFrame([(i, " ".join(prose(90) + part + prose(90))) for i, part in enumerate(parts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"]) for r in dec.find_leaks(docs, benchmark).collect())
    assert got == [(i, i) for i in range(20) if i % 5 < 4]


def test_large_benchmarks_are_searched_in_groups_of_bounded_size(spark, monkeypatch):
    rng = random.Random(9)
    items = [[f"word{rng.randrange(2000)}" for _ in range(rng.choice([20, 150]))] for _ in range(50)]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "id long, text string").repartition(3)
    sizes, build = [], dec.Index.__init__
    monkeypatch.setattr(dec.Index, "__init__", lambda self, *parts: (build(self, *parts), sizes.append(len(self.owner)))[0])
    monkeypatch.setattr(dec, "PASSAGES", 40)
    found = dec.find_leaks(table.withColumnRenamed("id", "doc_id"), table.withColumnRenamed("id", "item_id"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(50)]
    assert len(sizes) > 1 and max(sizes) < 40 + 3


def test_the_basis_spans_the_strongest_directions(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"t{w}" for w in rng.integers(0, 90, 40) // (1 + i % 3)) for i in range(80)]
    terms = dec.Terms([dec.words(t) for t in texts])
    weights = np.append(rng.random(terms.unknown) + 0.5, 0)
    basis = dec.latent_space(spark.createDataFrame([(t,) for t in texts], "text string"), terms, weights, rank=10, rounds=6)
    vectors = dec._weighted([terms.read(t) for t in texts], weights, np.eye(terms.unknown + 1))
    exact = np.linalg.svd(vectors, full_matrices=False)[1][:10]
    assert np.allclose(basis.T @ basis, np.eye(10), atol=1e-9)
    assert np.linalg.norm(vectors @ basis) > 0.995 * np.linalg.norm(exact)


def test_all_items_copied_into_documents_are_found(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, items = (spark.read.parquet(f"{tables}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    copied = {(d["doc_id"], b["item_id"]) for d in docs for b in items if b["text"] in d["text"]}
    got = {(r["doc_id"], r["item_id"]) for r in find_benchmark_leaks(spark, tables).collect()}
    assert copied and copied <= got and len(got) < 2 * len(copied)
