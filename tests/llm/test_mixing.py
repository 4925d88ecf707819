"""Soft-membership mixing: held-out accuracy of the classifier, and rates that meet their targets."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from airwaves.llm import mixing
from airwaves.llm.queries import TARGETS, label_domains, mix_documents


def data(spark, table):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{table}.parquet"))


def test_held_out_documents_get_their_domain(spark):
    docs, labelled = data(spark, "documents"), label_domains(data(spark, "labels"))
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 0
    model = mixing.learn_domains(docs, labelled.where(~held_out), list(TARGETS))
    posterior = model.posterior(mixing.tokens(F.col("text")))
    rows = docs.join(labelled.where(held_out), "doc_id").select("domain", posterior.alias("p")).collect()
    assert all(abs(sum(r["p"]) - 1) < 1e-9 for r in rows)
    right = [model.domains[int(np.argmax(r["p"]))] == r["domain"] for r in rows]
    usual = max(sum(r["domain"] == d for r in rows) for d in TARGETS) / len(rows)
    assert sum(right) / len(rows) > usual + 0.1


def test_expected_tokens_meet_their_targets(spark):
    rows = mix_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).toPandas()
    members = rows[[f"p_{d}" for d in TARGETS]].to_numpy()
    have = (members * (rows["tokens"] * rows["rate"]).to_numpy()[:, None]).sum(axis=0) / rows["tokens"].sum()
    assert np.allclose(have, list(TARGETS.values()), atol=0.002)
    assert (rows["rate"] >= 0).all() and abs(rows["copies"].mean() - rows["rate"].mean()) < 0.05


def test_rates_reach_the_least_squares_solution(spark):
    rng = np.random.default_rng(2)
    for targets in ([0.5, 0.3, 0.2], [0.98, 0.01, 0.01]):
        members = rng.dirichlet([0.4, 0.4, 0.4], 400)
        sizes = rng.integers(0, 900, 400)
        frame = spark.createDataFrame([(int(t), p.tolist(), "x") for t, p in zip(sizes, members)], "tokens long, posterior array<double>, rate string")
        steps = mixing.fit_rates(frame, targets)
        rates = np.array([r[0] for r in frame.select(mixing.rate(F.col("posterior"), steps)).collect()])
        plain = np.ones(400)  # the same descent, over the whole matrix
        size = (members**2 * sizes[:, None]).sum(axis=0)
        error = lambda r: (((members.T @ (r * sizes) - np.array(targets) * sizes.sum()) ** 2) / size).sum() / sizes.sum()
        for _ in range(5000):
            step = (members.T @ (plain * sizes) - np.array(targets) * sizes.sum()) / size
            plain = np.maximum(0, plain - 0.3 * members @ step)
        assert (rates >= 0).all() and error(rates) <= error(plain) + 0.01 * error(np.ones(400))


def test_a_small_domain_can_get_a_large_share(spark):
    frame = spark.createDataFrame([(100, [0.01, 0.99] if i % 50 == 0 else [1.0, 0.0]) for i in range(1000)], "tokens long, posterior array<double>")
    steps = mixing.fit_rates(frame, [0.5, 0.5])
    growth, shares = mixing.reached(frame, steps)
    assert np.allclose([growth, *shares], [1, 0.5, 0.5], atol=0.005)
    limited = mixing.fit_rates(frame, [0.5, 0.5], most=10)
    assert mixing.reached(frame, limited, most=10)[1][1] < 0.35
    assert mixing.reached(frame.limit(0), steps) == (1, [])


def test_odd_rows_have_defined_results(spark):
    docs = spark.createDataFrame([(1, "good words", "x"), (2, "bad words", None), (3, None, None), (None, "", None)], "doc_id long, text string, domain string")
    labels = spark.createDataFrame([(1, "a"), (2, "b"), (None, "a"), (3, None), (1, "other")], "doc_id long, domain string")
    model = mixing.learn_domains(docs, labels, ["a", "b"])
    got = docs.select(model.posterior(mixing.tokens(F.col("text"))).alias("p")).collect()
    assert got[0]["p"][0] > 0.5 > got[1]["p"][0] and len(got) == 4
    blank = mixing.learn_domains(docs, labels.limit(0), ["a", "b"])
    assert docs.select(blank.posterior(mixing.tokens(F.col("text"))).alias("p")).first()["p"] == [0.5, 0.5]
    assert mixing.fit_rates(spark.createDataFrame([], "tokens long, posterior array<double>"), [1, 1]) == []
