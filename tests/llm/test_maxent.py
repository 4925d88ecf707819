"""Language-model scores: counts against a plain version, probabilities that add up, held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airwaves.llm import maxent
from rows import by_id, documents


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def sentences(rng, n):
    """Made-up texts in two vocabularies that never mix within a text."""
    kinds = [[f"{rng.choice('bdk')}{i}{end}" for i in range(60)] for end in ("ra", "lo")]
    return [" ".join(rng.choice(kinds[i % 2]) for _ in range(rng.randint(5, 80))) for i in range(n)]


@pytest.mark.parametrize("head", [20, 1 << 19])
def test_counts_and_base_scores_equal_the_plain_version(spark, monkeypatch, head):
    monkeypatch.setattr(maxent, "HEAD", head)
    texts = [None, "", " \v", "One one ONE", "ÉTÉ été", "rare", "\x1ca\x1d b\x85c\u2003d\r\ne ", "x" * 5000, *sentences(random.Random(1), 60)]
    docs = documents(spark, texts, extra="word n row")
    model, counts = maxent.train(docs.where("doc_id % 3 != 2"))
    seen = Counter(w for i, t in enumerate(texts) if i % 3 != 2 for w in words(t))
    assert (model.tokens, model.words) == (sum(seen.values()), len(seen))
    assert len(model.counts) < len(seen) or head > 20
    got = by_id(maxent.score(docs, model, counts))
    total = sum(seen.values()) + len(seen) + 1
    for i, text in enumerate(texts):
        tokens = words(text)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(tokens), sum(seen[w] > 0 for w in tokens))
        assert math.isclose(got[i]["base_score"], sum(math.log10((seen[w] + 1) / total) for w in tokens), rel_tol=1e-9)


def test_the_model_beats_word_counts_on_held_out_texts(spark):
    texts = sentences(random.Random(2), 900)
    docs = documents(spark, texts)
    model, counts = maxent.train(docs.where("doc_id < 800"), rounds=4)
    got = maxent.score(docs.where("doc_id >= 800"), model, counts).collect()
    gain = sum(r["score"] - r["base_score"] for r in got) / sum(r["n_tokens"] for r in got)
    assert gain > 0.15  # knowing the vocabulary is worth up to log10(2) a word, less what it takes to learn
    mixed = " ".join(w for pair in zip(texts[0].split(), texts[1].split()) for w in pair)
    plain, odd = (r["score"] / r["n_tokens"] for r in maxent.score(documents(spark, [texts[0], mixed]), model, counts).orderBy("doc_id").collect())
    assert plain > odd


def test_next_word_probabilities_add_up_to_one(spark):
    docs = documents(spark, sentences(random.Random(3), 40))
    model, counts = maxent.train(docs)
    known = [bytes(r["word"]).decode() for r in counts.collect()]
    start = "b1ra d2lo"
    after = by_id(maxent.score(documents(spark, [start, *[f"{start} {w}" for w in known if w != "\n"]]), model, counts))
    tokens = maxent._Tokens(pa.array([f"{start} x"]))
    classes = maxent.word_classes(tokens.unique, model)
    chances = maxent._class_chances(model, maxent._features(tokens, classes, 2, 3))[0]
    of_words = sum(chances[c] * (model.counts[w.encode()] + 1) / 10 ** model.spread[c] for w, c in zip(known, maxent.word_classes([w.encode() for w in known], model)))
    unseen = sum(chances / 10**model.spread)
    assert math.isclose(of_words + unseen, 1, rel_tol=1e-5) and len(after) == len(known)


def test_scores_do_not_depend_on_neighbouring_texts_and_odd_tables_work(spark):
    docs = documents(spark, [*sentences(random.Random(4), 30), None])
    model, counts = maxent.train(docs.unionByName(docs))
    together = by_id(maxent.score(docs, model, counts))
    alone = maxent.score(docs.where("doc_id = 7"), model, counts).first()
    assert math.isclose(alone["score"], together[7]["score"], rel_tol=1e-6)
    assert maxent.score(docs.limit(0), model, counts).count() == 0
    empty, none = maxent.train(docs.limit(0))
    assert all(np.isfinite(r["score"]) for r in maxent.score(docs, empty, none).collect())
