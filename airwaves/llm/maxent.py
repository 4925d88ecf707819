"""Scoring texts with a maximum-entropy language model over hashed features.

A word's probability after the words before it is that of its class times that of the word within
its class. The class softmax has a weight vector for every hashed feature: the last word, the one before
it on its own (a skip), both together, and the classes of the last three.
Within a class the softmax has a bias per word, and its best fit is the word's share of the
class, with one count for every word and for the unseen.

Classes come from the corpus: frequent words are grouped by the words next to them, and
others follow the frequent words with the same ending. All word counts lie in a table that grows with the
corpus. Only words with at least one in ``HEAD`` of all tokens go to the workers, so there are at most ``HEAD`` of
them; counts of the rest are joined. Each task improves the weights by gradient steps over its own
documents, and the steps are averaged per feature.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from airwaves.session import ship_package, store

#: Words of at least 1/HEAD of all tokens are sent to the workers; of at least 1/GROUPED, grouped by neighbours.
HEAD, GROUPED = 1 << 19, 1 << 14
CLASSES = 16
#: Buckets of each feature, of word endings, and of neighbours on one side.
BUCKETS, ENDINGS, NEIGHBOURS = 1 << 14, 1 << 12, 64
#: Tokens in a gradient step, and its size.
STEP, RATE = 8192, 0.3
FEATURES = 4
#: Bytes of text that a worker takes apart at once, and distinct words that it counts before passing them on.
PIECE, COUNTED = 1 << 22, 1 << 18
#: Closes every text. No word holds a line break.
END = b"\n"
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """What workers need to know; ``classes`` and ``bias`` are there once words are grouped, ``weights`` once trained."""

    tokens: int
    words: int
    counts: dict[bytes, int]
    grouped: dict[bytes, int]
    endings: np.ndarray | None = None
    bias: np.ndarray | None = None
    spread: np.ndarray | None = None
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, BUCKETS, CLASSES), np.float32))


def _hash(values: np.ndarray, seed: int, buckets: int) -> np.ndarray:
    return ((values.astype(np.uint64) + np.uint64(seed)) * _MIX >> np.uint64(64 - (buckets.bit_length() - 1))).astype(np.uint16)


class _Tokens:
    """The tokens of some texts: positions in ``unique``, and the text and place of each."""

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = split.flatten()
        filled = pc.binary_length(words).to_numpy() > 0  # white space at either end of a text leaves an empty word
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[filled]
        coded = words.filter(pa.array(filled)).dictionary_encode()
        self.unique = [*coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), END]
        sizes = np.bincount(text, minlength=len(texts)) + 1
        ends = np.cumsum(sizes)
        self.ids = np.full(len(text) + len(texts), len(self.unique) - 1)
        self.ids[np.arange(len(text)) + text] = coded.indices.to_numpy()
        self.text = np.repeat(np.arange(len(texts)), sizes)
        self.place = np.arange(len(self.ids)) - np.repeat(ends - sizes, sizes)
        self.hashes = np.array([zlib.crc32(w) for w in self.unique], np.uint64)

    def before(self, values: np.ndarray, lag: int, start: int, end: int) -> np.ndarray:
        """For tokens ``start`` to ``end`` the value of the word ``lag`` tokens earlier, 0 before the text begins."""
        at = np.arange(start, end)
        return np.where(self.place[start:end] >= lag, values[self.ids[np.maximum(at - lag, 0)]], 0)


def word_classes(words: list[bytes], model: Model) -> np.ndarray:
    """The class of each word: its own where it was grouped, else that of its ending."""
    return np.array([model.grouped.get(w, -1) if w in model.grouped else model.endings[zlib.crc32(w[-2:]) % ENDINGS] for w in words], np.int64)


def _features(tokens: _Tokens, classes: np.ndarray, start: int, end: int) -> list[np.ndarray]:
    one, two = (tokens.before(tokens.hashes, lag, start, end) for lag in (1, 2))
    kinds = sum(tokens.before(classes + 1, lag, start, end) * (CLASSES + 1) ** (lag - 1) for lag in (1, 2, 3))
    pair = one * np.uint64(31) + two
    return [_hash(v, seed, BUCKETS) for seed, v in enumerate((one, two, pair, kinds), 1)]


def _class_chances(model: Model, features: list[np.ndarray]) -> np.ndarray:
    """The probability of every class, one row per token."""
    chances = model.bias + sum(w[f] for w, f in zip(model.weights, features))
    chances -= chances.max(axis=1, keepdims=True)
    np.exp(chances, out=chances)
    chances /= chances.sum(axis=1, keepdims=True)
    return chances


def _texts(docs: DataFrame, *keep: str) -> DataFrame:
    return docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Tokens]]:
    """Batches cut to about ``PIECE`` bytes of text (the last column), with their tokens."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // PIECE
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-2))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield batch.slice(start, end - start), _Tokens(texts.slice(start, end - start))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts of ``docs``; every text adds one ``END``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for _, tokens in _pieces(batches):
            for word, n in zip(tokens.unique, np.bincount(tokens.ids, minlength=len(tokens.unique)).tolist()):
                counts[word] += n
            if len(counts) > COUNTED:
                yield counted()
                counts.clear()
        yield counted()

    return _texts(docs).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sum_over_tasks(docs: DataFrame, work: Callable[[Iterator[_Tokens]], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run ``work`` once per task; it returns row numbers and vectors of ``CLASSES`` values.

    Gives the row numbers, the sum of each one's vectors and the number of tasks that had one. Tasks add up in the shuffle, so
    the driver gets each row once.
    """
    names = [f"v{k}" for k in range(CLASSES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, vectors = work(tokens for _, tokens in _pieces(batches))
        columns = [pa.array(np.ascontiguousarray(v), pa.float32()) for v in vectors.T]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), *columns], ["row", *names])

    sums = _texts(docs).mapInArrow(run, f"row long, {', '.join(f'{n} float' for n in names)}").groupBy("row")
    found = sums.agg(F.count(F.lit(1)).alias("tasks"), *[F.sum(n).alias(n) for n in names]).toPandas().sort_values("row")
    return found["row"].to_numpy(), found[names].to_numpy(np.float64), found["tasks"].to_numpy()


def _neighbours(docs: DataFrame, grouped: dict[bytes, int]) -> np.ndarray:
    """For each grouped word how often hashed words stand before and after it."""
    wide = 2 * NEIGHBOURS

    def work(batches: Iterator[_Tokens]) -> tuple[np.ndarray, np.ndarray]:
        seen = np.zeros(len(grouped) * wide)
        for tokens in batches:
            words = np.array([grouped.get(w, -1) for w in tokens.unique])
            near = _hash(tokens.hashes, 0, NEIGHBOURS).astype(np.int64)
            left, right = tokens.ids[:-1], tokens.ids[1:]
            inside = tokens.place[1:] > 0
            for word, other, side in ((right, left, 0), (left, right, NEIGHBOURS)):
                on = inside & (words[word] >= 0)
                seen += np.bincount(words[word[on]] * wide + side + near[other[on]], minlength=len(seen))
        vectors = seen.reshape(-1, CLASSES)
        rows = np.flatnonzero(vectors.any(axis=1))
        return rows, vectors[rows]

    rows, vectors, _ = _sum_over_tasks(docs, work)
    seen = np.zeros((len(grouped) * wide // CLASSES, CLASSES))
    seen[rows] = vectors
    return seen.reshape(-1, wide)


def group_words(vectors: np.ndarray, counts: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Spherical k-means of words (most frequent first) by their neighbours."""
    points = np.sqrt(vectors)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    centres = np.resize(points[:CLASSES], (CLASSES, points.shape[1]))
    for _ in range(rounds):
        groups = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, groups, points * np.sqrt(counts)[:, None])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return (points @ centres.T).argmax(axis=1)


def _with_classes(docs: DataFrame, counts: DataFrame, model: Model) -> Model:
    words = [w for w, n in model.counts.items() if n * GROUPED >= model.tokens]
    totals = np.array([model.counts[w] for w in words], float)
    groups = group_words(_neighbours(docs, {w: i for i, w in enumerate(words)}), totals)
    votes = np.zeros((ENDINGS, CLASSES)) + np.bincount(groups, weights=totals, minlength=CLASSES) / max(totals.sum(), 1)
    np.add.at(votes, ([zlib.crc32(w[-2:]) % ENDINGS for w in words], groups), 1 + np.log(totals))
    model = replace(model, grouped=dict(zip(words, groups.tolist())), endings=votes.argmax(axis=1))

    def classes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["word"] = word_classes(batch["word"].tolist(), model)
            yield batch.groupby("word", as_index=False).agg(n=("n", "sum"), words=("n", "size"))

    sizes = counts.mapInPandas(classes, "word int, n long, words long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in sizes.collect():
        tokens[r["word"]], distinct[r["word"]] = r["n"], r["words"]
    bias = np.log((tokens + 1) / (model.tokens + CLASSES)).astype(np.float32)
    return replace(model, bias=bias, spread=np.log10(tokens + distinct + 1))


def _improve(model: Model) -> Callable[[Iterator[_Tokens]], tuple[np.ndarray, np.ndarray]]:
    """Gradient steps over a task's documents; the changes of all weight vectors that it used."""

    def work(batches: Iterator[_Tokens]) -> tuple[np.ndarray, np.ndarray]:
        own = replace(model, weights=model.weights.copy())
        past = np.full((FEATURES, BUCKETS, 1), 0.1, np.float32)
        used = np.zeros((FEATURES, BUCKETS), bool)
        for tokens in batches:
            classes = word_classes(tokens.unique, own)
            for start in range(0, len(tokens.ids), STEP):
                end = min(start + STEP, len(tokens.ids))
                features = _features(tokens, classes, start, end)
                error = _class_chances(own, features)
                error[np.arange(end - start), classes[tokens.ids[start:end]]] -= 1
                for k, buckets in enumerate(features):
                    order = np.argsort(buckets, kind="stable")
                    runs = np.flatnonzero(np.diff(buckets[order], prepend=-1))
                    rows = buckets[order[runs]]
                    gradient = np.add.reduceat(error[order], runs, axis=0)
                    past[k][rows] += 4 * np.square(gradient).mean(axis=1, keepdims=True)
                    own.weights[k][rows] -= RATE * gradient / np.sqrt(past[k][rows])
                    used[k][rows] = True
        rows = np.flatnonzero(used)
        return rows, (own.weights - model.weights).reshape(-1, CLASSES)[rows]

    return work


def train(docs: DataFrame, rounds: int = 1) -> tuple[Model, DataFrame]:
    """Learn from the ``text`` of all rows of ``docs``: the model, and the table of all word counts.

    In each of the ``rounds`` all documents are read once, and tasks start from the mean of the round before.
    Null texts count as empty. Without documents all texts get the same score per word.
    """
    ship_package(docs.sparkSession)
    counts = store(count_words(docs), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    head = counts.where(F.col("n") * HEAD >= totals["tokens"]).orderBy(F.desc("n"), "word").toPandas()
    model = Model(totals["tokens"], totals["words"], dict(zip(map(bytes, head["word"]), head["n"].tolist())), {})
    model = _with_classes(docs, counts, model)
    for _ in range(rounds):
        rows, changes, tasks = _sum_over_tasks(docs, _improve(model))
        weights = model.weights.copy().reshape(-1, CLASSES)
        weights[rows] += (changes / tasks[:, None]).astype(np.float32)
        model = replace(model, weights=weights.reshape(model.weights.shape))
    return model, counts


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """The base-10 log probability of every text of ``docs`` (``doc_id``, ``text``), one row per row.

    ``score`` is the model's, ``base_score`` that of words drawn by their counts plus one. ``n_tokens`` counts the words
    and one end, ``n_known`` those seen in training. Null texts count as empty, and rows may repeat.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens in _pieces(batches):
            texts = batch.num_rows
            classes = word_classes(tokens.unique, model)
            seen = np.array([model.counts.get(w, 0) for w in tokens.unique])
            known = seen > 0
            chances = np.zeros(texts)
            for start in range(0, len(tokens.ids), STEP):
                end = min(start + STEP, len(tokens.ids))
                own = classes[tokens.ids[start:end]]
                of_class = _class_chances(model, _features(tokens, classes, start, end))[np.arange(end - start), own]
                chances += np.bincount(tokens.text[start:end], np.log10(np.maximum(of_class, 1e-30)) - model.spread[own], texts)
            rest = ~known[tokens.ids]
            words, n = np.unique(tokens.text[rest] * len(tokens.unique) + tokens.ids[rest], return_counts=True)
            ends = np.searchsorted(words, np.arange(texts + 1) * len(tokens.unique))
            rare = pa.StructArray.from_arrays(
                [pa.array(tokens.unique, pa.binary()).take(pa.array(words % max(len(tokens.unique), 1))), pa.array(n, pa.int64())], ["word", "n"]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(np.bincount(tokens.text, minlength=texts), pa.int64()),
                    pa.array(np.bincount(tokens.text, known[tokens.ids], texts).astype(np.int64)),
                    pa.array(np.bincount(tokens.text, np.log10(seen + 1)[tokens.ids], texts)),
                    pa.array(chances),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
                ],
                names,
            )

    names = ["row", "doc_id", "n_tokens", "known", "counted", "chances", "rare"]
    rows = _texts(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "row", "doc_id")
    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, known long, counted double, chances double, rare array<struct<word: binary, n: long>>"
    scored = store(rows.mapInArrow(run, schema), "text-scores")
    # A rare word makes up less than 1/HEAD of all tokens, so none weighs down the join.
    rare = scored.select("row", F.inline("rare")).join(counts.withColumnRenamed("n", "seen"), "word")
    sums = rare.groupBy("row").agg(F.sum("n").alias("also_known"), F.sum(F.col("n") * F.log10(F.col("seen") + 1)).alias("also_counted"))
    counted = F.col("counted") + F.coalesce("also_counted", F.lit(0.0))
    return scored.drop("rare").join(sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        (counted - F.col("n_tokens") * F.log10(F.lit(float(model.tokens + model.words + 1)))).alias("base_score"),
        (counted + F.col("chances")).alias("score"),
    )
