"""Mixing documents to target domain weights, with soft domain membership.

A classifier learned from a labelled table gives every document a posterior over
domains. Each document then gets a rate, the number of times it should be read in
training, such that the expected tokens of each domain meet its target share. The rates are
found by least squares: projected gradient descent with momentum from rate 1, where
no rate falls below 0. The gradient needs only one total per domain, so
every round is one aggregation, and a document's rate follows from its posterior and
the rounds' few numbers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from airwaves.session import checkpoint

logger = logging.getLogger(__name__)

#: Words that the classifier knows, chosen by how much their presence tells of the domain.
TELLING = 150
#: Labelled documents that the classifier learns from, at most; they are chosen by a hash of their id.
LABELLED = 20_000
#: Rounds of gradient descent at most, and the relative error at which it ends.
ROUNDS, CLOSE = 60, 1e-4
#: No limit on how often a document may be read.
ANY = float("inf")


def tokens(text: Column) -> Column:
    """Words and runs of signs, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))


def _array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


@dataclass(frozen=True)
class Classifier:
    """Logistic regression on which telling words a document has."""

    domains: tuple[str, ...]
    base: tuple[float, ...]
    weights: dict[str, tuple[float, ...]]

    def posterior(self, words: Column) -> Column:
        """The chance of each domain (an array in the order of ``domains``) for a document's ``words``."""
        scores = _array(self.base)
        if self.weights:
            table = F.map_from_arrays(F.array(*[F.lit(w) for w in self.weights]), F.array(*[_array(v) for v in self.weights.values()]))
            present = F.array_distinct(F.filter(words, lambda w: w.isin(list(self.weights))))
            scores = F.aggregate(present, scores, lambda s, w: F.zip_with(s, F.element_at(table, w), lambda a, b: a + b))
        # One-element arrays hold what is used more than once, so that it is worked out once.
        odds = F.transform(F.array(scores), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
        return F.transform(odds, lambda o: F.transform(o, lambda x: x / _total(o)))[0]


def choose_labelled(labelled: DataFrame, limit: int = LABELLED) -> DataFrame:
    """At most ``limit`` rows of ``labelled`` (``doc_id``, ``domain``), the same ones each time."""
    known = labelled.select("doc_id", "domain").where("doc_id is not null and domain is not null")
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(limit)


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], telling: int = TELLING) -> Classifier:
    """Learn to tell ``domains`` apart from the texts of labelled documents.

    ``labelled`` is cut to ``LABELLED`` rows, which bounds what is broadcast and what the driver
    fits: their domains and which of ``telling`` words they have. Rows of other
    domains are passed over. Without any labelled row all domains are equally likely.
    """
    chosen = F.broadcast(choose_labelled(labelled).where(F.col("domain").isin(domains)))
    known = docs.select("doc_id", "text").join(chosen, "doc_id").select("domain", F.array_distinct(tokens(F.col("text"))).alias("words"))
    counts = [F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(domains)]
    sizes = np.array(known.agg(*counts).first(), float)
    words = known.select("domain", F.explode("words").alias("word")).groupBy("word").agg(*counts)
    shares = [(F.col(f"n{k}") + 0.5) / (float(n) + 1) for k, n in enumerate(sizes)]
    overall = (sum(F.col(f"n{k}") for k in range(len(domains))) + 0.5) / (float(sizes.sum()) + 1)
    told = sum(
        float(n) * (p * F.log(p / overall) + (1 - p) * F.log((1 - p) / (1 - overall))) for n, p in zip(sizes, shares)
    )
    top = [r["word"] for r in words.orderBy(F.desc(told), "word").limit(telling).collect()]
    if not top:
        return Classifier(tuple(domains), (0.0,) * len(domains), {})
    has = F.filter("words", lambda w: w.isin(top))
    sample = known.select("domain", has.alias("words")).collect()
    place = {w: i for i, w in enumerate(top)}
    present = np.zeros((len(sample), len(top) + 1))
    present[:, -1] = 1
    for row, r in zip(present, sample):
        row[[place[w] for w in r["words"]]] = 1
    weights = _regress(present, np.array([[r["domain"] == d for d in domains] for r in sample], float))
    return Classifier(tuple(domains), tuple(weights[-1]), {w: tuple(v) for w, v in zip(top, weights)})


def _regress(present: np.ndarray, truth: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Multinomial logistic regression by accelerated gradient descent."""
    pace = 2 / (np.linalg.norm(present, 2) ** 2 / len(present) + decay)
    weights = ahead = np.zeros((present.shape[1], truth.shape[1]))
    for k in range(rounds):
        scores = present @ ahead
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        gradient = present.T @ (odds / odds.sum(axis=1, keepdims=True) - truth) / len(present) + decay * ahead
        last, weights = weights, ahead - pace * gradient
        ahead = weights + k / (k + 3) * (weights - last)
    return weights


def _descend(posterior: Column, steps: list[list[float]], most: float) -> Column:
    """Where the gradient ``steps`` lead from rate 1: the ``rate``, and the point ``ahead`` for the next gradient."""
    start = F.struct(F.lit(1.0).alias("rate"), F.lit(1.0).alias("ahead"))
    if not steps:
        return start

    def step(at: Column, s: Column) -> Column:
        moved = at["ahead"] - _total(F.zip_with(posterior, s["gradient"], lambda p, g: p * g))
        moved = F.least(F.lit(float(most)), F.greatest(F.lit(0.0), moved))
        return F.transform(
            F.array(moved), lambda m: F.struct(m.alias("rate"), (m + s["momentum"] * (m - at["rate"])).alias("ahead"))
        )[0]

    taken = [F.struct(_array(s).alias("gradient"), F.lit(k / (k + 3)).alias("momentum")) for k, s in enumerate(steps)]
    return F.aggregate(F.array(*taken), start, step)


def rate(posterior: Column, steps: list[list[float]], most: float = ANY) -> Column:
    """A document's rate after the given gradient ``steps``, each of one number per domain."""
    return _descend(posterior, steps, most)["rate"]


def fit_rates(docs: DataFrame, targets: list[float], rounds: int = ROUNDS, most: float = ANY) -> list[list[float]]:
    """Gradient steps after which ``rate`` gives expected domain tokens in the proportions ``targets``.

    ``docs`` has ``tokens`` (a count) and ``posterior``, and is read once per round, so it should
    be narrow and stored. The whole amount of tokens stays as it is. Errors are weighed by the
    domains' sizes, so that a small domain's target is met as well as a large one's. Where
    no rates meet the targets, the steps lead to the least squared error.
    """
    span = range(len(targets))
    weight = F.col("tokens").cast("double")
    member = [F.col("posterior")[k] for k in span]
    row = docs.agg(*[F.sum(weight * member[j] * member[k]) for j in span for k in span], F.sum(weight)).first()
    if not row[-1]:
        return []
    overlap = np.array(row[:-1], float).reshape(len(targets), -1)
    size = np.maximum(np.diag(overlap), 1e-9 * row[-1])
    goal = np.array(targets, float) / sum(targets) * row[-1]
    scaled = overlap / np.sqrt(np.outer(size, size))
    pace = 1 / np.linalg.eigvalsh(scaled)[-1]
    steps: list[list[float]] = []
    best = (np.inf, 0)
    for _ in range(rounds):
        at = docs.select("tokens", "posterior", _descend(F.col("posterior"), steps, most).alias("at"))
        sums = at.agg(*[F.sum(F.col(f"at.{point}") * weight * m) for point in ("rate", "ahead") for m in member]).first()
        have, ahead = np.array(sums, float).reshape(2, -1)
        error = float((((have - goal) ** 2) / size).sum() / row[-1])
        best = min(best, (error, len(steps)))
        if error < CLOSE**2:
            break
        steps.append((pace * (ahead - goal) / size).tolist())
    return steps[: best[1]]


def reached(docs: DataFrame, steps: list[list[float]], most: float = ANY) -> tuple[float, list[float]]:
    """What the rates that ``steps`` lead to come to: how many times the tokens of ``docs`` are read, and the share of each domain.

    A share stays short of its target where too few documents belong to the domain, or where ``most`` limits the
    rates. Without any token it is (1, []).
    """
    at = docs.select("tokens", "posterior", (F.col("tokens") * rate(F.col("posterior"), steps, most)).alias("read"))
    domains = len(steps[0]) if steps else 0
    total, read, *sums = at.agg(F.sum("tokens"), F.sum("read"), *[F.sum(F.col("read") * F.col("posterior")[k]) for k in range(domains)]).first()
    return (read / total, [s / read for s in sums]) if read else (1.0, [])


def copies(rates: Column, key: Column) -> Column:
    """A whole number of copies whose mean is the rate: the fraction is rounded up for that share of keys."""
    draw = F.pmod(F.xxhash64(F.lit("copies"), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(rates + draw).cast("int")


def members(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id``, ``tokens`` and ``posterior`` of every row of ``docs``, stored for ``fit_rates``."""
    words = docs.select("doc_id", tokens(F.col("text")).alias("words"))
    size = F.size("words").cast("long")
    return checkpoint(words.select("doc_id", size.alias("tokens"), model.posterior(F.col("words")).alias("posterior")))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with each row as many times as its rate asks for, which may be none.

    Where no rates meet the targets, the least error may take far more tokens than there are; all rates are then lowered
    alike, which keeps the shares, until the amount of tokens is that of ``docs``. Null texts count as empty: they have no tokens to mix, and are read at the rate of a text without a telling word.
    Repeated rows are mixed each on its own, though with the same rate. Rows may have further columns of any name.
    An empty table stays empty.
    The posteriors are worked out twice, once to fit the rates and once to apply them,
    which is cheaper than to shuffle or store the texts.
    """
    model = learn_domains(docs, labelled, list(targets))
    known = members(docs, model)
    steps = fit_rates(known, list(targets.values()))
    growth, shares = reached(known, steps)
    logger.info("Domain shares reached: %s, sought: %s", shares, targets)
    times = copies(rate(model.posterior(tokens(F.col("text"))), steps) / max(growth, 1.0), F.col("doc_id"))
    return docs.select(F.struct("*").alias("row"), F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
