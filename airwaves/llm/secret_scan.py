"""Finding secrets: known credential formats, and tokens that look drawn at random.

Three formats are always reported: values assigned to a password-like name, cloud
access keys, and long hexadecimal strings. Other long tokens go through a battery
of randomness tests. Two questions are asked of each:

* Does it pass for random in its encoding (the smallest usual alphabet that holds
  its characters)? A chi-squared test of equal symbol frequencies, a runs test
  about the middle of the alphabet and a test of serial correlation may not
  reject that.
* How likely would ordinary writing of that length look so random? The p-value
  joins two counts: pairs of equal characters (rare in random strings) and changes
  between lower case, upper case, digits and signs (rare in words).

A corpus holds millions of long tokens, so the p-values are judged together: within
each class of lengths, the Benjamini-Hochberg rule keeps the expected share of false
discoveries under ``FALSE_SHARE``. Its counts cover all tokens of all documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField

from airwaves.llm.documents import map_texts
from airwaves.llm.spans import SPANS, to_arrow
from airwaves.session import checkpoint

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")
FALSE_SHARE = 0.001
#: Standard deviations by which a random token may stray in each test.
MOST_SIGMA = 3.5
#: In ordinary writing: chance that two characters are equal, and that neighbours differ in class.
EQUAL_RATE, CHANGE_RATE = 0.065, 0.12
#: Upper ends of the length classes; longer tokens form the last one.
LENGTHS = (23, 31, 47, 79)
#: P-values are counted in steps of a twentieth of a decade, down to 10**-50.
STEPS, MOST_STEPS = 20, 1000

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = (
    DIGITS + "abcdef",
    DIGITS + "ABCDEF",
    UPPER + "234567",
    DIGITS + LOWER,
    DIGITS + UPPER,
    UPPER + LOWER + DIGITS,
    UPPER + LOWER + DIGITS + "+/",
    UPPER + LOWER + DIGITS + "-_",
    UPPER + LOWER + DIGITS + "+/-_",
)
_ALPHABETS = tuple((frozenset(a), {c: i for i, c in enumerate(a)}) for a in ALPHABETS)
_CLASS = {**dict.fromkeys(LOWER, 0), **dict.fromkeys(UPPER, 1), **dict.fromkeys(DIGITS, 2), **dict.fromkeys("+/-_", 3)}

_ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")


def _passes_for_random(token: str) -> bool:
    n, held = len(token), set(token)
    place = next(place for symbols, place in _ALPHABETS if held <= symbols)
    k = len(place)
    chi2 = k / n * sum(c * c for c in Counter(token).values()) - n
    if abs(chi2 - (k - 1)) > MOST_SIGMA * math.sqrt(2 * (k - 1)):
        return False
    codes = [place[c] - (k - 1) / 2 for c in token]
    high = sum(c > 0 for c in codes)
    mean = 2 * high * (n - high) / n
    spread = math.sqrt(max(mean * (mean - 1) / (n - 1), 1e-9))
    runs = 1 + sum((a > 0) != (b > 0) for a, b in zip(codes, codes[1:]))
    if abs(runs - mean - 1) > MOST_SIGMA * spread:
        return False
    serial = sum(a * b for a, b in zip(codes, codes[1:])) / max(sum(c * c for c in codes), 1e-9)
    return abs(serial) <= MOST_SIGMA / math.sqrt(n)


def _tail(z: float) -> float:
    """The normal chance of a value at or beyond ``z``."""
    return max(0.5 * math.erfc(z / math.sqrt(2)), 1e-60)


def _p_ordinary(token: str) -> float:
    """How likely ordinary writing of this length looks as random as ``token``."""
    n = len(token)
    pairs = n * (n - 1) / 2
    equal = sum(c * (c - 1) / 2 for c in Counter(token).values())
    few_equal = _tail((pairs * EQUAL_RATE - equal - 0.5) / math.sqrt(pairs * EQUAL_RATE))
    changes = sum(_CLASS[a] != _CLASS[b] for a, b in zip(token, token[1:]))
    usual = (n - 1) * CHANGE_RATE
    many_changes = _tail((changes - usual - 0.5) / math.sqrt(usual * (1 - CHANGE_RATE)))
    both = few_equal * many_changes
    return both * (1 - math.log(both))  # Fisher's rule for two tests


def scan_text(text: str) -> tuple[list[tuple[str, int, int, float]], list[tuple[str, int, int, float]]]:
    """The certain spans (score 1), and the other long tokens scored by -log10 of their p-value.

    Tokens that do not pass for random score 0; they still count as tests made.
    """
    certain = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    certain += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    certain += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    certain.sort()
    tokens, at, reach = [], 0, 0
    for m in _TOKEN.finditer(text):
        while at < len(certain) and certain[at][0] < m.end():
            reach = max(reach, certain[at][2])
            at += 1
        if reach <= m.start():  # else a format has it already
            score = -math.log10(_p_ordinary(m[0])) if _passes_for_random(m[0]) else 0.0
            tokens.append(("random", m.start(), m.end(), max(score, 0.0)))
    return [(KINDS[kind], start, end, 1.0) for start, kind, end in certain], tokens


def _scan(texts: list[str]) -> list[pa.Array]:
    found = [scan_text(t) for t in texts]
    return [to_arrow([certain for certain, _ in found]), to_arrow([tokens for _, tokens in found])]


def _length_class(length):
    return sum((length > F.lit(end)).cast("int") for end in LENGTHS)


def least_scores(counts: dict[tuple[int, int], int], false_share: float) -> list[float]:
    """Per length class, the score from which tokens are discoveries (Benjamini-Hochberg).

    ``counts`` has the tokens per (length class, step of the score).
    """
    least = []
    for kind in range(len(LENGTHS) + 1):
        steps = sorted(((step, n) for (k, step), n in counts.items() if k == kind), reverse=True)
        tests, above, score = sum(n for _, n in steps), 0, math.inf
        for step, n in steps:
            above += n
            if step and 10 ** (-step / STEPS) * tests <= false_share * above:
                score = step / STEPS
        least.append(score)
    return least


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) for every row of ``docs``.

    Null and empty texts have no spans. Repeated rows give repeated results; an empty
    table gives none. Positions are code points, ends exclusive. The driver gets
    the counts of scores only: ``MOST_STEPS`` per length class at most.
    """
    scanned = checkpoint(map_texts(docs, [StructField("certain", SPANS), StructField("tokens", SPANS)], _scan))
    step = F.least(F.floor(F.col("t.score") * STEPS), F.lit(MOST_STEPS)).cast("int")
    counted = (
        scanned.select(F.explode("tokens").alias("t"))
        .groupBy(_length_class(F.col("t.end") - F.col("t.start")).alias("kind"), step.alias("step"))
        .count()
        .collect()
    )
    least = least_scores({(r["kind"], r["step"]): r["count"] for r in counted}, false_share)
    bounds = F.array(*[F.lit(x) for x in least])
    random = F.filter("tokens", lambda t: t["score"] >= F.get(bounds, _length_class(t["end"] - t["start"])))
    order = F.array(*[F.lit(k) for k in KINDS])
    by_start = F.array_sort(
        F.concat("certain", random),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(
            F.array_position(order, a["kind"]).cast("int") - F.array_position(order, b["kind"]).cast("int")
        ),
    )
    return scanned.select("doc_id", by_start.alias("spans"))
