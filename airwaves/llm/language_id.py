"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent n-grams (one to three letters,
word edges included) in order. A document is ranked the same way, and its language is
the one whose profile is nearest by out-of-place distance: the sum over the
document's n-grams of how far each stands from its place in the profile (Cavnar
and Trenkle, "N-Gram-Based Text Categorization").
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from airwaves.session import ship_package

#: N-grams in a profile, and so the distance of one that a profile lacks.
PROFILE = 300
#: Texts in a learned language score 0.4 and more, also short or noisy ones.
LEAST_SCORE = 0.2
#: The language of a text that is null, has no letter, or meets no profile.
UNKNOWN = "und"
#: Stands for everything between words; no letter has this code point.
EDGE = 1
#: Characters counted at once, which bounds the memory for long texts.
PIECE = 1 << 20


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``text`` in ascending order, each packed into one integer, and their counts."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _is_letter()[codes]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    inner = letters.copy()
    inner[1:] |= letters[:-1]  # one edge after each word
    codes = np.concatenate([[EDGE], np.where(letters, codes, EDGE)[inner], [EDGE]])
    parts = []
    for at in range(0, len(codes), PIECE):
        c = codes[at : at + PIECE + 2].astype(np.int64)
        one, two = c[:PIECE], (c[:-1] << 21 | c[1:])[:PIECE]
        three = (c[:-2] << 42 | c[1:-1] << 21 | c[2:])[c[1:-1] != EDGE]
        parts.append(np.unique(np.concatenate([one[one != EDGE], two, three]), return_counts=True))
    return _merge(parts)


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Each language's ``size`` most frequent n-grams, over all rows with a ``lang`` and a ``text``.

    The driver gets the profiles alone: languages times ``size`` numbers.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: dict[str, list[str]] = {}
            held: dict[str, int] = {}
            counts: dict[str, list] = {}

            def flush(lang: str) -> None:
                counts[lang] = [_merge([*counts.get(lang, []), count_ngrams(" ".join(waiting.pop(lang)))])]
                held[lang] = 0

            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.setdefault(lang, []).append(text.as_py())
                held[lang] = held.get(lang, 0) + len(waiting[lang][-1])
                if held[lang] > PIECE:
                    flush(lang)
            for lang in list(waiting):
                flush(lang)
            for lang, [(grams, n)] in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    schema = StructType([StructField("lang", StringType()), StructField("gram", LongType()), StructField("n", LongType())])
    rows = labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    total = rows.mapInArrow(count, schema).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = total.withColumn("rank", rank).where(F.col("rank") <= size).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Profiles:
    """Profiles laid out for comparing: the rank of every known n-gram in every language."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE) -> None:
        self.langs, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), np.inf)
        for k, lang in enumerate(self.langs):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def nearest(self, text: str) -> tuple[str, float]:
        """The nearest language (ties: the first by name) and 1 - distance / largest distance."""
        grams, counts = count_ngrams(text)
        if not len(grams) or not self.langs:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[: self.size]]
        place = np.searchsorted(self.grams, top)
        place[self.grams[np.minimum(place, len(self.grams) - 1)] != top] = len(self.grams)
        apart = np.minimum(np.abs(self.ranks[place] - np.arange(len(top))[:, None]), self.size).sum(axis=0)
        best = int(apart.argmin())
        return self.langs[best], float(1 - apart[best] / (self.size * len(top)))


def recognise(text: Column, profiles: dict[str, list[int]], size: int = PROFILE) -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for ``text``, from the text alone."""
    known = Profiles(profiles, size)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([known.nearest(t) for t in texts], columns=["lang_pred", "score"])

    return nearest(F.coalesce(text, F.lit("")))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    Texts that are null or have no letter are ``und`` with score 0, as are all texts
    when no language was learned. Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", recognise(F.col("text"), profiles, size).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def keep_recognised(docs: DataFrame, profiles: dict[str, list[int]], least: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text has letters and is written like one of the learned languages."""
    ship_package(docs.sparkSession)
    return docs.where(recognise(F.col("text"), profiles)["score"] >= least)
