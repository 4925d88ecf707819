"""Joining misspelt texts to the right ones by edit distance, without comparing all pairs.

Two texts within ``k`` edits become equal when at most ``k`` characters are taken out of each.
So every text is filed under all its shortened forms, and only texts that share one are compared.
The number of forms grows with the length to the power ``k``; long texts are filed by pieces
instead: of ``k + 1`` pieces of a text, one is found unchanged in the other, at most ``k`` places away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from airwaves.session import store

LONG = 60  # characters from which on texts are filed by pieces


def _shortened(text: Column, most: int) -> Column:
    """Hashes of ``text`` and of all that is left of it without up to ``most`` characters."""

    def without_one(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))

    forms = [F.array(text)]
    for _ in range(most):
        forms.append(F.array_distinct(F.flatten(F.transform(forms[-1], without_one))))
    return F.transform(F.concat(*forms), lambda t: F.xxhash64(t))


def _pieces(text: Column, most: int, other: int, shift: int) -> list[Column]:
    """Hashes of the ``most + 1`` pieces that a text ``other`` characters longer is cut into, read ``shift`` places on."""
    length = F.char_length(text) + other
    size = F.floor(length / (most + 1)).cast("int")
    return [F.xxhash64(length, F.lit(n), F.substring(text, size * n + 1 + shift, size)) for n in range(most + 1)]


def _filed(texts: DataFrame, most: int, searched: bool) -> DataFrame:
    """``id`` and ``key`` of each text; texts near the limit are filed both ways if they are to be ``searched``."""
    text, length = F.col("text"), F.char_length("text")
    margin = most if searched else 0
    short = texts.where(length <= LONG + margin).select("id", F.explode(F.array_distinct(_shortened(text, most))).alias("key"))
    around = [0] if searched else range(-most, most + 1)
    pieces = [p for other in around for shift in around for p in _pieces(text, most, other, shift)]
    long = texts.where(length > LONG - margin).select("id", F.explode(F.array_distinct(F.array(*pieces))).alias("key"))
    return short.unionByName(long)


def texts_sharing_a_key(wanted: DataFrame, known: DataFrame, most: int) -> DataFrame:
    """Pairs (``id``, ``near_id``) of texts (``id``, ``text``) that are filed under the same key.

    A text has hundreds of keys, which the sizes that Spark estimates leave out: it would take the keys of
    a large catalogue for small enough to send to every task. So both sides are sorted instead.
    """
    near = _filed(known, most, searched=True).withColumnRenamed("id", "near_id")
    return _filed(wanted, most, searched=False).join(near.hint("merge"), "key").select("id", "near_id").distinct()


def nearest_texts(left: DataFrame, right: DataFrame, fields: list[str], most: int = 2) -> DataFrame:
    """For each distinct left text the nearest right ones: ``fields``, the same as ``near_<field>``, and ``distance``.

    The distance is the number of characters to insert, delete or replace, summed over all ``fields``. Texts
    further away than ``most`` do not match; all that are equally near are returned. Rows with a NULL field match nothing.
    """
    near = [f"near_{f}" for f in fields]
    wanted = left.select(fields).dropna().distinct()
    known = right.select(fields).dropna().distinct()
    equal = wanted.join(known, fields).select(*fields, *[F.col(f).alias(n) for f, n in zip(fields, near)], F.lit(0).alias("distance"))
    if most == 0:
        return equal
    whole = F.concat_ws("\n", *fields).alias("text")
    number = F.monotonically_increasing_id().alias("id")
    # Stored with their numbers, which a second evaluation could give to other rows.
    misspelt = store(wanted.join(known, fields, "left_anti").select(number, whole, *fields), "misspelt")
    listed = store(known.select(number, whole, *fields), "listed").withColumnsRenamed(dict(zip(fields, near)))
    pairs = texts_sharing_a_key(misspelt, listed, most)
    parts = [F.levenshtein(f, n, most) for f, n in zip(fields, near)]
    close = reduce(Column.__and__, [p >= 0 for p in parts])
    compared = store(
        pairs.join(misspelt.drop("text"), "id")
        .join(listed.drop("text").withColumnRenamed("id", "near_id"), "near_id")
        .where(close)
        .withColumn("distance", reduce(Column.__add__, parts))
        .where(F.col("distance") <= most)
        .select("id", *fields, *near, "distance"),
        "compared",
    )
    best = compared.groupBy("id").agg(F.min("distance").alias("distance"))
    return equal.unionByName(compared.join(best, ["id", "distance"]).select(*fields, *near, "distance"))
