"""Document fingerprints from spot signatures.

A signature is a very common word (an anchor) with the content words that follow it.
Running text is full of such spots, while menus, lists and notices have few, so the
set of a document's signatures describes its prose (Theobald, Siddharth and Paepcke,
"SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web Collections").

Likeness is the Jaccard similarity of two sets. Sets are partitioned by their length:
from their partitions alone it follows for most pairs that they cannot be alike,
and only the others are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

#: Anchors: articles and forms of "to be" in English, German, French and Spanish.
ANCHORS = (
    "a an the is was are be "
    "der die das ein eine ist "
    "le la les un une est "
    "el los las una es"
).split()
#: Words without content of their own; chains pass over them, as over anchors.
COMMON = (
    "and of to in it that for on with as at by this from or not he she they you we "
    "und von zu mit auf für den dem des im nicht auch als an er sie es wir ihr "
    "et de des en que qui dans sur par pas pour elle il ils nous vous du au "
    "y en que de del por con para su lo al se no"
).split()
#: Content words in a chain, and words after the anchor in which they are sought.
CHAIN, REACH = 2, 8
#: Likeness under this counts as none. The default is under that of any two sets with something in common; whoever seeks
#: close pairs only sets it higher, and length partitions then spare the comparison of all others.
LEAST = 1e-9


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of ``text`` as 32-bit hashes.

    A text without any anchor that has a content word after it has one signature, that
    of the whole text, so it is like its copies only. So have null and empty texts.
    """
    text = F.coalesce(text, F.lit(""))
    stop = [*ANCHORS, *COMMON]

    def chain(words: Column, at: Column) -> Column:
        following = F.filter(F.slice(words, at + 2, F.lit(REACH)), lambda w: ~w.isin(stop))
        return F.slice(following, 1, CHAIN)

    def spots(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(ANCHORS), i)), lambda i: i.isNotNull())
        chains = F.transform(places, lambda i: F.struct(F.get(words, i).alias("anchor"), chain(words, i).alias("chain")))
        return F.transform(F.filter(chains, lambda c: F.size(c["chain"]) > 0), lambda c: _hash(c["anchor"], c["chain"]))

    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    # One-element arrays hold what is used more than once, so that it is worked out once.
    found = F.flatten(F.transform(F.array(words), spots))
    return F.transform(
        F.array(F.array_sort(F.array_distinct(found))), lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(_hash(text)))
    )[0]


def _hash(*parts: Column) -> Column:
    return F.xxhash64(*parts).bitwiseAND(F.lit(0xFFFFFFFF))


def fingerprint(signed: Column) -> Column:
    """Signatures as one string, eight hexadecimal digits each; equal texts have equal ones."""
    return F.lower(F.array_join(F.transform(signed, lambda s: F.lpad(F.hex(s), 8, "0")), ""))


def partition(signed: Column, least: float = LEAST) -> Column:
    """The length partition of a set. Sets two or more partitions apart have a likeness under ``least``."""
    return F.floor(F.log(F.size(signed).cast("double")) / F.lit(-math.log(least))).cast("int")


def likeness(a: Column, b: Column, least: float = LEAST) -> Column:
    """The Jaccard similarity of two signature sets, or 0 where it is under ``least``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    apart = F.abs(partition(a, least) - partition(b, least)) > 1
    shared = F.size(F.array_intersect(a, b)).cast("double")
    jaccard = shared / (F.size(a) + F.size(b) - shared)
    return (
        F.when(apart | (shorter < longer * F.lit(least)), F.lit(0.0))
        .when(jaccard >= least, jaccard)
        .otherwise(F.lit(0.0))
    )


def compare_versions(rows: DataFrame, versions: dict[str, str], least: float = LEAST) -> DataFrame:
    """Fingerprint the ``text`` of ``rows`` and compare it with other texts beside it.

    ``versions`` maps a name to the column with that version's text. Added are
    ``fingerprint``, and for each name ``<name>_fingerprint`` and ``near_<name>``.
    """
    signed = rows.withColumns({"_own": signatures(F.col("text"))} | {f"_{n}": signatures(F.col(c)) for n, c in versions.items()})
    added = {"fingerprint": fingerprint(F.col("_own"))}
    for name in versions:
        added[f"{name}_fingerprint"] = fingerprint(F.col(f"_{name}"))
        added[f"near_{name}"] = likeness(F.col("_own"), F.col(f"_{name}"), least)
    return signed.withColumns(added).drop("_own", *[f"_{n}" for n in versions])
