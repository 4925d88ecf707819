"""Near-duplicate documents by SimHash, compared exactly.

A document's 64-bit fingerprint has the bits that most hashes of its word shingles
have. Documents link when their fingerprints differ in few bits, and links join
documents into groups.

Equal fingerprints are merged first, so copies cost nothing further. Two
fingerprints within ``radius`` bits agree wholly in at least ``blocks - radius`` of
``blocks`` blocks of bits; those that agree there meet in a group, and no link is
lost. Inside a group all fingerprints are compared tile by tile with exclusive-or
and bit counts. They are sorted by their number of set bits, and tile pairs whose
numbers differ beyond the radius are skipped. A large group is cut into parts that
meet pair by pair, each pair in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField

from airwaves.llm.documents import map_texts
from airwaves.operators.components import connected_components
from airwaves.session import checkpoint

SEED = 42
#: Hashes whose bits are counted at once, which bounds the memory for long texts.
PIECE = 1 << 15
#: Fingerprints in a tile, and in a part of a large group.
TILE, PART = 1024, 8192


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of UTF-8 ``text`` as a signed 64-bit integer; 0 without words.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with
    fewer words than ``shingle`` has one shingle, the whole.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    bounds = list(zip(starts, ends[shingle - 1 :])) or [(0, len(line))]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(bounds), PIECE):
        hashes = b"".join([xxhash.xxh64_digest(line[s:e], SEED) for s, e in bounds[at : at + PIECE]])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(bounds)).view(">i8")[0])


def _join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the linked positions ``a`` and ``b`` under common roots; a root is its group's first position."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (deeper := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = deeper


def linked(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint (unsigned) the position of one it is linked to, directly or through others."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(np.int64)
    roots = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[min(i + TILE, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(prints[i : i + TILE, None] ^ prints[None, j : j + TILE]) <= radius
            a, b = np.nonzero(near)
            other = a + i < b + j
            if other.any():
                _join(roots, a[other] + i, b[other] + j)
    found = np.empty(len(prints), np.int64)
    found[order] = order[roots]
    return found


def _links(radius: int):
    """Links within each run of equal ``meet`` values, as pairs of ids; runs may span batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3

        def links(meet: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
            src, dst = [], []
            cuts = np.flatnonzero(np.diff(meet, prepend=meet[:1] + 1, append=meet[-1:] + 1))
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end - start > 1:
                    to = linked(prints[start:end].view(np.uint64), radius)
                    moved = np.flatnonzero(to != np.arange(end - start))
                    src.append(ids[start:end][moved])
                    dst.append(ids[start:end][to[moved]])
            none = [np.empty(0, np.int64)]
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x or none)) for x in (src, dst)], ["src", "dst"])

        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            if len(rows[0]):
                last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last run may go on
                held = [r[last:] for r in rows]
                if last:
                    yield links(*[r[:last] for r in rows])
        if len(held[0]):
            yield links(*held)

    return run


def _agreeing(bits: Column, blocks: int, radius: int) -> Column:
    """The values of all choices of ``blocks - radius`` blocks, each with the number of its choice."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(masks, blocks - radius)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in chosen]
    return F.array(*[F.xxhash64(F.lit(k), bits.bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])


def find_links(prints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Links (``src``, ``dst``) that join all rows of ``prints`` (``id``, ``fingerprint``) within ``radius`` bits.

    Fingerprints should be distinct. More ``blocks`` than ``radius`` + 1 (the default)
    give more but smaller groups, which pays beyond some ten million fingerprints.
    """
    meeting = prints.select("id", "fingerprint", F.explode(_agreeing(F.col("fingerprint"), blocks or radius + 1, radius)).alias("meet"))
    large = meeting.groupBy("meet").count().where(F.col("count") > PART).select("meet", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    # Each part of a large group meets every other; the hash of the three names the meeting.
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.xxhash64("meet", F.least(own, p), F.greatest(own, p)))
    met = meeting.join(large, "meet", "left").select(
        F.explode(F.when(F.col("parts").isNull(), F.array("meet")).otherwise(pairs)).alias("meet"), "fingerprint", "id"
    )
    return met.repartition("meet").sortWithinPartitions("meet").mapInArrow(_links(radius), "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach. Null texts count as
    empty; texts without words have fingerprint 0, which links like any other.
    Repeated rows give repeated results. Rows without a ``doc_id`` join the group of an
    equal fingerprint, and have none (null) where no such row has a ``doc_id``.
    """
    prints = checkpoint(
        map_texts(
            docs,
            [StructField("fingerprint", LongType())],
            lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())],
            as_bytes=True,
        )
    )
    distinct = checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    links = checkpoint(find_links(distinct.where("id is not null"), radius))
    groups = connected_components(links.select(F.col("src").alias("node")).limit(0), links)
    component = distinct.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
