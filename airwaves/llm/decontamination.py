"""Finding benchmark items in documents, also where they were reworded.

Latent semantic retrieval and exact word runs propose places, word order confirms them:

1. Terms are the words of the benchmark, weighted by how rare they are in the passages
   of all documents. A randomised singular value decomposition of the benchmark's
   weighted passages gives the directions in which its items differ.
2. Every document is read as overlapping windows. A window whose direction is near that
   of an item (cosine) is a candidate.
3. The words around a short copy can turn a window away from its item. So every place that
   has one of an item's rarest word runs is a candidate too, and no full copy is passed over.
   Where many words follow each other as in the item, that alone makes an excerpt.
4. The longest common subsequence of the item's words and those around the window tells
   how much of the item stands there in order. Nearly all of it is a copy; a good part
   is a paraphrase if the item's answer, its last words, is there too. Words that stand
   in most passages prove nothing, so they are passed over.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from airwaves.session import ship_package

#: Words in a passage of a long item, and in one for which document frequencies are counted.
PASSAGE = 64
#: Words in a block. Windows start at every block; short ones suit short items, and the longest hold a passage.
BLOCK, WINDOWS = 8, (3, PASSAGE // 8)
#: Dimensions of the latent space, and further ones that make the decomposition accurate.
RANK, SPARE = 128, 16
LEAST_COSINE = 0.7
#: Words in a run that is looked up as it is, and words of an item among which its rarest run is chosen.
RUN, STRETCH = 5, 16
#: Words of an item that follow each other unbroken in an excerpt. Twice a stretch, so that one lies within.
EXCERPT = 2 * STRETCH
#: Shares of an item's words, in order, in a copy, in a paraphrase, and of its answer in a paraphrase.
COPY, PARAPHRASE, ANSWER = 0.8, 0.6, 0.8
#: The answer is this share of an item at its end.
ANSWER_PART = 0.2
#: Words in more than this share of passages are passed over. An item with under ``FEWEST`` others
#: is found only where all its words follow each other.
FREQUENT, FEWEST = 0.2, 4
#: Words of a document looked at together, which bounds the memory for long texts.
PIECE = 1 << 14
#: Passages of the benchmark looked for together, which bounds the memory for large benchmarks.
PASSAGES = 1 << 11

_WORD = re.compile(r"\w+")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Sequence:
    """Words that are looked for in order: ``places`` has a bit for each place of a word."""

    def __init__(self, sought: list[int]) -> None:
        self.length, self.places = len(sought), dict.fromkeys(sought, 0)
        for i, w in enumerate(sought):
            self.places[w] |= 1 << i

    def share_in(self, read: list[int]) -> float:
        """The longest common subsequence with ``read``, by bit-parallel rows, as a share of the words."""
        full = row = (1 << self.length) - 1
        for match in filter(None, map(self.places.get, read)):
            row = (row + (row & match) | row & ~match) & full
        return 1 - row.bit_count() / self.length


class Terms:
    """The benchmark's words as numbers; all other words are ``unknown``."""

    def __init__(self, items: list[list[str]]) -> None:
        self.number = {w: i for i, w in enumerate(sorted({w for item in items for w in item}))}
        self.unknown = len(self.number)

    def read(self, text: str) -> np.ndarray:
        number, unknown = self.number, self.unknown
        return np.array([number.get(w, unknown) for w in words(text)], np.int32)


def rarity(docs: DataFrame, terms: Terms) -> np.ndarray:
    """Each term's weight, log(passages / passages that have it), over all passages of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, having, passages = frozenset(terms.number), Counter(), 0
        for batch in batches:
            for text in batch.column(0):
                read = words(text.as_py())
                for at in range(0, len(read), PASSAGE):
                    having.update(known.intersection(read[at : at + PASSAGE]))
                passages += -(-len(read) // PASSAGE)
        found = [*map(having.__getitem__, terms.number), passages]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(found))), pa.array(found)], ["term", "n"])

    rows = docs.select("text").where(F.col("text").isNotNull()).mapInArrow(count, "term long, n long")
    total = np.zeros(terms.unknown + 1)
    for r in rows.groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[r["term"]] = r["n"]
    weights = np.log((total[-1] + 1) / (total + 0.5)).clip(0)
    weights[-1] = 0
    return weights


def _weighted(passages: list[np.ndarray], weights: np.ndarray, space: np.ndarray) -> np.ndarray:
    """The passages' TF-IDF vectors, of length 1, times ``space``."""
    out = np.zeros((len(passages), space.shape[1]))
    for k, read in enumerate(passages):
        term, n = np.unique(read, return_counts=True)
        value = n * weights[term]
        out[k] = value @ space[term] / max(np.linalg.norm(value), 1e-9)
    return out


def latent_space(benchmark: DataFrame, terms: Terms, weights: np.ndarray, rank: int = RANK, rounds: int = 2) -> np.ndarray:
    """An orthonormal basis (terms times ``rank``) of the strongest directions of the benchmark's passages.

    Randomised subspace iteration: each round multiplies a thin matrix by the passages and
    back, partition by partition, so the passages' matrix is never in one place.
    """
    width = min(rank + SPARE, terms.unknown)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((terms.unknown + 1, width)))[0]
    for _ in range(rounds + 1):

        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for text in batch.column(0):
                    read = terms.read(text.as_py())
                    for at in range(0, len(read), PASSAGE):
                        term, n = np.unique(read[at : at + PASSAGE], return_counts=True)
                        value = n * weights[term]
                        value /= max(np.linalg.norm(value), 1e-9)
                        total[term] += np.outer(value, value @ basis[term])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["term", "row"])

        product = np.zeros_like(basis)
        rows = benchmark.select("text").where(F.col("text").isNotNull()).mapInArrow(multiply, "term long, row array<double>")
        for r in rows.toLocalIterator():
            product[r["term"]] += r["row"]
        vectors, _, _ = np.linalg.svd(product, full_matrices=False)
        basis = vectors
    return basis[:, :rank]


def _running(rows: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, 2, ... rows."""
    sums = np.zeros((len(rows) + 1, rows.shape[1]), rows.dtype)
    np.cumsum(rows, axis=0, out=sums[1:])
    return sums


def _hashes(names: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Hashes of all runs of 1, 2, ... ``longest`` words, given a random number for each word."""
    runs = names
    for length in range(1, min(longest, len(names)) + 1):
        if length > 1:
            runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + names[length - 1 :]
        yield runs


class Runs:
    """The rarest word run of every stretch of every item, to be looked up in documents."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray) -> None:
        self.names = np.random.default_rng(0).integers(0, 1 << 64, len(weights), np.uint64)
        self.places: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(RUN)]
        for k, item in enumerate(items):
            length = min(RUN, len(item))
            *_, hashes = _hashes(self.names[item], length)
            rare = np.convolve(weights[item], np.ones(length), "valid")
            for at in range(0, len(rare), STRETCH):
                start = at + int(rare[at : at + max(1, STRETCH - length + 1)].argmax())
                self.places[length - 1].setdefault(int(hashes[start]), []).append((k, start))
        # Most hashes are ruled out by their first bits.
        self.starts = np.zeros((RUN, 1 << 18), bool)
        for seen, places in zip(self.starts, self.places):
            seen[[h >> 46 for h in places]] = True

    def find(self, read: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Where runs stand in ``read``: (place, item, the run's place in the item)."""
        for seen, places, hashes in zip(self.starts, self.places, _hashes(self.names[read], RUN)):
            if places:
                for at in np.flatnonzero(seen[hashes >> np.uint64(46)]).tolist():
                    for item, start in places.get(int(hashes[at]), ()):
                        yield at, item, start


def unbroken(item: np.ndarray, read: np.ndarray, start: int, place: int) -> slice:
    """The words of ``item`` around ``start`` that stand unbroken in ``read`` around ``place``."""
    before = min(start, place)
    same = item[start - before : start + len(read) - place] == read[place - before : place + len(item) - start]
    breaks = np.concatenate([[-1], np.flatnonzero(~same), [len(same)]]) + start - before
    k = int(np.searchsorted(breaks, start))
    return slice(int(breaks[k - 1]) + 1, int(breaks[k]))


class Index:
    """The benchmark's items, ready to be looked up in documents."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, basis: np.ndarray) -> None:
        self.telling = weights > -np.log(FREQUENT)
        self.lengths = [len(i) for i in items]
        self.whole = [int(self.telling[i].sum()) < FEWEST for i in items]
        self.items = [i if whole else Sequence(i[self.telling[i]].tolist()) for i, whole in zip(items, self.whole)]
        ends = [i[-max(1, round(len(i) * ANSWER_PART)) :] for i in items]
        self.answers = [Sequence(end[self.telling[end]].tolist() or i[self.telling[i]][-1:].tolist()) for end, i in zip(ends, items)]
        parts = [(k, item[at : at + PASSAGE]) for k, item in enumerate(items) for at in range(0, len(item), PASSAGE)]
        self.owner = np.array([k for k, _ in parts], np.int64)
        self.first = np.searchsorted(self.owner, np.arange(len(items)))  # each item's first passage
        self.runs, self.plain = Runs(items, weights), items
        latent = _weighted([p for _, p in parts], weights, basis)
        self.latent = (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).T.astype(np.float32, order="C")
        self.space = np.ascontiguousarray(weights[:, None] * basis, np.float32)  # rows are read, so they lie together
        self.ones = np.ones((1, BLOCK), np.float32)
        self.unknown = len(weights) - 1

    def candidates(self, read: np.ndarray) -> dict[int, tuple[float, list[int]]]:
        """Items near some window of a document or with a run in it, each with its best cosine and the blocks where these start."""
        found: dict[int, tuple[float, list[int]]] = {}
        reach = BLOCK * max(WINDOWS)
        for at in range(0, len(read), PIECE):
            piece = read[at : at + PIECE + reach]
            padded = np.concatenate([piece, np.full(-len(piece) % BLOCK + reach, self.unknown, np.int32)])
            terms = self.space.take(padded, axis=0).reshape(-1, BLOCK, self.space.shape[1])
            blocks = (self.ones @ terms)[:, 0]
            # A window's product with an item is the sum of its blocks', so blocks are multiplied once.
            sums, products = _running(blocks), _running(blocks @ self.latent)
            copied = [(place // BLOCK, self.first[item] + start // PASSAGE) for place, item, start in self.runs.find(piece)]
            for size in WINDOWS:
                window = sums[size:] - sums[:-size]
                length = np.maximum(np.sqrt(np.einsum("ij,ij->i", window, window)), 1e-6)
                product = products[size:] - products[:-size]
                near = np.flatnonzero(product >= LEAST_COSINE * length[:, None])
                for start, part in [*zip(*np.divmod(near, len(self.owner))), *copied]:
                    item = int(self.owner[part])
                    best, starts = found.get(item, (0.0, []))
                    starts.append(at // BLOCK + int(start))
                    found[item] = max(best, float(product[start, part] / length[start])), starts
        return found

    def excerpts(self, read: np.ndarray) -> set[int]:
        """Items of which a long part stands unbroken in a document."""
        found: set[int] = set()
        for place, item, start in self.runs.find(read):
            if item not in found and self.lengths[item] >= EXCERPT and not self.whole[item]:
                part = self.plain[item][unbroken(self.plain[item], read, start, place)]
                if len(part) >= EXCERPT and self.telling[part].sum() >= FEWEST:
                    found.add(item)
        return found

    def matches(self, read: np.ndarray) -> Iterator[tuple[int, float, float, float]]:
        """Confirmed items: (item, cosine, share of its words in order, share of its answer)."""
        candidates = self.candidates(read)
        excerpts = self.excerpts(read) if candidates else ()
        for item, (cosine, starts) in candidates.items():
            wanted, length = self.items[item], self.lengths[item]
            best, last = (0.0, 0.0), -1
            for start in sorted(set(starts)):
                if start < last:
                    continue
                # Half an item to either side, so that windows that follow each other are looked at once.
                last = start + max(1, length // (2 * BLOCK))
                around = read[max(0, start * BLOCK - length) : last * BLOCK + length + length // 2]
                if self.whole[item]:
                    runs = np.lib.stride_tricks.sliding_window_view(around, length) if len(around) >= length else around[:0, None]
                    share = float((runs == wanted).all(axis=1).any())
                else:
                    around = around[self.telling[around]].tolist()
                    share = wanted.share_in(around)
                if share > best[0]:
                    best = share, 1.0 if self.whole[item] else self.answers[item].share_in(around)
            if best[0] >= COPY or best[0] >= PARAPHRASE and best[1] >= ANSWER or item in excerpts:
                yield item, cosine, *best


def _groups(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The items (``item_id``, ``text``) that have words, in groups of ``PASSAGES`` passages; the last item may exceed that."""
    group, passages = [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        if length := len(words(text)):
            group.append((item_id, text))
            passages += -(-length // PASSAGE)
        if passages >= PASSAGES:
            yield group
            group, passages = [], 0
    if group:
        yield group


def _find_group(docs: DataFrame, group: list[tuple], item_schema: StructType, schema: StructType) -> DataFrame:
    """``find_leaks`` for one group of items."""
    terms = Terms([words(text) for _, text in group])
    weights = rarity(docs, terms)
    basis = latent_space(docs.sparkSession.createDataFrame(group, item_schema), terms, weights)
    index = Index([terms.read(text) for _, text in group], weights, basis)
    item_ids = [item_id for item_id, _ in group]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *match) for row, text in enumerate(batch.column(1)) for match in index.matches(terms.read(text.as_py()))]
            if found:
                rows, items, *shares = zip(*found)
                ids = pa.array([item_ids[i] for i in items])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), ids, *map(pa.array, shares)], schema.names)

    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).mapInArrow(search, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that documents hold: ``doc_id``, ``item_id``, ``cosine``, ``in_order``, ``answer``.

    ``in_order`` is the share of the item's words found in order, ``answer`` that of its
    answer. One row per row of ``docs`` and item; documents without a match have none.
    Null and empty texts and items match nothing. Items are looked for in groups of
    bounded size, each of which reads the documents anew, so the memory of the driver and
    the workers does not grow with the benchmark.
    """
    ship_package(docs.sparkSession)
    schema = StructType(
        [docs.schema["doc_id"], benchmark.schema["item_id"], *[StructField(n, DoubleType()) for n in ("cosine", "in_order", "answer")]]
    )
    item_schema = benchmark.select("item_id", "text").schema
    found = [_find_group(docs, group, item_schema, schema) for group in _groups(benchmark)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)
