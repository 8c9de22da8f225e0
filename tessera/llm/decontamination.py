"""Find benchmark items inside documents.

A window as long as an item slides over each document.  Windows get a 128-bit
SimHash of their weighted five-word shingles; a multi-index over 16-bit blocks
yields every item whose fingerprint lies within the radius, and the exact
weighted similarity of the shingles decides.  Texts get windows only as long as
items of which they hold enough shingles, and only where enough shingles occur
in the benchmark; no window that could match is skipped by this.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Words, mix, shingles, words

WORDS = 5
BLOCKS = 8
ERRORS = 3
#: A distance up to this leaves at least one of the blocks with no more than ERRORS differing bits.
RADIUS = BLOCKS * (ERRORS + 1) - 1
_MASKS = np.array([sum(1 << b for b in bits) for n in range(ERRORS + 1) for bits in combinations(range(16), n)], np.uint16)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """128 pseudo-random bits of each shingle, as +1 and -1."""
    both = np.stack([mix(hashes), mix(hashes ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    return np.unpackbits(both.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def _fingerprint(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint16)


class ItemIndex:
    """The items of a benchmark, indexed by shingle, length and fingerprint block."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, similarity: float):
        self.similarity = similarity
        self.ids, self.lengths, self.weights, prints = [], [], [], []
        found = [(w, *shingles(w, WORDS)) for w in words(texts)]
        for w, hashes, at in found:
            for i in np.flatnonzero(np.diff(at)):
                own = hashes[at[i]:at[i + 1]]
                self.ids.append(ids[w.first + i])
                self.lengths.append(w.bounds[i + 1] - w.bounds[i])
                self.weights.append(Counter(own.tolist()))
                prints.append(_fingerprint(_bits(own).sum(axis=0, keepdims=True))[0])
        self.lengths = np.array(self.lengths, np.int64)
        self.prints = np.array(prints, np.uint16).reshape(-1, BLOCKS)
        own = [np.fromiter(w, np.uint64, len(w)) for w in self.weights]
        shingle, item = np.concatenate([np.empty(0, np.uint64), *own]), np.repeat(np.arange(len(own)), [len(w) for w in own])
        by_shingle = np.argsort(shingle, kind="stable")
        self.known, first = np.unique(shingle[by_shingle], return_index=True)
        self.holders, self.held = item[by_shingle], np.append(first, len(item))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(self.known & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        self.order = np.argsort(self.prints, axis=0, kind="stable")
        self.starts = [np.searchsorted(self.prints[self.order[:, b], b], np.arange(65537)) for b in range(BLOCKS)]

    def within_radius(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """All pairs of a given fingerprint and an item no further apart than the radius, nearest first."""
        pairs = [np.empty((0, 2), np.int64)]
        for b in range(BLOCKS):
            keys = (prints[:, b, None] ^ _MASKS).astype(np.int64)
            low, n = self.starts[b][keys], self.starts[b][keys + 1] - self.starts[b][keys]
            row, total = np.repeat(np.arange(len(prints)), n.sum(axis=1)), n.ravel()
            inner = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
            pairs.append(np.stack([row, self.order[np.repeat(low.ravel(), total) + inner, b]], axis=1))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        distance = np.bitwise_count(prints[pairs[:, 0]] ^ self.prints[pairs[:, 1]]).sum(axis=1)
        near = np.flatnonzero(distance <= RADIUS)
        return pairs[near[np.argsort(distance[near], kind="stable")]]

    def leaks(self, found: Words) -> Iterator[tuple[int, int, int, int, float]]:
        """Row, item, first word, number of words and similarity of each item that a row holds."""
        hashes, at = shingles(found, WORDS)
        hit = self.maybe[(hashes & np.uint64((1 << 22) - 1)).astype(np.int64)]
        some = np.flatnonzero(hit)
        if len(some):
            place = np.minimum(np.searchsorted(self.known, hashes[some]), len(self.known) - 1)
            hit[some] = self.known[place] == hashes[some]
        before = np.concatenate([[0], np.cumsum(hit)])
        least = self.similarity / (1 + self.similarity)
        for i, sizes in self._possible(hashes, at, np.flatnonzero(hit), least):
            lo, hi = at[i], at[i + 1]
            windows = []
            for size in sizes:
                width = min(size, hi - lo)
                start = np.arange(lo, hi - width + 1)
                full = before[start + width] - before[start] >= least * (size + width) - 1e-9
                windows += [(s, width, size) for s in start[full]]
            yield from self._verified(i, lo, hi, hashes, windows)

    def _possible(self, hashes: np.ndarray, at: np.ndarray, hits: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
        """Rows that share enough shingles with some item for one of their windows to match it, and the lengths of such items."""
        place = np.searchsorted(self.known, hashes[hits])
        n = self.held[place + 1] - self.held[place]
        inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        items = self.holders[np.repeat(self.held[place], n) + inner]
        row = np.repeat(np.searchsorted(at, hits, "right") - 1, n)
        pairs, shared = np.unique(row * max(1, len(self.ids)) + items, return_counts=True)
        row, items = np.divmod(pairs, max(1, len(self.ids)))
        size = np.maximum(self.lengths[items] - WORDS + 1, 1)
        enough = shared >= least * (size + np.minimum(size, at[row + 1] - at[row])) - 1e-9
        row, size = row[enough], size[enough]
        for i in np.unique(row):
            yield i, np.unique(size[row == i])

    def _verified(self, row: int, lo: int, hi: int, hashes: np.ndarray, windows: list) -> Iterator[tuple]:
        sure: set[int] = set()
        for k in range(0, len(windows), 512):
            part = np.array(windows[k:k + 512])
            first, last = part[:, 0].min(), (part[:, 0] + part[:, 1]).max()
            sums = np.concatenate([np.zeros((1, 128), np.int32), np.cumsum(_bits(hashes[first:last]), axis=0)])
            prints = _fingerprint(sums[part[:, 0] + part[:, 1] - first] - sums[part[:, 0] - first])
            for w, item in self.within_radius(prints):
                start, width, size = part[w]
                if item in sure or max(self.lengths[item] - WORDS + 1, 1) != size:
                    continue
                own, other = Counter(hashes[start:start + width].tolist()), self.weights[item]
                shared = (own & other).total()
                similarity = shared / (own.total() + other.total() - shared)
                if similarity >= self.similarity:
                    sure.add(item)
                    yield row, item, start - lo, width, similarity


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, items_at_once: int = 20_000) -> DataFrame:
    """Every benchmark item that a document holds, exactly or nearly.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id, item_id, first_word, n_words, similarity``, one
    row per document and item; documents without a leak have none.  Items are
    taken in blocks of about ``items_at_once``, each compared with all
    documents, so what the executors hold stays bounded.  NULL and empty texts
    hold nothing, repeated ones are each reported; an item of fewer than five words is found only where it is
    the whole text.
    """
    blocks = max(1, -(-benchmark.count() // items_at_once))
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    result = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex(np.array([r["item_id"] for r in rows], object), pa.array([r["text"] for r in rows], pa.string()), similarity)

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for found in words(batch.column("text")):
                    leaks = list(index.leaks(found))
                    columns = list(zip(*leaks)) if leaks else [[]] * 5
                    rows = pa.array([found.first + int(r) for r in columns[0]], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(rows), pa.array([index.ids[i] for i in columns[1]], pa.int64()),
                         pa.array([int(x) for x in columns[2]], pa.int64()),
                         pa.array([int(x) + WORDS - 1 for x in columns[3]], pa.int64()), pa.array([float(x) for x in columns[4]], pa.float64())],
                        ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        leaks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            search, "doc_id long, item_id long, first_word long, n_words long, similarity double")
        result = leaks if result is None else result.unionAll(leaks)
    return result
