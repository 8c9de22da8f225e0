"""Vectorised word splitting and hashing over Arrow string columns.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A to Z count as a to z.  Words become 64-bit hashes,
so whole texts are tokenised without creating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

CHUNK_BYTES = 1 << 21
BLOCK = 1 << 14
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]


def _powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]), dtype=np.uint64)


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_UP, _DOWN = _powers(BLOCK, _BASE), _powers(BLOCK, _INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Words(NamedTuple):
    """The words of some consecutive rows: row ``first + i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without gaps, and where each row starts (one more at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def _spans(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never crosses a row."""
    inside = _WORD_BYTE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def _hash(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span, block by block so that the tables of powers stay small."""
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        origin = starts[k]
        up, down = _UP, _DOWN
        stop = int(np.searchsorted(ends, origin + BLOCK, "right"))
        if stop == k:  # one word longer than a block
            stop, up = k + 1, _powers(int(ends[k] - origin), _BASE)
        part = _VALUES[raw[origin:ends[stop - 1]]]
        part *= up[:len(part)]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(part, dtype=np.uint64)])
        a, b = starts[k:stop] - origin, ends[k:stop] - origin
        out[k:stop] = (sums[b] - sums[a]) * down[a]
        k = stop
    return mix(out)


def chunks(at: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about ``size`` bytes each; a longer row stands alone."""
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def words(texts: pa.Array) -> Iterator[Words]:
    """Hash the words of every row; NULL and empty texts have none."""
    raw, at = flat(texts)
    for i, j in chunks(at):
        part, inner = raw[at[i]:at[j]], at[i:j + 1] - at[i]
        starts, ends = _spans(part, inner)
        yield Words(i, _hash(part, starts, ends), np.searchsorted(starts, inner))


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and each row's bounds in them.

    A row with fewer words, but at least one, has its whole sequence as the only shingle.
    """
    hashes, bounds, _ = ranked_shingles(found, n, np.zeros(1, np.uint8))
    return hashes, bounds


def ranked_shingles(found: Words, n: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``shingles``, and for each the least of its words' ``levels``, a table by hash whose length is a power of two."""
    h, bounds = found.hashes, found.bounds
    count = np.diff(bounds)
    sizes = np.where(count >= n, count - n + 1, (count > 0).astype(np.int64))
    out = np.concatenate([[0], np.cumsum(sizes)])
    run = np.zeros(max(0, len(h) - n + 1), np.uint64)
    word_level = levels[(h & np.uint64(len(levels) - 1)).astype(np.int64)]
    least = np.full(len(run), 255, np.uint8)
    for k in range(n):
        run = (run ^ h[k:k + len(run)]) * _BASE + np.uint64(k)
        least = np.minimum(least, word_level[k:k + len(run)])
    result, level = np.empty(out[-1], np.uint64), np.zeros(out[-1], np.uint8)
    full = np.flatnonzero(count >= n)
    if len(full):
        row = np.repeat(full, sizes[full])
        inner = np.arange(len(row)) - np.repeat(np.cumsum(sizes[full]) - sizes[full], sizes[full])
        result[out[row] + inner] = mix(run[bounds[row] + inner])
        level[out[row] + inner] = least[bounds[row] + inner]
    for i in np.flatnonzero((count > 0) & (count < n)):
        value = np.uint64(count[i])
        for x in h[bounds[i]:bounds[i + 1]]:
            value = np.uint64((int(value ^ x) * int(_BASE) + 1) & (2**64 - 1))
        result[out[i]] = mix(np.array([value]))[0]
    return result, out, level


@arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Words of each text; 0 for NULL."""
    raw, at = flat(text)
    counts = [np.empty(0, np.int64)]
    for i, j in chunks(at):
        inner = at[i:j + 1] - at[i]
        counts.append(np.diff(np.searchsorted(_spans(raw[at[i]:at[j]], inner)[0], inner)))
    return pa.array(np.concatenate(counts), pa.int64())
