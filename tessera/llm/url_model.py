"""Accept or reject URLs: rules by host and path first, a character model for the rest.

URLs that a rule decides are the examples.  Two smoothed variable-order Markov
models, of accepted and of rejected URLs, predict each byte from up to
``ORDER`` bytes before it and fall back on shorter contexts where longer ones
are rare.  A URL is accepted when the length-normalised difference of its log
likelihoods reaches a threshold calibrated on examples kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.llm.words import chunks, flat

ORDER = 5
BYTES = 257
LEVEL = 1 << 50
COUNTS_AT_ONCE = 1 << 22
STRENGTH = 2.0


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits a host or one of its parents and the start of the path, as ``(rule, verdict)``."""
    chosen = None
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        value = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        chosen = F.when(fits, value) if chosen is None else chosen.when(fits, value)
    return chosen if chosen is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def _keys(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of rows: keys of each byte with the context before it, and row bounds.

    The keys have a row for every context length from 0 to ``ORDER``; contexts reach over the start of a text as zeros.
    A key is a number whose digits to the base ``BYTES`` are the bytes, plus ``LEVEL`` for each byte of context, so no
    two contexts share one.
    """
    raw, at = flat(texts)
    for i, j in chunks(at):
        part, bounds = raw[at[i]:at[j]].astype(np.int64) + 1, at[i:j + 1] - at[i]
        inner = np.arange(len(part)) - np.repeat(bounds[:-1], np.diff(bounds))
        keys = np.empty((ORDER + 1, len(part)), np.int64)
        seen = part
        for k in range(ORDER + 1):
            if k:
                before = np.concatenate([np.zeros(min(k, len(part)), np.int64), part[:-k]])
                before[inner < k] = 0
                seen = seen + before * BYTES ** k
            keys[k] = seen + k * LEVEL
        yield keys, bounds


def _context(keys: np.ndarray) -> np.ndarray:
    """Keys less their last byte."""
    return keys // LEVEL * LEVEL + keys % LEVEL // BYTES


def _found(known: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Counts by class of the ``keys``, 0 for those not in the sorted ``known``."""
    if not len(known):
        return np.zeros((2, len(keys)))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return counts[:, at] * (known[at] == keys)


class UrlModel(NamedTuple):
    """Sorted keys of all bytes after their contexts, and of the contexts, each with its exact counts by class."""

    after: np.ndarray
    after_counts: np.ndarray
    context: np.ndarray
    context_counts: np.ndarray
    threshold: float = 0.0

    def difference(self, urls: pa.Array) -> np.ndarray:
        """Mean log-likelihood difference per byte, accepted less rejected; 0 for empty URLs."""
        parts = [np.empty(0)]
        for keys, bounds in _keys(urls):
            p = np.full((2, keys.shape[1]), 1 / 256)
            for level in keys:
                p = ((_found(self.after, self.after_counts, level) + STRENGTH * p)
                     / (_found(self.context, self.context_counts, _context(level)) + STRENGTH))
            logs = np.log(p)
            sums = np.concatenate([[0.0], np.cumsum(logs[1] - logs[0])])
            parts.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1))
        return np.concatenate(parts)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each key occurs in rejected and in accepted URLs, summed over many batches."""
    waiting: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])

    def counted() -> Iterator[pa.RecordBatch]:
        for accepted, keys in enumerate(waiting):
            if keys:
                key, n = np.unique(np.concatenate(keys), return_counts=True)
                keys.clear()
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n * (1 - accepted)), pa.array(n * accepted)], ["key", "rejected", "accepted"])

    for batch in batches:
        accepted, first = np.asarray(batch.column("accepted")), 0
        for keys, bounds in _keys(batch.column("url")):
            kind = np.repeat(accepted[first:first + len(bounds) - 1], np.diff(bounds))
            first += len(bounds) - 1
            for k in (0, 1):
                waiting[k].append(keys[:, kind == k].ravel())
            if sum(len(x) for keys in waiting for x in keys) >= COUNTS_AT_ONCE:
                yield from counted()
    yield from counted()


def train(examples: DataFrame) -> UrlModel:
    """Learn from all ``url`` with ``accepted`` (0 or 1); a fifth of the URLs, by hash, only calibrate the threshold."""
    examples = (examples.select(F.coalesce("url", F.lit("")).alias("url"), F.col("accepted").cast("int").alias("accepted"))
                .withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(5))))
    sums = (examples.filter("fold > 0").mapInArrow(_counts, "key long, rejected long, accepted long")
            .groupBy("key").agg(F.sum("rejected").alias("rejected"), F.sum("accepted").alias("accepted")).toPandas().sort_values("key"))
    after, counts = sums.key.to_numpy(np.int64), sums[["rejected", "accepted"]].to_numpy(np.float64).T
    context, place = np.unique(_context(after), return_inverse=True)
    model = UrlModel(after, counts, context, np.array([np.bincount(place, n, len(context)) for n in counts]))
    held = (with_difference(examples.filter("fold = 0"), model)
            .groupBy(F.rint(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "difference")) * 50).cast("int").alias("step"), "accepted")
            .count().collect())
    seen = np.zeros((2, 2003))
    for r in held:
        seen[r["accepted"], r["step"] + 1001] += r["count"]
    if not seen.sum(axis=1).all():
        return model
    rejected_below, accepted_below = (np.cumsum(s) - s for s in seen / seen.sum(axis=1, keepdims=True))
    balance = rejected_below - accepted_below
    best = np.flatnonzero(balance >= balance.max() - 1e-12)
    return model._replace(threshold=float((best[0] + best[-1]) / 2 - 1001 - 0.5) / 50)


def with_difference(urls: DataFrame, model: UrlModel) -> DataFrame:
    @F.arrow_udf(DoubleType())
    def difference(url: pa.Array) -> pa.Array:
        return pa.array(model.difference(url))

    return urls.withColumn("difference", difference("url"))


def filter_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Judge every ``url``: by the longest fitting rule, or else by the model that the rules' verdicts trained.

    Returns ``page_id, host, path, rule, verdict, difference``.  A NULL or empty
    URL has no evidence (difference 0).  Without examples of both verdicts the
    threshold is 0.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn(
        "match", matching_rule(F.col("host"), F.col("path"), rules))
    model = train(judged.filter("match is not null").select("url", (F.col("match.verdict") == "allow").alias("accepted")))
    by_model = F.when(F.col("difference") >= model.threshold, "allow").otherwise("block")
    return with_difference(judged, model).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_model).alias("verdict"), "difference")
