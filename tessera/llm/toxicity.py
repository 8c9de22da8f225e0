"""Score texts for toxicity with two class-conditional Kneser-Ney models.

One model describes toxic texts, the other ordinary ones.  Each word counts by
the documents it occurs in; an absolute discount is taken from every count and
handed to a backoff distribution that both classes share, so a word too rare
to tell the classes apart gets the same backoff in both and says nothing.  A
text's evidence is the length-normalised log-likelihood difference over its
strongest few words, because a long text is toxic by a few expressions, not
by its average word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.llm.tables import stored
from tessera.llm.words import words

DISCOUNT = 6.0
STRONGEST = 2


class ToxicityModel(NamedTuple):
    """Sorted word hashes with their log-likelihood difference, and the rest's; ``score`` is 0.5 at ``threshold``."""

    hashes: np.ndarray
    differences: np.ndarray
    otherwise: float
    threshold: float = 0.0
    slope: float = 2.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Mean difference of each text's strongest words; the threshold's far side for texts without words."""
        parts = [np.empty(0)]
        for found in words(texts):
            count = np.diff(found.bounds)
            value = np.full(len(found.hashes), self.otherwise)
            if len(self.hashes):
                at = np.minimum(np.searchsorted(self.hashes, found.hashes), len(self.hashes) - 1)
                value = np.where(self.hashes[at] == found.hashes, self.differences[at], self.otherwise)
            best = np.zeros(len(count))
            starts, some = found.bounds[:-1], count > 0
            for _ in range(STRONGEST):
                if not some.any():
                    break
                most = np.maximum.reduceat(value, starts[some])
                best[some] += np.maximum(most, self.otherwise)
                row_most = np.repeat(most, count[some])
                first = np.flatnonzero(value == row_most)
                row = np.repeat(np.arange(some.sum()), count[some])[first]
                value[first[np.unique(row, return_index=True)[1]]] = -np.inf
            best[~some] = STRONGEST * min(self.otherwise, -10.0)
            parts.append(best / STRONGEST)
        return np.concatenate(parts)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(-self.slope * (self.evidence(texts) - self.threshold), -60, 60)))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every batch: in how many documents of either class each word occurs."""
    for batch in batches:
        toxic = np.asarray(batch.column("toxic"))
        for found in words(batch.column("text")):
            row = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
            order = np.lexsort((row, found.hashes))
            h, r = found.hashes[order], row[order]
            new = np.concatenate([[True], (h[1:] != h[:-1]) | (r[1:] != r[:-1])])[:len(h)]
            h, t = h[new], toxic[found.first + r[new]]
            starts = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])[:len(h)])
            if len(h):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h[starts].view(np.int64)), pa.array(np.add.reduceat((t == 0).astype(np.int64), starts)),
                     pa.array(np.add.reduceat((t == 1).astype(np.int64), starts))], ["word", "ordinary", "toxic"])


def with_labels(docs: DataFrame, labels: DataFrame, most: int = 200_000) -> DataFrame:
    """Texts of ``docs`` with the labels that training uses: all, or about ``most`` of them, chosen by hash.

    The bound lets every executor hold the labels, so the texts stay where they
    are.  Repeated or missing ids are fine: each labelled row counts.
    """
    labels = labels.select("doc_id", "toxic").filter("toxic is not null")
    share = int(min(1.0, most / max(1, labels.count())) * (1 << 20))
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def train(labelled: DataFrame, capacity: int = 1 << 18) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of all rows; rows without a label are left out.

    Counting runs on the cluster over every labelled text.  The driver gets the
    sums and at most ``capacity`` words, the most frequent ones; all others count
    as rare.  Without texts of both classes, every text scores below 0.5.
    """
    labelled = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    counts = stored(labelled.mapInArrow(_document_counts, "word long, ordinary long, toxic long")
                    .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "word-counts")
    common = (counts.filter((F.col("ordinary") > DISCOUNT) | (F.col("toxic") > DISCOUNT))
              .orderBy(F.desc(F.col("ordinary") + F.col("toxic")), "word").limit(capacity).toPandas())
    total = counts.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("double").alias(n) for n, x in {
        "words": F.lit(1), "ordinary": F.col("ordinary"), "toxic": F.col("toxic"),
        "cut_ordinary": F.least("ordinary", F.lit(DISCOUNT)), "cut_toxic": F.least("toxic", F.lit(DISCOUNT))}.items()]).first()
    if not total["ordinary"] or not total["toxic"]:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0, threshold=1.0)
    shared = (common.ordinary + common.toxic + 0.5) / (total["ordinary"] + total["toxic"] + 0.5 * total["words"])

    def log_share(kind: str) -> np.ndarray:
        kept = np.maximum(common[kind] - DISCOUNT, 0)
        return np.log((kept + total[f"cut_{kind}"] * shared) / total[kind])

    rare = math.log(total["cut_toxic"] / total["toxic"]) - math.log(total["cut_ordinary"] / total["ordinary"])
    hashes, difference = common.word.to_numpy(np.int64).view(np.uint64), (log_share("toxic") - log_share("ordinary")).to_numpy()
    order = np.argsort(hashes)
    return calibrate(ToxicityModel(hashes[order], difference[order], rare), labelled)


def calibrate(model: ToxicityModel, labelled: DataFrame) -> ToxicityModel:
    """Put the threshold where it errs least on the labelled texts, in the middle if that is a range."""
    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.rint(np.clip(model.evidence(batch.column("text")), -20, 20) * 50).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("toxic")], ["step", "toxic"])

    rows = labelled.mapInArrow(evidence, "step long, toxic int").groupBy("step", "toxic").count().collect()
    seen = np.zeros((2, 2003))
    for r in rows:
        seen[r["toxic"], r["step"] + 1001] += r["count"]
    missed = np.cumsum(seen[1]) - seen[1]
    false = seen[0].sum() - (np.cumsum(seen[0]) - seen[0])
    errors = missed + false
    best = np.flatnonzero(errors == errors.min())
    return model._replace(threshold=float((best[0] + best[-1]) / 2 - 1001 - 0.5) / 50)


def score_texts(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the probability-like score (0 to 1, higher: more likely toxic) of ``text``; NULL and empty texts score near 0."""
    @F.arrow_udf(DoubleType())
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text))

    return docs.withColumn(name, score("text"))
