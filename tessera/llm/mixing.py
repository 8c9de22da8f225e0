"""Mix sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times.  The
expected copies are summed up along the documents, ordered by size, from one
random offset per source; a document is emitted once for every whole number
that the sum crosses.  Because neighbours in the order are of like size, the
words taken come within about one long document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import may_be_in, stored, with_position


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                   most: float) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources, in code point order and NULL last, take the ``weights`` in turn and
    divide ``share`` times all words by them.  No source gives more than
    ``most`` times its own words; what it can't give goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, targets = share * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in names if s in free)
        full = [s for s in names if s in free and unit * weight[s] > most * sizes[s]]
        for s in full:
            targets[s] = most * float(sizes[s])
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        left -= sum(targets[s] for s in full)
        free -= set(full)
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                seed: int = 11) -> DataFrame:
    """How often each document goes into the mix.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and ``row`` (anything
    that travels with the document).  Adds ``source_size``, ``target`` (of the
    source) and ``copies``.  Only one row per source reaches the driver.  The
    result depends on the documents and ``seed`` alone, not on the partitioning.
    An empty table gives an empty mix; documents without words have copies too,
    but add no words.
    """
    spark = docs.sparkSession
    sizes = {r["source"]: r["size"] for r in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    table = spark.createDataFrame([(s, sizes[s], float(t), t / sizes[s] if sizes[s] else 0.0) for s, t in targets.items()],
                                  "mixed string, source_size long, target double, rate double")
    ordered = with_position(docs, "source", ["size", "doc_id"], "position")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1 << 30)) / float(1 << 30)
    crossed = [F.floor(offset + (F.col("position") + k) * F.col("rate")) for k in (0, 1)]
    return (ordered.join(table, F.col("source").eqNullSafe(F.col("mixed")))
            .withColumn("copies", (crossed[1] - crossed[0]).cast("long")).drop("mixed", "rate", "position"))


def mixed_documents(docs: DataFrame, size: Column) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` says, given its ``size`` in words.

    Documents of one source have one of two numbers of copies.  Two maps of
    fixed size tell which, so most texts stay where they are.  Only those that
    both maps may hold, among them those of a repeated ``doc_id`` with different
    numbers, are joined with their own number.
    """
    copies = stored(mix_sources(docs.select("doc_id", "source", size.alias("size"))).select("doc_id", "source", "size", "copies"), "copies")
    least = F.broadcast(copies.groupBy(F.col("source").alias("mixed")).agg(F.min("copies").alias("least")))
    of_source = F.col("source").eqNullSafe(F.col("mixed"))
    extra, key = F.col("copies") - F.col("least"), F.xxhash64("doc_id", "source")
    numbers = copies.join(least, of_source)
    more, fewer = [may_be_in(key, numbers.filter(rows).select(key.alias("key"))) for rows in (extra > 0, extra != 1)]

    def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
        """Rows that both maps may hold, each with its ``turn`` among those alike."""
        alike = F.struct("doc_id", "source", "size").alias("alike")
        return with_position(rows.filter(more & fewer).select(alike, *order, *[c for c in rows.columns if c == "row"]), "alike", order, "turn")

    texts = docs.select("doc_id", "source", size.alias("size"), F.struct("*").alias("row"))
    sure = texts.filter(~(more & fewer)).join(least, of_source).select("row", (F.col("least") + more.cast("long")).alias("copies"))
    moved = numbered(texts, []).join(numbered(copies, ["copies"]), ["alike", "turn"]).select("row", "copies")
    repeated = sure.unionAll(moved).filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select(*[F.col("row")[c].alias(c) for c in docs.columns])
