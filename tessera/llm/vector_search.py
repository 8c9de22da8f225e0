"""Exact search for the highest inner products, with most candidates ruled out by a table of pivot distances.

The distance of every vector to some pivots is known beforehand.  By the
triangle inequality, two vectors are at least as far apart as their distances
to any one pivot differ; the largest difference over all pivots bounds their
distance from below and so their product from above.  Candidates are evaluated
from the highest bound down, until the next bound is below the worst result
kept.  Vectors nearest to the same pivot form a cell, and whole cells go the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

PIVOTS = 48
# Pivots are chosen among so many vectors.  They decide how much is ruled out, never what is found.
SAMPLE = 2048
TILE = 2048
QUERIES = 1024
STEP = 128
_TILES = "cell int, tile int, ids binary, vectors binary"


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros, which add nothing to a product."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _same_width(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(x.shape[1], y.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, y))


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    x, pivots = _same_width(x, pivots)
    squares = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * (x @ pivots.T)
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(x: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows, each as far as possible from those before it."""
    chosen = x[:1]
    away = distances(x, chosen)[:, 0]
    while len(chosen) < n and away.max(initial=0) > 0:
        chosen = np.vstack([chosen, x[[np.argmax(away)]]])
        away = np.minimum(away, distances(x, chosen[-1:])[:, 0])
    return chosen


def highest_products(squares: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """The most that a product can be, from the sum of both squared lengths and the least distance; rounding is allowed for."""
    return (squares - apart * apart) / 2 + 1 + 1e-9 * squares


def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact products of rows of integers with ``y``; those that no long holds become the nearest long."""
    if np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * max(1, len(y)) < 2**53:
        return (x @ y).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(row, y)) for row in x]
    return np.array([min(max(v, -2**63), 2**63 - 1) for v in whole], np.int64)


def best_of(query: int, q: np.ndarray, least: int, ids: np.ndarray, x: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best rows of ``x`` for one query with a score of at least ``least``, best first, ties to smaller ids."""
    order = np.argsort(-bound)
    found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    for i in range(0, len(order), STEP):
        if bound[order[i]] < (scores[k - 1] if len(scores) == k else least):
            break
        part = order[i:i + STEP]
        part = part[ids[part] != query]
        new = products(x[part], q)
        found, scores = np.concatenate([found, ids[part][new >= least]]), np.concatenate([scores, new[new >= least]])
        best = np.lexsort((found, -scores))[:k]
        found, scores = found[best], scores[best]
    return found, scores


def _pack(key: tuple, group: pa.Table) -> pa.Table:
    """One row per tile: ids and vectors as bytes."""
    x = _matrix(group.column("vector").combine_chunks())
    small = np.abs(x).max(initial=0) < 2**15
    return pa.table({"cell": pa.array([key[0].as_py()], pa.int32()), "tile": pa.array([key[1].as_py()], pa.int32()),
                     "ids": [group.column("vec_id").to_numpy().astype(np.int64).tobytes()],
                     "vectors": [(b"s" if small else b"d") + x.astype(np.int16 if small else np.float64).tobytes()]})


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(ids, np.int64)
    values = np.frombuffer(vectors[1:], np.int16 if vectors[:1] == b"s" else np.float64)
    return rows, values.reshape(len(rows), -1).astype(np.float64)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For every vector chosen by the column ``is_query``: the ``k`` others with the highest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns matter only to
    ``is_query``.  Components become integers, ``floor(scale * component)``, so
    products are exact.  Returns ``query_id, rank, vec_id, score``, ranks from 1,
    ties to the smaller id; with fewer than ``k`` others, all of them.

    Vectors that are NULL, or hold a NULL or a component that isn't finite (once
    scaled), take no part.  Shorter vectors count as ending in zeros, so an
    empty one scores 0 with all.  Rows with the id of a query aren't its
    results; repeated ids are found as often as they occur.
    """
    spark = vectors.sparkSession
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * F.lit(float(scale)))
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    valid = given.filter(F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    pivots = choose_pivots(np.floor(_matrix(sample.column("vector").combine_chunks())), PIVOTS) if sample.num_rows else np.zeros((1, 0))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            x = np.floor(_matrix(batch.column("vector")))
            cells = np.argmin(distances(x, pivots), axis=1) if len(x) else np.empty(0, np.int64)
            flat = pa.array(x[np.arange(x.shape[1]) < sizes[:, None]])
            edges = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.ListArray.from_arrays(edges, flat), batch.column("asks"), pa.array(cells, pa.int32())],
                                             ["vec_id", "vector", "asks", "cell"])

    placed = stored(valid.mapInArrow(place, "vec_id long, vector array<double>, asks boolean, cell int"), "vectors")
    # One row per pivot.
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    tiles = stored(placed.join(F.broadcast(sizes), "cell").withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
                   .groupBy("cell", "tile").applyInArrow(_pack, _TILES), "tiles")

    def extent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nearest and farthest vector of each tile from every pivot; the last entry is for the squared length."""
        for batch in batches:
            for cell, ids, packed in zip(*(batch.column(c).to_pylist() for c in ("cell", "ids", "vectors"))):
                x = _unpack(ids, packed)[1]
                table = np.hstack([distances(x, pivots), (x * x).sum(axis=1)[:, None]])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(table.shape[1], cell), pa.int32()), pa.array(np.arange(table.shape[1]), pa.int32()),
                                                  pa.array(table.min(axis=0)), pa.array(table.max(axis=0))], ["cell", "pivot", "low", "high"])

    # At most pivots x (pivots + 1) rows.
    ranges = (tiles.mapInArrow(extent, "cell int, pivot int, low double, high double").groupBy("cell", "pivot")
              .agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("cell", "pivot").toArrow())
    cells = ranges["cell"].to_numpy()[::len(pivots) + 1]
    low, high = (ranges[c].to_numpy().reshape(-1, len(pivots) + 1) for c in ("low", "high"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each query to the cells that may hold one of its results; at first, to its own cell."""
        for batch in batches:
            ids, x = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            least, own = batch.column("least"), batch.column("cell").to_numpy()
            for i in range(0, len(ids), QUERIES):
                part = slice(i, i + QUERIES)
                bar = least[part].fill_null(-2**63).to_numpy()
                away = distances(x[part], pivots)
                for c, cell in enumerate(cells):
                    apart = np.maximum(low[c, :-1] - away, away - high[c, :-1]).max(axis=1, initial=0)
                    bound = highest_products((x[part] ** 2).sum(axis=1) + high[c, -1], apart)
                    going = own[part] == cell if least.null_count == len(least) else ~(bound < bar)
                    if going.any():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([cell], pa.int32()), pa.array([ids[part][going].tobytes()]), pa.array([b"d" + x[part][going].tobytes()]),
                             pa.array([bar[going].tobytes()])], ["cell", "asking", "sought", "least"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("ids", "vectors", "asking", "sought", "least"))):
                packed_ids, packed, asking, sought, bars = (v.as_py() for v in row)
                (ids, x), (queries, q) = _unpack(packed_ids, packed), _unpack(asking, sought)
                x, q = _same_width(x, q)
                table, away = distances(x, pivots), distances(q, pivots)
                squares, results = (x * x).sum(axis=1), []
                for i, (query, least) in enumerate(zip(queries, np.frombuffer(bars, np.int64))):
                    bound = highest_products(squares + q[i] @ q[i], np.abs(table - away[i]).max(axis=1, initial=0))
                    results.append(best_of(query, q[i], least, ids, x, np.where(np.isnan(bound), np.inf, bound), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(queries, [len(f) for f, _ in results])), pa.array(np.concatenate([f for f, _ in results])),
                     pa.array(np.concatenate([s for _, s in results]))], ["query_id", "vec_id", "score"])

    def evaluate(queries: DataFrame, last_tile: Column) -> DataFrame:
        sent = queries.select("vec_id", "vector", "cell", "least").mapInArrow(route, "cell int, asking binary, sought binary, least binary")
        dealt = sent.join(F.broadcast(sizes), "cell").withColumn("tile", F.explode(F.sequence(F.lit(0), last_tile)))
        found = dealt.join(tiles, ["cell", "tile"]).select("ids", "vectors", "asking", "sought", "least").mapInArrow(search, "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    queries = placed.filter("asks")
    near = evaluate(queries.withColumn("least", F.lit(None).cast("long")), F.lit(0))
    bars = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    # A query without k results yet must be sent everywhere.
    known = stored(queries.join(bars, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(-2**63))), "queries")
    return evaluate(known, F.col("tiles") - 1).select("query_id", "rank", "vec_id", "score")
