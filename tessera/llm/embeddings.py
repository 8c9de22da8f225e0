"""Find near-duplicate vectors with 8-bit products and a rigorous error bound.

Vectors of one label are dealt into tiles.  For every pair of tiles, the
products of the vectors rounded to 8 bits estimate all cosines at once.  Each
vector's rounding error is known, so the estimate plus its bound rules out
nearly all pairs; only the others are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components, local_roots
from tessera.llm.tables import stored

TILE = 2048
_TILES = "label int, dim int, tile int, ids binary, copies binary, vectors binary"


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers (held as float32, in which their products are exact), scale, error and length."""
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    q = np.rint(unit / scale)
    return q.astype(np.float32), scale[:, 0], np.linalg.norm(unit - q * scale, axis=1), np.linalg.norm(q * scale, axis=1)


def near_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with a cosine of at least ``threshold``.

    With x = x' + e and y = y' + f, the product xy differs from x'y' by at most |x'||f| + |e||y|.
    """
    qx, sx, ex, lx = quantised(x)
    qy, sy, ey, _ = quantised(y)
    rows, cols = [], []
    for i in range(0, len(x), 256):
        part = slice(i, i + 256)
        estimate = (qx[part] @ qy.T) * sx[part, None] * sy
        a, b = np.nonzero(estimate + lx[part, None] * ey + ex[part, None] + 1e-9 >= threshold)
        for j in range(0, len(a), 1 << 15):
            p, q = a[j:j + (1 << 15)] + i, b[j:j + (1 << 15)]
            u, v = x[p], y[q]
            cosine = (u * v).sum(axis=1) / np.sqrt((u * u).sum(axis=1) * (v * v).sum(axis=1))
            rows.append(p[cosine >= threshold])
            cols.append(q[cosine >= threshold])
    return np.concatenate([np.empty(0, np.int64), *rows]), np.concatenate([np.empty(0, np.int64), *cols])


def _pack(key: tuple, group: pa.Table) -> pa.Table:
    """One row per tile: ids, copies and vectors as bytes."""
    label, dim, tile = (k.as_py() for k in key)
    values = group.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return pa.table({
        "label": pa.array([label], pa.int32()), "dim": pa.array([dim], pa.int32()), "tile": pa.array([tile], pa.int32()),
        "ids": [group.column("vec_id").to_numpy().astype(np.int64).tobytes()],
        "copies": [group.column("copies").to_numpy().astype(np.int64).tobytes()], "vectors": [values.tobytes()]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``threshold`` and group them.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; returns ``vec_id,
    n_links, component_id, kept`` for each row.  A vector that is NULL, zero or
    has a NULL or non-finite component, or has no label, links with nothing,
    and so do vectors of different length.  Equal vectors are compared once
    and counted as often as they occur.
    """
    given = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    valid = given.filter(usable)
    distinct = stored(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    sized = distinct.withColumn("dim", F.size("vector"))
    tiles = sized.groupBy("label", "dim").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    dealt = sized.join(tiles, ["label", "dim"]).withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    packed = stored(dealt.groupBy("label", "dim", "tile").applyInArrow(_pack, _TILES), "tiles")
    others = packed.select("label", "dim", F.col("tile").alias("other"), F.col("ids").alias("other_ids"),
                           F.col("copies").alias("other_copies"), F.col("vectors").alias("other_vectors"))
    pairs = (packed.join(tiles, ["label", "dim"])
             .withColumn("other", F.explode(F.sequence(F.col("tile"), F.col("tiles") - 1))).drop("tiles")
             .join(others, ["label", "dim", "other"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                ids, other_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["other_ids"], np.int64)
                copies, other_copies = np.frombuffer(row["copies"], np.int64), np.frombuffer(row["other_copies"], np.int64)
                x = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1)
                y = np.frombuffer(row["other_vectors"], np.float64).reshape(len(other_ids), -1)
                a, b = near_pairs(x, y, threshold)
                if row["tile"] == row["other"]:
                    a, b = a[a < b], b[a < b]
                    n, nodes = len(ids), ids
                else:
                    b = b + len(ids)
                    n, nodes, copies = len(ids) + len(other_ids), np.concatenate([ids, other_ids]), np.concatenate([copies, other_copies])
                counts = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
                linked = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(nodes[local_roots(a, b, n)[linked]]), pa.array(counts[linked].astype(np.int64))],
                    ["a", "b", "n"])

    found = stored(pairs.select("tile", "other", "ids", "copies", "vectors", "other_ids", "other_copies", "other_vectors")
                   .repartition(F.col("tile"), F.col("other"), F.xxhash64("ids")).mapInArrow(compare, "a long, b long, n long"), "vector-links")
    roots = components(found)
    least = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    groups = roots.join(least, "root").select(F.col("node").alias("vec_id"), "component_id")
    links = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("linked"))
    classes = (distinct.join(links, "vec_id", "left").join(groups, "vec_id", "left")
               .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "vec_id").alias("component_id")))
    known = valid.join(classes, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = given.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionAll(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
