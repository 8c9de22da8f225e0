"""Connected components of a link table of any size, by randomised contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``); nodes that links connect share a root.

    Each round points every node at the neighbour, or itself, that comes first
    in a fresh random order, and contracts the links accordingly.  A constant
    share of the nodes disappears each round, whatever the graph's shape, and
    one node with very many links is only ever a sum or a splittable join.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    roots = None
    for turn in range(1000):
        if links.isEmpty():
            break
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first_in_order = F.struct(F.xxhash64(F.lit(turn), F.col("b")), F.col("b").alias("node"))
        own = F.struct(F.xxhash64(F.lit(turn), F.col("a")), F.col("a").alias("node"))
        first = stored(both.groupBy("a").agg(F.least(F.min(first_in_order), own)["node"].alias("to"))
                       .withColumnRenamed("a", "node"), "contraction")
        if roots is None:
            roots = first.withColumnRenamed("to", "root")
        else:
            moved = roots.join(first.withColumnRenamed("node", "root"), "root", "left")
            roots = moved.select("node", F.coalesce("to", "root").alias("root"))
        ends = links.join(first.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
        ends = ends.join(first.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
        links = stored(ends.filter("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        roots = stored(roots, "roots")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Root of each of ``n`` nodes under the links ``a[i] - b[i]``, within one task."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new
