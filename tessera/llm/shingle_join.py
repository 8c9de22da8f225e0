"""Link documents by the Jaccard similarity of their word shingles, without losing a link.

Similar sets differ in few shingles, so they share one of each other's first
few in any fixed order; with the rarest first, sharing one is telling.  That
brings all candidates together, in clusters.  In a large corpus long texts share
rare shingles by chance, so clusters too large for one task are divided by whole
groups of shingles, of which similar sets have one in common.  There, shingles are hashed into
groups, and a set becomes a point whose coordinates are its numbers of
shingles per group.  The points are packed into the leaves of an R-tree.  The
summed minima of two leaves' largest coordinates bound every overlap between
them; pairs of leaves that can't reach the similarity are dropped, and for the
others all overlaps are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import components, local_roots
from tessera.llm.tables import stored, with_position
from tessera.llm.words import Words, mix, ranked_shingles, words

COORDINATES = 32
LEAF_SETS, LEAF_SHINGLES = 1024, 1 << 19
#: Entries of the table of word frequencies, whatever the size of the vocabulary.
SLOTS = 1 << 22
KEYS_AT_ONCE = 1 << 21
_CENTRE_SALT = np.uint64(0xA0761D6478BD642F)


def word_levels(docs: DataFrame) -> np.ndarray:
    """How frequent words are over all ``docs``: eight levels to a doubling, by hash.

    Words may share an entry, and are then taken for more frequent than they
    are.  The levels only order the shingles and never change a result.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for found in words(batch.column("text")):
                np.add.at(total, (found.hashes & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    def packed(key: tuple, group: pa.Table) -> pa.Table:
        part = np.zeros(SLOTS // 64, np.uint8)
        level = np.minimum(np.rint(8 * np.log2(group.column("n").to_numpy() + 1.0)), 255)
        part[group.column("slot").to_numpy() % len(part)] = level.astype(np.uint8)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "levels": [part.tobytes()]})

    sums = docs.select("text").mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    parts = sums.groupBy(F.floor(F.col("slot") / (SLOTS // 64)).alias("part")).applyInArrow(packed, "part long, levels binary").collect()
    levels = np.zeros((64, SLOTS // 64), np.uint8)
    for part in parts:
        levels[part["part"]] = np.frombuffer(part["levels"], np.uint8)
    return levels.ravel()


def shingle_sets(found: Words, n: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row, the rarest first, the rows' bounds, and a hash of each whole set."""
    hashes, at, level = ranked_shingles(found, n, levels)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort(((level.astype(np.uint64) << np.uint64(56)) | (hashes >> np.uint64(8)), row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[new], row[new]
    at = np.searchsorted(row, np.arange(len(at)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return hashes, at, mix(sums[at[1:]] - sums[at[:-1]]).view(np.int64)


def first_shingles(hashes: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles, and their rows, of which two sets with the given similarity share one at least.

    Sets of which one has ``m`` shingles share ``m * percent / 100`` of these or
    more; so they can't all come after the first ``m`` less that many, plus one.
    """
    size = np.diff(at)
    most = np.minimum(size, size - -(-size * percent // 100) + 1)
    row = np.repeat(np.arange(len(size)), most)
    return hashes[at[row] + np.arange(len(row)) - np.repeat(np.cumsum(most) - most, most)], row


def shingle_groups(hashes: np.ndarray, at: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of whole groups of shingles, and their rows, of which two sets with the given similarity share one at least.

    Shingles are dealt by hash into more groups than similar sets can differ
    in, so one group is equal in both.  How many that are depends on the size:
    each set is dealt out for its own level of sizes and the next, as similar
    sets are no further apart.  Unlike single shingles, groups are hardly ever
    equal by chance.  Empty ones count only if a set has too few others.
    """
    size = np.diff(at)
    edges = [1, 2]
    while edges[-2] <= size.max(initial=0):
        edges.append(max(edges[-1] + 1, (edges[-1] - 1) * 100 // percent + 1))
    largest = np.array(edges[1:]) - 1
    keys, rows = [], []
    own = np.searchsorted(edges, size, "right") - 1
    row = np.repeat(np.arange(len(size)), size)
    for level in (own, own + 1):
        differ = 2 * largest[level] * (100 - percent) // (100 + percent)
        groups = np.where(size > 0, (differ + 1) * 9 // 8 + 1, 0)
        first = np.cumsum(groups) - groups
        place = first[row] + (hashes % groups[row].astype(np.uint64)).astype(np.int64)
        sums, filled = np.zeros(groups.sum(), np.uint64), np.zeros(groups.sum(), bool)
        np.add.at(sums, place, mix(hashes))
        filled[place] = True
        of = np.repeat(np.arange(len(size)), groups)
        few = np.bincount(of, filled, len(size)) <= differ
        number = np.arange(len(of)) - first[of] + (level[of] << 32)
        taken = filled | few[of]
        keys.append(mix(sums ^ mix(number.astype(np.uint64) + np.uint64(1)))[taken])
        rows.append(of[taken])
    return np.concatenate(keys), np.concatenate(rows)


def _runs(keys: np.ndarray, sets: np.ndarray, sizes: np.ndarray, percent: int) -> pa.RecordBatch:
    """One row for all members of a key whose sizes follow each other closely enough to be alike.

    A key of its own ties the others to the first.  So a key that very many
    documents share leaves a task only a few times.
    """
    order = np.lexsort((sizes, keys))
    keys, sets, sizes = keys[order], sets[order], sizes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (100 * sizes[:-1] < percent * sizes[1:])
    first, last = np.flatnonzero(new), np.concatenate([np.flatnonzero(new)[1:], [len(keys)]]) - 1
    centre = sets[first][np.cumsum(new) - 1]
    tied = np.unique(np.stack([centre, sets], axis=1)[centre != sets], axis=0)
    centres = np.unique(tied[:, 0])
    ties = mix(np.concatenate([tied[:, 0], centres]).view(np.uint64) ^ _CENTRE_SALT)
    none = np.zeros(len(ties), np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([keys[first], ties]).view(np.int64)), pa.array(np.concatenate([sets[first], tied[:, 1], centres])),
        pa.array(np.concatenate([sizes[first], none]), pa.int32()), pa.array(np.concatenate([sizes[last], none]), pa.int32())],
        ["key", "set", "least", "largest"])


def _candidates(runs: DataFrame, percent: int) -> DataFrame:
    """Links within each key between runs that meet in size; each goes to the run before."""
    ordered = Window.partitionBy("key").orderBy("least", "set")
    before = F.max("largest").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    linked = runs.select(F.col("set").alias("a"), F.lag("set").over(ordered).alias("b"), "least", before.alias("before"))
    return linked.filter(F.col("before") * 100 >= F.col("least") * percent).select("a", "b")


def overlaps(x: np.ndarray, x_sizes: np.ndarray, y: np.ndarray, y_sizes: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """How many of the ``shared`` shingles each set of ``x`` has in common with each of ``y``, as products of incidence matrices."""
    places = []
    for hashes, sizes in ((x, x_sizes), (y, y_sizes)):
        at = np.minimum(np.searchsorted(shared, hashes), max(len(shared) - 1, 0))
        known = shared[at] == hashes if len(shared) else np.zeros(len(hashes), bool)
        order = np.argsort(at[known], kind="stable")
        places.append((at[known][order], np.repeat(np.arange(len(sizes)), sizes)[known][order]))
    total = np.zeros((len(x_sizes), len(y_sizes)), np.float32)
    for low in range(0, len(shared), 4096):
        sides = []
        for (at, row), sizes in zip(places, (x_sizes, y_sizes)):
            i, j = np.searchsorted(at, (low, low + 4096))
            matrix = np.zeros((len(sizes), min(4096, len(shared) - low)), np.float32)
            matrix[row[i:j], at[i:j] - low] = 1
            sides.append(matrix)
        total += sides[0] @ sides[1].T
    return total.astype(np.int64)


def _packer(percent: int):
    def pack(key: tuple, group: pa.Table) -> pa.Table:
        """One row per leaf: the links inside it, the box that holds its points, and the sets if there are more leaves."""
        cluster, alone, band, leaf = (k.as_py() for k in key)
        sets, first = np.unique(group.column("set").to_numpy(), return_index=True)
        group = group.take(pa.array(first)).combine_chunks()
        sizes = group.column("n").to_numpy().astype(np.int64)
        hashes = np.frombuffer(b"".join(group.column("shingles").to_pylist()), np.uint64)
        known, times = np.unique(hashes, return_counts=True)
        common = overlaps(hashes, sizes, hashes, sizes, known[times > 1])
        a, b = np.nonzero(common * (100 + percent) >= (sizes[:, None] + sizes) * percent)
        root = sets[local_roots(a, b, len(sets))]
        row = np.repeat(np.arange(len(sizes)), sizes)
        points = np.bincount(row * COORDINATES + (hashes >> np.uint64(59)).astype(np.int64), minlength=len(sizes) * COORDINATES)
        content = [b""] * 3 if alone else [sets.tobytes(), sizes.tobytes(), hashes.tobytes()]
        return pa.table({
            "cluster": pa.array([cluster], pa.int64()), "band": pa.array([band], pa.int32()), "leaf": pa.array([leaf], pa.int64()),
            "alone": [alone], "least": pa.array([sizes.min()], pa.int64()), "largest": pa.array([sizes.max()], pa.int64()),
            "most": pa.array([points.reshape(-1, COORDINATES).max(axis=0).tolist()], pa.list_(pa.int64())),
            "a": pa.array([sets[root != sets].tolist()], pa.list_(pa.int64())), "b": pa.array([root[root != sets].tolist()], pa.list_(pa.int64())),
            "sets": [content[0]], "sizes": [content[1]], "hashes": [content[2]]})

    return pack


ENTRIES = 1 << 25


def _chosen_ids(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has every ``doc_id`` of ``ids``, and by chance a few others."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ENTRIES))
    set_bits = (ids.select(slot.alias("slot")).selectExpr("slot div 64 as word", "shiftleft(1L, cast(slot % 64 as int)) as bit")
                .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    bits = np.zeros(ENTRIES // 64, np.int64)
    bits[set_bits.word.to_numpy(np.int64)] = set_bits.bits.to_numpy(np.int64)
    return bits


def _only(batch: pa.RecordBatch, chosen: np.ndarray) -> pa.RecordBatch:
    slot = batch.column("slot").to_numpy()
    return batch.filter(pa.array((chosen[slot // 64] >> (slot % 64)) & 1 == 1))


def _with_slots(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(ENTRIES)).alias("slot"))


def _clusters(docs: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]], n: int, percent: int,
              levels: np.ndarray, chosen: np.ndarray | None = None) -> DataFrame:
    """``node, root`` of the sets that common keys tie together, directly or through others."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for found in words((batch if chosen is None else _only(batch, chosen)).column("text")):
                hashes, at, own = shingle_sets(found, n, levels)
                key, row = keys_of(hashes, at, percent)
                waiting.append((key, own[row], np.diff(at)[row]))
                if sum(len(w[0]) for w in waiting) >= KEYS_AT_ONCE:
                    yield _runs(*map(np.concatenate, zip(*waiting)), percent)
                    waiting = []
        if waiting:
            yield _runs(*map(np.concatenate, zip(*waiting)), percent)

    texts = docs.select("text") if chosen is None else _with_slots(docs).select("text", "slot")
    return components(_candidates(texts.mapInArrow(keyed, "key long, set long, least int, largest int"), percent))


def _fits_one_leaf() -> Column:
    return (F.count(F.lit(1)) <= LEAF_SETS) & (F.sum("n") <= LEAF_SHINGLES)


def _divided(docs: DataFrame, distinct: DataFrame, clusters: DataFrame, n: int, percent: int, levels: np.ndarray) -> DataFrame:
    """``clusters``, with those too large for one leaf divided by the groups of shingles that their sets share."""
    members = clusters.join(distinct.withColumnRenamed("set", "node"), "node")
    fits = members.groupBy("root").agg(_fits_one_leaf().alias("fits"))
    members = stored(members.join(fits, "root").select("node", "root", "doc_id", "fits"), "clusters")
    large = members.filter("not fits")
    if large.isEmpty():
        return clusters
    parts = _clusters(docs, shingle_groups, n, percent, levels, _chosen_ids(large))
    return members.filter("fits").select("node", "root").unionAll(large.select("node").join(parts, "node").select("node", "root"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` has ``doc_id`` and ``text``; returns ``doc_id, n_shingles,
    component_id`` for each row, the last being the smallest ``doc_id`` that
    links reach.  A text of fewer than ``n`` words is one shingle; one without
    words, or NULL, has none and stays alone.  Equal sets count as one until
    the end, so copies cost nothing, and every group may hold any share of all
    documents.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = word_levels(docs)

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text")):
                _, at, sets = shingle_sets(found, n, levels)
                ids = batch.column("doc_id").slice(found.first, len(sets))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(at)), pa.array(sets)], ["doc_id", "n_shingles", "set"])

    signed = stored(docs.mapInArrow(signatures, "doc_id long, n_shingles long, set long"), "shingle-sets")
    distinct = signed.filter("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
    clusters = _divided(docs, distinct, _clusters(docs, first_shingles, n, percent, levels), n, percent, levels)
    found = _linked(docs, distinct, clusters, n, percent, levels)
    roots = components(found)
    classes = distinct.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    least = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.select("set", "root").join(least, "root").select("set", "component_id")
    linked = signed.filter("n_shingles > 0").join(classes, "set").select("doc_id", "n_shingles", "component_id")
    return linked.unionAll(signed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _linked(docs: DataFrame, distinct: DataFrame, clusters: DataFrame, n: int, percent: int,
            levels: np.ndarray) -> DataFrame:
    """Links between the sets of each cluster, as a spanning forest for every leaf and pair of leaves."""
    members = clusters.select(F.col("node").alias("set"), F.col("root").alias("cluster")).join(distinct, "set")
    totals = members.groupBy("cluster").agg(_fits_one_leaf().alias("alone"))
    band = F.when(F.col("alone"), 0).otherwise(F.floor(F.log(F.col("n").cast("double")) / float(np.log(1.5)))).cast("int")
    members = members.join(totals, "cluster").withColumn("band", band).withColumn("part", F.struct("cluster", "band"))
    placed = with_position(members, "part", ["n", "set"], "position")
    per_leaf = F.greatest(F.lit(1), F.least(F.lit(LEAF_SETS), (LEAF_SHINGLES / F.pow(F.lit(1.5), F.col("band") + 1)).cast("int")))
    leaf = F.when(F.col("alone"), 0).otherwise(F.floor(F.col("position") / per_leaf)).cast("long")
    placed = stored(placed.select("doc_id", "set", "cluster", "alone", "band", leaf.alias("leaf")), "cluster-members")
    chosen = _chosen_ids(placed)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _only(batch, chosen)
            for found in words(batch.column("text")):
                hashes, at, own = shingle_sets(found, n, levels)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(found.first, len(own)), pa.array(own), pa.array(np.diff(at)),
                     pa.array([hashes[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())], ["doc_id", "set", "n", "shingles"])

    points = _with_slots(docs).mapInArrow(candidates, "doc_id long, set long, n long, shingles binary").join(placed, ["doc_id", "set"])
    leaves = stored(points.select("cluster", "alone", "band", "leaf", "set", "n", "shingles").groupBy("cluster", "alone", "band", "leaf").applyInArrow(
        _packer(percent), "cluster long, band int, leaf long, alone boolean, least long, largest long, most array<long>, "
        "a array<long>, b array<long>, sets binary, sizes binary, hashes binary"), "leaves")
    inside = leaves.select(F.explode(F.arrays_zip("a", "b")).alias("link")).select("link.a", "link.b")
    leaves = leaves.filter(~F.col("alone"))
    box = ["band", "leaf", "least", "largest", "most"]
    x = leaves.select("cluster", *[F.col(c).alias(f"x_{c}") for c in box])
    y = leaves.select("cluster", *[F.col(c).alias(f"y_{c}") for c in box])
    bound = F.aggregate(F.zip_with("x_most", "y_most", lambda a, b: F.least(a, b)), F.lit(0).cast("long"), lambda s, v: s + v)
    pairs = x.join(y, "cluster").filter(
        (F.struct("x_band", "x_leaf") < F.struct("y_band", "y_leaf"))
        & (F.col("x_largest") * 100 >= F.col("y_least") * percent)
        & (bound * (100 + percent) >= (F.col("x_least") + F.col("y_least")) * percent)).select("cluster", "x_band", "x_leaf", "y_band", "y_leaf")
    for side in "xy":
        content = leaves.select("cluster", *[F.col(c).alias(f"{side}_{c}") for c in ("band", "leaf", "sets", "sizes", "hashes")])
        pairs = pairs.join(content, ["cluster", f"{side}_band", f"{side}_leaf"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                x, y = ([np.frombuffer(batch.column(f"{side}_{c}")[k].as_py(), kind) for c, kind in
                         (("sets", np.int64), ("sizes", np.int64), ("hashes", np.uint64))] for side in "xy")
                shared = overlaps(x[2], x[1], y[2], y[1], np.intersect1d(x[2], y[2]))
                a, b = np.nonzero(shared * (100 + percent) >= (x[1][:, None] + y[1]) * percent)
                nodes = np.concatenate([x[0], y[0]])
                root = nodes[local_roots(a, b + len(x[0]), len(nodes))]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[root != nodes]), pa.array(root[root != nodes])], ["a", "b"])

    across = pairs.select(*[f"{s}_{c}" for s in "xy" for c in ("sets", "sizes", "hashes")]).mapInArrow(compare, "a long, b long")
    return inside.unionAll(across)
