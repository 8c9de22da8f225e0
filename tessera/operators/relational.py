"""Projection, filtering, range filters, dimension joins, ordering and top-k."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import month_span, wall_clock


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The requested fields, every row kept; an unknown column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"no such column: {', '.join(missing)}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def filter_where(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Rows where ``predicate`` is true; NULL counts as false.  No predicate keeps all."""
    return df if predicate is None else df.filter(predicate)


def any_of(*predicates: Column) -> Column:
    """OR of predicates; no predicate at all is always true (the empty filter)."""
    if not predicates:
        return F.lit(True)
    out = predicates[0]
    for p in predicates[1:]:
        out = out | p
    return out


def all_of(*predicates: Column) -> Column:
    """AND of predicates; no predicate at all is always true."""
    if not predicates:
        return F.lit(True)
    out = predicates[0]
    for p in predicates[1:]:
        out = out & p
    return out


def month_range_filter(df: DataFrame, column: str, months: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` lies in the single span of the pinned months.

    The bounds are literals compared with the bare column, so the test reaches
    the Parquet scan as pushed filters (row groups outside the span are skipped).
    """
    lo, hi = month_span(months)
    col = F.col(column)
    return df.filter((col >= wall_clock(lo)) & (col < wall_clock(hi)))


def dimension_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   dim_columns: Sequence[str]) -> DataFrame:
    """Inner equi-join of facts to a dimension; facts without a match are dropped.

    The planner broadcasts a dimension that it knows to be small, so the fact side
    is not shuffled for it; a bigger one is joined by a shuffle.
    """
    right = dim.select(F.col(dim_key).alias("__dim_key"), *[F.col(c) for c in dim_columns])
    joined = fact.join(right, F.col(fact_key) == F.col("__dim_key"), "inner")
    return joined.drop("__dim_key")


def sort_keys(*keys: tuple[str, str, str] | Column) -> list[Column]:
    """Build ordering columns from ``(name, 'asc'|'desc', 'first'|'last')`` triples.

    NULL placement is always spelled out, since engines disagree on defaults.
    """
    out = []
    for key in keys:
        if isinstance(key, Column):
            out.append(key)
            continue
        name, direction, nulls = key
        c = F.col(name)
        fn = {
            ("asc", "first"): c.asc_nulls_first,
            ("asc", "last"): c.asc_nulls_last,
            ("desc", "first"): c.desc_nulls_first,
            ("desc", "last"): c.desc_nulls_last,
        }[(direction, nulls)]
        out.append(fn())
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``.

    Planned as ``TakeOrderedAndProject``: every partition keeps only its own
    best ``k`` rows, so at most ``k`` rows per partition ever move.
    """
    return df.orderBy(*order).limit(k)


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in a total ``order`` without a single-task window.

    The rows are range-partitioned and sorted (a distributed sort) and each
    row is numbered within its partition.  The driver then receives one count
    per partition (bounded by the partition count, never by the data) and
    turns them into offsets, which go back as a small broadcast table.  The
    sorted, numbered rows are checkpointed to the shared folder first, so the
    counts and the numbering see the same partitioning even if tasks are
    retried.
    """
    spark = df.sparkSession
    from tessera.session import shared_dir

    shared_dir(spark)
    numbered = (df.orderBy(*order)
                .withColumn("__part", F.spark_partition_id())
                .withColumn("__pos", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    sizes = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__pos").alias("__first")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["__part"]):
        offsets.append((row["__part"], row["__first"], running))
        running += row["__n"]
    table = spark.createDataFrame(offsets, "__part int, __first bigint, __offset bigint")
    ranked = numbered.join(F.broadcast(table), "__part")
    rank = F.col("__offset") + (F.col("__pos") - F.col("__first")) + F.lit(1)
    return ranked.withColumn(name, rank.cast("bigint")).drop("__part", "__pos", "__first", "__offset")
