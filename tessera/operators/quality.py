"""Data-quality gates and constraint checks.

Every check returns a DataFrame of verdicts or violations; a caller that must
stop on failure passes the verdicts to :func:`enforce`.  Checks are single
aggregations (partial per partition, then one small shuffle), so they scale
with the data and return only a handful of rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



class GateFailed(RuntimeError):
    """A quality gate or constraint check did not pass."""


def enforce(verdicts: DataFrame, what: str, passed: str = "passed") -> None:
    """Raise :class:`GateFailed` listing the verdict rows that did not pass.

    Verdicts have one row per checked item (a source, mart, column or
    constraint), so the failing rows are few by construction.
    """
    failing = verdicts.filter(~F.coalesce(F.col(passed), F.lit(False))).collect()
    if failing:
        detail = "; ".join(", ".join(f"{k}={v}" for k, v in row.asDict().items() if k != passed) for row in failing)
        raise GateFailed(f"{what} failed: {detail}")


def _names_frame(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def source_size_gate(raw: DataFrame, sources: Sequence[str], min_rows: int = 1000,
                     source_col: str = "source_file") -> DataFrame:
    """Per listed source: its row count in ``raw`` (0 when absent) and whether it
    reaches ``min_rows``.  Only the listed sources are counted (pruned by value)."""
    spark = raw.sparkSession
    counts = (raw.filter(F.col(source_col).isin(list(sources)))
              .groupBy(F.col(source_col).alias("source_file")).agg(F.count(F.lit(1)).alias("__n")))
    listed = _names_frame(spark, "source_file", list(dict.fromkeys(sources)))
    joined = listed.join(counts, "source_file", "left")
    rows = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    return joined.select("source_file", rows.alias("rows"), (rows >= F.lit(min_rows)).alias("passed"))


def row_counts(tables: Mapping[str, DataFrame], name_col: str = "mart", count_col: str = "rows") -> DataFrame:
    """One row per named table with its row count (one job for all tables)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_gate(staged: DataFrame, published: DataFrame, min_ratio: float = 0.5,
                 new_col: str = "new_rows", old_col: str = "old_rows") -> DataFrame:
    """Per mart: passes when non-empty and not below ``min_ratio`` of its published rows.

    ``staged`` and ``published`` are ``(mart, rows)`` counts; a mart missing
    from ``published`` has 0 published rows (a first publish).
    """
    new = staged.select("mart", F.col("rows").alias(new_col))
    old = published.select("mart", F.col("rows").alias(old_col))
    joined = new.join(old, "mart", "left").withColumn(old_col, F.coalesce(F.col(old_col), F.lit(0)).cast("bigint"))
    n, o = F.col(new_col), F.col(old_col)
    passed = (n > 0) & ((o == 0) | (n.cast("double") >= o.cast("double") * F.lit(min_ratio)))
    return joined.select("mart", n.alias(new_col), o.alias(old_col), passed.alias("passed"))


def primary_key_check(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """Key values occurring more than once or having a NULL part, with their counts.

    NULL parts group together, as in SQL grouping.
    """
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return counted.filter((F.col(count_col) > 1) | any_null)


def not_null_check(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per (table, column): how many rows hold NULL there; zero counts included."""
    parts = []
    for name, (df, columns) in tables.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
        long = counts.unpivot([], list(columns), "column_name", "null_rows")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_check(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                      count_col: str = "violating_rows") -> DataFrame:
    """Per non-NULL child key with no parent: how many child rows carry it.

    The parent keys are broadcast when their size is proven small; the anti
    join then filters the child scan in place, and only violators are grouped.
    """
    parents = parent.select(F.col(parent_key).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    orphans = child.select(child_key).filter(F.col(child_key).isNotNull()) \
        .join(parents, F.col(child_key) == F.col("__parent_key"), "left_anti")
    return orphans.groupBy(child_key).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))


def null_ratio_gate(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Per limited column: share of NULLs (0 on empty input), its limit and verdict."""
    cols = list(limits)
    agg = df.agg(F.count(F.lit(1)).alias("__total"),
                 *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = agg.unpivot(["__total"], cols, "column_name", "__nulls")
    ratio = F.when(F.col("__total") == 0, F.lit(0.0)).otherwise(F.col("__nulls") / F.col("__total"))
    limit_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(float(limits[c])))])
    out = long.select("column_name", ratio.alias("null_ratio"), limit_map[F.col("column_name")].alias("max_ratio"))
    return out.withColumn("passed", F.col("null_ratio") <= F.col("max_ratio"))


def value_range_gate(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Per column: non-NULL values outside the inclusive range (NaN counts as outside)."""
    cols = list(ranges)

    agg = df.agg(*[F.count_if(outside_range(c, *ranges[c])).cast("bigint").alias(c) for c in cols])
    long = agg.unpivot([], cols, "column_name", "out_of_range")
    return long.withColumn("passed", F.col("out_of_range") == 0)


def row_faults(faults: Mapping[str, Column]) -> Column:
    """Names of the faults that a row has, in alphabetical order; a condition that is NULL is a fault too."""
    return F.filter(F.array(*[F.when(F.coalesce(faults[name], F.lit(True)), name) for name in sorted(faults)]), lambda f: f.isNotNull())


def outside_range(column: str, least: float, most: float) -> Column:
    """Whether a value lies outside its inclusive range; NULL doesn't, NaN does."""
    return F.col(column).isNotNull() & ~F.col(column).between(F.lit(least), F.lit(most))


def table_constraint_audit(df: DataFrame, table: str, key: Sequence[str], not_null: Sequence[str],
                           foreign_keys: Sequence[tuple[str, DataFrame, str, str]] = ()) -> DataFrame:
    """Primary key, NOT NULL and foreign key verdicts of one table from a single grouped pass.

    Each ``(column, parent, parent_key, name)`` foreign key first tags every
    row with whether its parent exists, through a left join to the parent's
    distinct keys (broadcast when proven small).  Rows are then grouped on
    the key once; each group reports its size, its NULLs per column and its
    orphans.  Key violations are the rows of groups that repeat or have a
    NULL key part; foreign key violations are rows whose non-NULL key has no
    parent.
    """
    tagged = df
    for i, (column, parent, parent_key, _name) in enumerate(foreign_keys):
        keys = (parent.select(F.col(parent_key).alias(f"__fk{i}")).filter(F.col(f"__fk{i}").isNotNull())
                .distinct().withColumn(f"__has{i}", F.lit(True)))
        tagged = tagged.join(keys, F.col(column) == F.col(f"__fk{i}"), "left")
    any_null = None
    for k in key:
        any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
    orphan_counts = [
        F.count_if(F.col(column).isNotNull() & F.col(f"__has{i}").isNull()).alias(f"__orphan{i}")
        for i, (column, _p, _k, _n) in enumerate(foreign_keys)
    ]
    groups = tagged.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"),
                                      *[F.count_if(F.col(c).isNull()).alias(f"__null_{c}") for c in not_null],
                                      *orphan_counts)
    bad_key = (F.col("__n") > 1) | any_null
    names = ["pk", *[f"not_null:{c}" for c in not_null], *[fk[3] for fk in foreign_keys]]
    totals = groups.agg(
        F.coalesce(F.sum(F.when(bad_key, F.col("__n")).otherwise(0)), F.lit(0)).cast("bigint").alias("pk"),
        *[F.coalesce(F.sum(f"__null_{c}"), F.lit(0)).cast("bigint").alias(f"not_null:{c}") for c in not_null],
        *[F.coalesce(F.sum(f"__orphan{i}"), F.lit(0)).cast("bigint").alias(fk[3])
          for i, fk in enumerate(foreign_keys)],
    )
    long = totals.select(*[F.col(f"`{n}`") for n in names]).unpivot([], [F.col(f"`{n}`") for n in names],
                                                                       "constraint_name", "violations")
    return long.select(F.lit(table).alias("table_name"), "constraint_name", "violations")


def with_verdict(audit: DataFrame) -> DataFrame:
    """Add ``passed``: true when a constraint has no violations."""
    return audit.withColumn("passed", F.col("violations") == 0)
