"""Bulk loading staged marts into a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_stage_load(tables: Mapping[str, DataFrame], url: str, schema: str,
                    properties: Mapping[str, str] | None = None, batch_size: int = 10_000,
                    partitions: int = 8) -> None:
    """Empty every load table, then bulk-insert each staged table into it.

    Emptying keeps the tables' definitions (``truncate``), so grants and
    types set by the database owner survive.  Rows go in ``batch_size``
    inserts from at most ``partitions`` concurrent connections.  Spark commits
    per partition: a reader of the load tables can see a partial load, which
    is why the published tables are switched by the database in one
    transaction afterwards.
    """
    props = dict(properties or {})
    for name, df in tables.items():
        (df.limit(0).write.mode("overwrite").option("truncate", "true")
         .jdbc(url, f"{schema}.{name}", properties=props))
    for name, df in tables.items():
        ordered = df.select(*[F.col(f"`{c}`") for c in df.columns])
        (ordered.write.mode("append").option("batchsize", batch_size).option("numPartitions", partitions)
         .jdbc(url, f"{schema}.{name}", properties=props))


def jdbc_row_counts(spark: SparkSession, url: str, schema: str, names: list[str],
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """``(mart, rows)`` for each load table, counted by the database."""
    props = dict(properties or {})
    parts = [spark.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {schema}.{name}) c", properties=props)
             .select(F.lit(name).alias("mart"), F.col("n").cast("bigint").alias("rows")) for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
