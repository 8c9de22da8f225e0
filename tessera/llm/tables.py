"""Intermediate tables in the cluster's shared folder, and distributed row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir

#: Bits of the map that tells which values may be in a table, whatever its size.
MAP_BITS = 1 << 25


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later jobs read the files, whatever executors are
    lost, and values that depend on the partitioning stay as written.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_row(table: DataFrame) -> Column:
    """A number for each row of a table read from Parquet files, the same however the files are split among tasks.

    It is a hash of file and place; two rows share one as rarely as 64 bits allow.  ``table`` must not repeat rows of its files.
    """
    place = table.metadataColumn("_metadata")
    return F.xxhash64(place["file_path"], place["row_index"])


def may_be_in(value: Column, ids: DataFrame) -> Column:
    """Whether ``value`` may be in the only column of ``ids``: true for all that are, and by chance for a few others.

    Every task gets a map of fixed size.  Rows that have no partner in a join
    can so be told before they are moved.  ``ids`` should be a stored table, as it is read for the map alone.
    """
    def slot(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(MAP_BITS))

    value = value.cast(ids.schema[0].dataType)
    taken = ids.select(slot(F.col(ids.columns[0])).alias("slot")).selectExpr("slot div 64 AS word", "shiftleft(1L, cast(slot % 64 AS int)) AS bit")
    every = ids.sparkSession.range(MAP_BITS // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bit"))
    words = taken.unionAll(every).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    bits = words.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("bits")).scalar()
    return F.coalesce(F.getbit(F.get(bits, F.floor(slot(value) / 64).cast("int")), (slot(value) % 64).cast("int")) == 1, F.lit(False))


def with_position(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add each row's 0-based position within its ``group``, in ascending ``order``.

    One range-partitioned sort numbers the rows inside each partition; one
    count per partition and group turns these into positions.  A group of any
    size spreads over many tasks.  NULL is a group of its own.
    """
    keys = [F.col(c) for c in (group, *order)]
    numbered = stored(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("__part", F.spark_partition_id()).withColumn("__row", F.monotonically_increasing_id()),
        "positions")
    runs = numbered.groupBy(F.col("__part").alias("__run"), F.col(group).alias("__group")).agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("__group").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    same = (F.col("__part") == F.col("__run")) & F.col(group).eqNullSafe(F.col("__group"))
    return (numbered.join(runs, same)
            .withColumn(name, F.col("__before") + F.col("__row") - F.col("__first"))
            .drop("__part", "__row", "__run", "__group", "__first", "__n", "__before"))
