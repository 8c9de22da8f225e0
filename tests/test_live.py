"""Live jobs end equal to the batch answers, across batches and restarts."""

import pytest
from tessera.jobs import inputs
from tessera.jobs.marts import ZONE_DAILY_STATS_SQL
from tessera.sources.ingest import  write_trips


def _land(df, folder, parts):
    """Split ``df`` into ``parts`` files landing in ``folder`` one by one."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
        yield f"{folder}/part-{i:03d}"


def test_no_task_writes_a_whole_batch(spark, scratch, small_tasks):
    batch = spark.range(1000, numPartitions=1).selectExpr("CAST(id AS int) AS vendor_id", "'made-up.parquet' AS source_file")
    write_trips(batch, f"{scratch}/raw", "batch-0")
    written = spark.read.parquet(f"{scratch}/raw")
    assert (written.count(), len(written.inputFiles())) == (1000, 4)
