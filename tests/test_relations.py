"""Query shapes and nested relationships agree with their SQL statements."""

import pytest
from pyspark.sql import functions as F


def test_unknown_column_is_an_error(spark):
    from tessera.operators.relational import select_columns

    df = spark.createDataFrame([(1, "a")], "zone_id int, borough string")
    with pytest.raises(ValueError):
        select_columns(df, ["zone_id", "missing"])


def test_global_rank_spans_partitions(spark):
    from pyspark.sql import functions as F

    from tessera.operators.relational import with_global_rank

    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"))
    ranked = with_global_rank(df, [F.col("v").desc()]).collect()
    assert sorted((r["rank"], r["v"]) for r in ranked) == [(i + 1, 999 - i) for i in range(1000)]


def test_empty_filter_keeps_every_row_and_null_drops(spark):
    from pyspark.sql import functions as F

    from tessera.operators.relational import any_of, filter_where

    df = spark.createDataFrame([(1, "A"), (2, None), (300, None)], "zone_id int, borough string")
    assert filter_where(df).count() == 3
    assert filter_where(df, any_of()).count() == 3
    kept = filter_where(df, any_of(F.col("borough") == "A", F.col("zone_id") > 260)).collect()
    assert sorted(r["zone_id"] for r in kept) == [1, 300]
