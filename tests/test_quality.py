"""Quality gates agree with their SQL and catch planted faults."""

import pytest
from tessera.operators import quality as q


def test_source_size_boundary(spark):
    raw = spark.createDataFrame([("a",)] * 999 + [("b",)] * 1000, "source_file string")
    rows = {r["source_file"]: (r["rows"], r["passed"]) for r in q.source_size_gate(raw, ["a", "b", "c"], 1000).collect()}
    assert rows == {"a": (999, False), "b": (1000, True), "c": (0, False)}
    with pytest.raises(q.GateFailed):
        q.enforce(q.source_size_gate(raw, ["a", "b"], 1000), "source size")


@pytest.mark.parametrize("new,old,passed", [(0, 0, False), (49, 100, False), (50, 100, True), (1, 0, True)])
def test_publish_gate_boundaries(spark, new, old, passed):
    staged = spark.createDataFrame([("m", new)], "mart string, rows bigint")
    published = spark.createDataFrame([("m", old)], "mart string, rows bigint")
    assert q.publish_gate(staged, published).collect()[0]["passed"] is passed


def test_value_range_counts_nan_not_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (5.0,), (-1.0,)], "x double")
    row = q.value_range_gate(df, {"x": (0, 10)}).collect()[0]
    assert row["out_of_range"] == 2 and row["passed"] is False


def test_audit_catches_duplicate_key_and_null(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, None)], "k int, v string")
    rows = {r["constraint_name"]: r["violations"] for r in q.table_constraint_audit(df, "t", ["k"], ["k", "v"]).collect()}
    assert rows == {"pk": 3, "not_null:k": 1, "not_null:v": 1}


def test_audit_counts_orphans_in_the_same_pass(spark):
    child = spark.createDataFrame([(1, 1), (1, 2), (5, 3), (None, 4), (5, 4)], "zone_id int, k int")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "zone_id int")
    rows = {r["constraint_name"]: r["violations"] for r in
            q.table_constraint_audit(child, "c", ["k"], ["zone_id"], [("zone_id", parent, "zone_id", "fk")]).collect()}
    assert rows == {"pk": 2, "not_null:zone_id": 1, "fk": 2}
