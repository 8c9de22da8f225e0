"""Orders and customers through the export job; all rows are made up for the tests."""

import datetime as dt
import decimal
from tessera.plans import orders
from tessera.plans.runs import run_ledger
from tessera.sources.tables import read_csv_text

ORDERS = "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz, o_totalprice double, o_comment string"


def write_inputs(spark, scratch, rows):
    path = f"{scratch}/customers.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write('c_custkey,c_name,c_mktsegment\n1,"A ""B"", C",BUILDING\n2,x,\n3,y,""\n4,"two\nlines", BUILDING \n')
    spark.createDataFrame(rows, ORDERS).write.parquet(f"{scratch}/orders.parquet")
    return f"{scratch}/orders.parquet", path


def test_csv_tells_missing_from_empty(spark, scratch):
    _, path = write_inputs(spark, scratch, [])
    assert [tuple(r) for r in read_csv_text(spark, path).collect()] == [
        ("1", 'A "B", C', "BUILDING"), ("2", "x", None), ("3", "y", ""), ("4", "two\nlines", " BUILDING ")]
