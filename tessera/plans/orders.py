"""Orders and their customers, exported by the same job as taxi trips.

Only this description differs: the column contracts, the mart and its
constraints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from tessera.functions.scalars import require_finite, round_decimal
from tessera.operators import quality as q
from tessera.operators.profile import table_statistics
from tessera.plans import export as ex
from tessera.plans.marts import MartSet
from tessera.sources.contract import ColumnContract, ContractColumn, contract_scan
from tessera.sources.ingest import DataSource, Warehouse, file_source_reader
from tessera.sources.tables import read_csv_text

ORDER_CONTRACT = ColumnContract((
    ContractColumn("o_orderkey", "order_id", LongType()),
    ContractColumn("o_custkey", "customer_id", LongType()),
    ContractColumn("o_orderdate", "day", DateType()),
    ContractColumn("o_totalprice", "price", DoubleType()),
))
CUSTOMER_CONTRACT = ColumnContract((
    ContractColumn("c_custkey", "customer_id", LongType()),
    ContractColumn("c_mktsegment", "segment", StringType()),
))


def shape_customers(customers: DataFrame) -> DataFrame:
    return contract_scan(customers, CUSTOMER_CONTRACT, source_file="").drop(CUSTOMER_CONTRACT.source_file)


ORDER_SOURCE = DataSource("orders", "customers", ORDER_CONTRACT, shape_customers, ("customers", "segment_daily_stats"), "day")


def segment_daily_stats(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per market segment and day: orders and revenue; orders without a day or a known customer are left out."""
    sold = orders.filter(F.col("day").isNotNull()).groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("price"))
    summed = (sold.join(customers.filter(F.col("customer_id").isNotNull()), "customer_id").groupBy("segment", "day")
              .agg(F.sum("orders").alias("orders"), F.sum("price").alias("price")))
    return summed.select("segment", "day", "orders", round_decimal(require_finite(F.col("price"), "revenue"), 14, 2).alias("revenue"))


def build_order_marts(orders: DataFrame, customers: DataFrame) -> MartSet:
    return MartSet({"customers": customers, "segment_daily_stats": segment_daily_stats(orders, customers)})


def audit_order_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Customers have an id of their own; a segment may be missing, a day may not."""
    days = marts["segment_daily_stats"].withColumn("segment", F.coalesce(F.concat(F.lit("="), F.col("segment")), F.lit("")))
    return q.with_verdict(q.table_constraint_audit(marts["customers"], "customers", ["customer_id"], ["customer_id"])
                          .unionByName(q.table_constraint_audit(days, "segment_daily_stats", ["segment", "day"], ["day", "orders"])))


def export_orders(wh: Warehouse, order_files: Sequence[str], customer_csv: str, min_rows: int = 1000) -> str:
    """Export order files and the customers of a CSV file; returns the run id, whose outcome is in the ledger.

    After a publication, column statistics of the published marts are stored
    as the table ``statistics``.
    """
    spark = wh.spark
    run_id = ex.export_run(wh, order_files, file_source_reader(spark, ORDER_CONTRACT), read_csv_text(spark, customer_csv), customer_csv,
                           min_rows=min_rows, build=build_order_marts, audit=audit_order_marts)
    if ex.published_run(wh) == run_id:
        wh.tables.write("statistics", table_statistics(ex.published_marts(wh)))
    return run_id
