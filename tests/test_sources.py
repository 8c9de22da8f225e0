"""Reading real monthly files: per-file contracts, differing physical types, file tags."""

from pyspark.sql import functions as F

from tessera.sources.contract import TRIP_CONTRACT
from tessera.sources.ingest import Warehouse, file_source_reader, ingest_trip_files, url_file_name
from tessera.sources.tables import load_table
from tests.support import data_dir


def _write_month(spark, rows, path, retype=False):
    out = rows.drop("source_file")
    if retype:
        # A later file stores counts as integers and ids as longs.
        out = out.withColumn("passenger_count", F.col("passenger_count").cast("bigint")) \
            .withColumn("PULocationID", F.col("PULocationID").cast("bigint"))
    out.coalesce(1).write.parquet(path)


def test_files_with_different_types_ingest_under_one_contract(spark, scratch):
    trips = load_table(spark, data_dir("sf0.001"), "trip_records")
    jan = trips.filter(F.col("source_file") == "yellow_tripdata_2023-01.parquet")
    feb = trips.filter(F.col("source_file") == "yellow_tripdata_2023-02.parquet")
    urls = [f"{scratch}/files/yellow_tripdata_2023-01.parquet", f"{scratch}/files/yellow_tripdata_2023-02.parquet"]
    _write_month(spark, jan, urls[0])
    _write_month(spark, feb, urls[1], retype=True)
    wh = Warehouse(spark, f"{scratch}/wh")
    appended = ingest_trip_files(wh, urls, file_source_reader(spark), min_rows=1)
    assert appended.count() == jan.count() + feb.count()
    assert appended.schema == TRIP_CONTRACT.target_schema
    tags = {r["source_file"]: r["count"] for r in appended.groupBy("source_file").count().collect()}
    assert tags == {url_file_name(urls[0]): jan.count(), url_file_name(urls[1]): feb.count()}
    # A rerun finds both files logged and appends nothing.
    assert ingest_trip_files(wh, urls, file_source_reader(spark), min_rows=1).count() == 0


def test_nothing_is_loaded_if_one_file_breaks_the_contract(spark, scratch):
    import pytest

    from tessera.operators.quality import GateFailed
    from tessera.sources.contract import contract_report
    from tessera.sources.ingest import ingest_checked_files

    trips = load_table(spark, data_dir("sf0.001"), "trip_records").drop("source_file").limit(5)
    odd = trips.limit(4).withColumn("VendorID", F.lit("six")).withColumn("passenger_count", F.lit(float("nan"))).withColumn("payment_type", F.lit(2.5)) \
        .withColumn("PULocationID", F.lit(3e9)).drop("tip_amount").withColumnRenamed("fare_amount", "FARE_amount")
    for name, df in (("good", trips), ("odd", odd)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    urls = [f"{scratch}/good.parquet", f"{scratch}/odd.parquet"]
    failing = {r.column_name: (r.present, r.bad_values) for r in contract_report({"odd": spark.read.parquet(urls[1])}, TRIP_CONTRACT).filter("NOT passed").collect()}
    assert failing == {"VendorID": (True, 4), "passenger_count": (True, 4), "PULocationID": (True, 4), "tip_amount": (False, None)}
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(GateFailed):
        ingest_checked_files(wh, urls, min_rows=1)
    assert wh.read_ingest_log().isEmpty()
    assert ingest_checked_files(wh, urls[:1], min_rows=1).filter("passed").count() == len(TRIP_CONTRACT.columns)
    assert wh.read_raw_trips().count() == 5
