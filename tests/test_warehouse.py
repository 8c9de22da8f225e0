"""Warehouse jobs: ingest, staging, publishing, backfill and mutations."""

import pytest
from pyspark.sql import functions as F

from tessera.jobs import warehouse as jobs
from tessera.jobs.marts import ZONE_DAILY_STATS_SQL
from tessera.operators.quality import GateFailed
from tessera.plans.runs import run_ledger
from tessera.sources.ingest import Warehouse, ingest_trip_files, ingest_zones, table_source_reader
from tessera.sources.tables import load_table
from tests.support import assert_matches_sql, data_dir

SMALL = [
    (jobs.zone_lookup_ingest, jobs.ZONE_LOOKUP_INGEST_SQL),
    (jobs.mart_refresh, jobs.MART_REFRESH_SQL),
    (jobs.stage_snapshot, jobs.STAGE_SNAPSHOT_SQL),
    (jobs.atomic_publish, jobs.ATOMIC_PUBLISH_SQL),
    (jobs.table_inventory, jobs.TABLE_INVENTORY_SQL),
    (jobs.backfill_month, jobs.BACKFILL_MONTH_SQL),
    (jobs.zone_day_upsert, jobs.ZONE_DAY_UPSERT_SQL),
    (jobs.update_where_job, jobs.UPDATE_WHERE_SQL),
    (jobs.delete_where_job, jobs.DELETE_WHERE_SQL),
]


@pytest.mark.parametrize("job,sql", SMALL, ids=[c[0].__name__ for c in SMALL])
def test_job_matches_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_matches_sql(job(spark, folder), folder, sql)


def test_trip_file_ingest_skips_logged_and_reruns_nothing(spark, scratch):
    folder = data_dir("sf0.01")
    assert_matches_sql(jobs.trip_file_ingest(spark, folder), folder, jobs.TRIP_FILE_INGEST_SQL)
    wh = Warehouse(spark, scratch)
    reader = table_source_reader(load_table(spark, folder, "trip_records"))
    urls = jobs.trip_urls(["2023-01", "2023-02"])
    first = ingest_trip_files(wh, urls, reader, 1000).count()
    assert first > 0
    assert ingest_trip_files(wh, urls, reader, 1000).count() == 0
    assert wh.read_raw_trips().count() == first
    assert wh.read_ingest_log().count() == 2


def test_undersized_file_stops_later_files(spark, scratch):
    folder = data_dir("sf0.001")
    wh = Warehouse(spark, scratch)
    reader = table_source_reader(load_table(spark, folder, "trip_records"))
    sizes = {r["source_file"]: r["count"] for r in load_table(spark, folder, "trip_records")
             .groupBy("source_file").count().collect()}
    by_size = sorted(sizes, key=sizes.get)
    largest, smallest, other = by_size[-1], by_size[0], by_size[1]
    assert sizes[largest] > sizes[smallest]
    urls = [jobs.TRIP_URL_TEMPLATE.format(month=name[len("yellow_tripdata_"):-len(".parquet")])
            for name in (largest, smallest, other)]
    with pytest.raises(GateFailed):
        ingest_trip_files(wh, urls, reader, sizes[smallest] + 1)
    logged = {r["source_url"] for r in wh.read_ingest_log().collect()}
    assert logged == {urls[0]}
    assert {r["source_file"] for r in wh.read_raw_trips().select("source_file").distinct().collect()} == {largest}


def test_zone_ingest_runs_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    lookup = load_table(spark, data_dir("sf0.001"), "zone_lookup")
    assert ingest_zones(wh, lookup, jobs.LOOKUP_URL).count() == 265
    assert ingest_zones(wh, lookup.limit(3), jobs.LOOKUP_URL).count() == 265
    assert wh.read_ingest_log().count() == 1


def test_export_success_then_rerun_publishes_same(spark):
    folder = data_dir("sf0.01")
    row = jobs.export_run(spark, folder).collect()
    assert len(row) == 1 and row[0]["status"] == "success" and row[0]["error"] is None
    assert set(row[0]["rows_loaded"]) == {"taxi_zones", "zone_daily_stats", "payment_daily_stats"}
    assert len(row[0]["run_id"]) == 8


def test_stopped_run_stays_running_and_rerun_matches(spark):
    folder = data_dir("sf0.01")
    assert_matches_sql(jobs.export_rerun_after_stop(spark, folder), folder, jobs.EXPORT_RERUN_AFTER_STOP_SQL)


def test_backfill_equals_full_rebuild_on_odd_data(spark):
    from tessera.jobs.marts import PAYMENT_DAILY_STATS_SQL

    folder = data_dir("odd")
    marts = jobs.backfilled_marts(spark, folder)
    assert_matches_sql(marts["zone_daily_stats"], folder, ZONE_DAILY_STATS_SQL)
    assert_matches_sql(marts["payment_daily_stats"], folder, PAYMENT_DAILY_STATS_SQL)


def test_a_stopped_zone_load_is_repeated(spark, scratch):
    import os

    from tessera.sources.ingest import Warehouse, ingest_zones

    wh = Warehouse(spark, f"{scratch}/stopped")
    os.makedirs(f"{wh.raw_zones}/_temporary/0")
    lookup = spark.createDataFrame([("1", "North", "Pier", None)], "LocationID string, Borough string, Zone string, service_zone string")
    for _ in range(2):
        assert ingest_zones(wh, lookup, "made-up-url").count() == 1
        assert wh.read_ingest_log().count() == 1


def rounded(subtotals):
    """Sums to six places, as the SQL gives them: the last bits depend on the order of summation."""
    return subtotals.withColumns({c: F.round(c, 6) for c in ("amount_sum", "miles_sum", "tip_ratio_sum")})


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_subtotals_match_sql_and_give_both_marts(spark, name):
    from tessera.jobs import inputs
    from tessera.jobs.marts import PAYMENT_DAILY_STATS_SQL
    from tessera.plans.marts import marts_from_subtotals

    folder = data_dir(name)
    subtotals = jobs.mart_subtotals(spark, folder)
    assert_matches_sql(rounded(subtotals), folder, jobs.MART_SUBTOTALS_SQL)
    marts = marts_from_subtotals(subtotals.filter("day >= '2023-01-01' AND day < '2025-01-01'"), inputs.zones(spark, folder))
    assert_matches_sql(marts["zone_daily_stats"], folder, ZONE_DAILY_STATS_SQL)
    assert_matches_sql(marts["payment_daily_stats"], folder, PAYMENT_DAILY_STATS_SQL)


MADE_UP_TRIPS = "pickup_at timestamp_ntz, pu_zone_id int, payment_type int, trip_distance_miles double, fare_amount double, tip_amount double, total_amount double, source_file string"


def made_up_trips(spark, rows):
    """Trips made up for a test, from (file, day, zone, amount); the other columns are alike."""
    import datetime as dt

    from tessera.sources.contract import TRIP_CONTRACT

    trips = spark.createDataFrame([(dt.datetime.fromisoformat(day), zone, 1, 1.0, 10.0, 1.0, amount, name) for name, day, zone, amount in rows], MADE_UP_TRIPS)
    return trips.select([F.col(f.name) if f.name in trips.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_CONTRACT.target_schema])
