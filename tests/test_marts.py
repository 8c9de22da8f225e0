"""The marts and their reports agree with their SQL statements, on clean and odd data."""

import pytest

from tessera.jobs import marts as jobs
from tests.support import assert_matches_sql, data_dir

CASES = [
    (jobs.trip_contract_scan, jobs.TRIP_CONTRACT_SCAN_SQL),
    (jobs.taxi_zones_mart, jobs.TAXI_ZONES_SQL),
    (jobs.month_range_filter_job, jobs.MONTH_RANGE_FILTER_SQL),
    (jobs.dimension_join_job, jobs.DIMENSION_JOIN_SQL),
    (jobs.zone_daily_stats, jobs.ZONE_DAILY_STATS_SQL),
    (jobs.payment_daily_stats, jobs.PAYMENT_DAILY_STATS_SQL),
    (jobs.mart_totals, jobs.MART_TOTALS_SQL),
    (jobs.trips_per_day, jobs.TRIPS_PER_DAY_SQL),
    (jobs.revenue_by_borough_day, jobs.REVENUE_BY_BOROUGH_DAY_SQL),
    (jobs.top_zone_days_with_zone, jobs.TOP_ZONE_DAYS_WITH_ZONE_SQL),
    (jobs.high_revenue_days, jobs.HIGH_REVENUE_DAYS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zone_pair_flows_matches_sql(spark, folder):
    assert_matches_sql(jobs.zone_pair_flows(spark, data_dir(folder)), data_dir(folder), jobs.ZONE_PAIR_FLOWS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_scan_marts_equal_separate_ones(spark, folder):
    from tessera.jobs import inputs
    from tessera.plans.marts import build_marts, build_marts_shared
    from tests.support import spark_rows

    trips, zones = inputs.trips(spark, data_dir(folder)), inputs.zones(spark, data_dir(folder))
    separate, shared = build_marts(trips, zones), build_marts_shared(trips, zones)
    for name in separate:
        assert sorted(spark_rows(shared[name]), key=str) == sorted(spark_rows(separate[name]), key=str), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stray_rows_by_file_matches_sql(spark, folder):
    assert_matches_sql(jobs.stray_rows_by_file(spark, data_dir(folder)), data_dir(folder), jobs.STRAY_ROWS_BY_FILE_SQL)


@pytest.mark.parametrize("column", ["tip_amount", "fare_amount"])
@pytest.mark.parametrize("value", ["NaN", "Infinity"])
def test_tips_and_fares_that_are_no_numbers_fail(spark, column, value):
    from pyspark.sql import functions as F

    from tessera.jobs import inputs
    from tessera.plans.marts import zone_daily_stats

    trips = inputs.trips(spark, data_dir("sf0.001")).withColumn(column, F.lit(value).cast("double"))
    with pytest.raises(Exception, match=f"{column}: value is not a finite number"):
        zone_daily_stats(trips, inputs.zones(spark, data_dir("sf0.001"))).collect()
