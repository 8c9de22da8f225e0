"""History of published figures and the demand forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.scalars import months_between
from tessera.jobs import inputs, marts, warehouse
from tessera.plans.forecast import forecast_zone_days
from tessera.plans.revisions import add_publications, as_published, read_history
from tests.support import assert_matches_sql, assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_every_publication_in_full(spark, folder):
    assert_matches_sql(warehouse.zone_day_revisions(spark, data_dir(folder)), data_dir(folder), warehouse.ZONE_DAY_REVISIONS_SQL)


def test_current_figures_are_the_mart(spark):
    folder = data_dir("sf0.001")
    history = warehouse.zone_day_revisions(spark, folder)
    assert history.filter("replaced IS NOT NULL").count() > 0
    assert_same_rows(spark_rows(as_published(history, "2024-12")), spark_rows(inputs.marts(spark, folder)["zone_daily_stats"]))


def test_a_publication_added_again_leaves_the_others(spark, tmp_path):
    schema = "zone_id int, day date, trips long, published date"
    day, months = dt.date(2024, 1, 5), [dt.date(2024, m, 1) for m in (1, 2, 3)]
    add_publications(str(tmp_path / "h"), spark.createDataFrame([(1, day, 4, months[0]), (1, day, 6, months[2])], schema))
    for _ in range(2):
        add_publications(str(tmp_path / "h"), spark.createDataFrame([(1, day, 5, months[1])], schema))
    found = [(r.published, r.replaced, r.trips) for r in read_history(spark, str(tmp_path / "h")).orderBy("published").collect()]
    assert found == [(months[0], months[1], 4), (months[1], months[2], 5), (months[2], None, 6)]


def test_forecast_beats_the_last_month_and_ignores_later_trips(spark):
    folder = data_dir("sf0.01")
    found = marts.zone_demand_forecast(spark, folder)
    stats = inputs.marts(spark, folder)["zone_daily_stats"].select("zone_id", "day", "trips")
    last = stats.filter("day >= '2024-11-01' AND day < '2024-12-01'").groupBy("zone_id").agg((F.sum("trips") / 30).alias("mean"))
    both = found.join(stats, ["zone_id", "day"], "left").join(last, "zone_id", "left").fillna(0)
    row = both.agg(F.count(F.lit(1)).alias("n"), F.min("forecast").alias("least"), F.sum(F.pow(F.col("forecast") - F.col("trips"), 2)).alias("ours"),
                   F.sum(F.pow(F.col("mean") - F.col("trips"), 2)).alias("plain")).head()
    assert row.n == 265 * 31 and row.least >= 0 and row.ours < row.plain


def test_forecast_follows_level_and_weekday(spark):
    # Zone 1 has 10 trips on weekdays and 20 at weekends; zone 2 has none.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(91)]
    stats = spark.createDataFrame([(1, d, 20 if d.weekday() > 4 else 10) for d in days] + [(1, dt.date(2024, 4, 2), 9999)], "zone_id int, day date, trips long")
    zones = spark.createDataFrame([(1,), (2,)], "zone_id int")
    found = {(r.zone_id, r.day): r.forecast for r in forecast_zone_days(stats, zones, months_between("2024-01", "2024-03"), "2024-04").collect()}
    assert len(found) == 60 and found[1, dt.date(2024, 4, 3)] == pytest.approx(10, rel=0.05)
    assert found[1, dt.date(2024, 4, 6)] == pytest.approx(20, rel=0.05) and found[2, dt.date(2024, 4, 6)] == 0
