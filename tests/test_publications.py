"""Publications, quarantine, consumer access and statement times, against SQL and rows worked by hand."""

import bisect
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tessera.jobs import access, marts, ops
from tessera.operators.policy import AccessDenied
from tessera.plans import quarantine
from tessera.plans.consumers import Request, answer_requests
from tessera.plans.dbstats import statement_latency
from tessera.plans.publications import reconcile_marts, zone_day_changes
from tessera.sources.storage import VersionedTables
from tests.support import data_dir


ZONE_DAYS = "zone_id int, day date, trips bigint, total_revenue decimal(14,2), avg_distance_km decimal(8,3), avg_tip_pct decimal(6,4)"


def zone_day(zone, day, trips, revenue, tip="0.1"):
    return (zone, dt.date(2024, 1, day), trips, revenue and decimal.Decimal(revenue), None, decimal.Decimal(tip))


def test_changes_between_two_snapshots(spark):
    before = spark.createDataFrame([zone_day(1, 1, 5, "9"), zone_day(1, 2, 5, None), zone_day(2, 1, 7, "3"), zone_day(3, 1, 1, "1")], ZONE_DAYS)
    after = spark.createDataFrame([zone_day(1, 1, 5, "9"), zone_day(1, 2, 5, None), zone_day(3, 1, 1, "1", "0.2"), zone_day(4, 1, 2, "8")], ZONE_DAYS)
    found = {(r.zone_id, r.change, r.trips_before, r.trips_after) for r in zone_day_changes(before, after).collect()}
    assert found == {(2, "removed", 7, None), (3, "changed", 1, 1), (4, "added", None, 2)}
    assert {(r.zone_id, r.change) for r in zone_day_changes(after, before).collect()} == {(2, "added"), (3, "changed"), (4, "removed")}
    assert zone_day_changes(before, before).isEmpty()


def test_an_altered_mart_does_not_reconcile(spark):
    from tessera.jobs import inputs

    folder = data_dir("sf0.001")
    trips, built = inputs.trips(spark, folder), inputs.marts(spark, folder)
    day = built["zone_daily_stats"].agg(F.min("day")).head()[0]
    altered = F.when(F.col("day") == day, F.col("total_revenue") + 10).otherwise(F.col("total_revenue")).cast("decimal(14,2)")
    wrong = reconcile_marts(trips, {**built, "zone_daily_stats": built["zone_daily_stats"].withColumn("total_revenue", altered)})
    assert [r.day for r in wrong.filter("NOT reconciled").collect()] == [day]


def test_without_faults_the_quarantine_is_empty(spark, scratch):
    tables = VersionedTables(spark, scratch)
    quarantine.quarantine_trips(tables, spark.createDataFrame([(1, [])], "vendor_id int, faults array<string>"))
    assert (tables.read(quarantine.ACCEPTED).count(), tables.read(quarantine.QUARANTINED).count()) == (1, 0)


def test_consumers_get_what_their_roles_allow(spark):
    folder = data_dir("sf0.001")
    answers = {(r.role, r.request): r for r in access.consumer_access_check(spark, folder).collect()}
    assert {k for k, r in answers.items() if r.denied} == {("ops", "zone_stats"), ("kiosk", "zone_stats"), ("analyst", "runs"), ("anonymous", "zones")}
    assert all((r.answer is None) == r.denied for r in answers.values())
    totals = marts.mart_totals(spark, folder).head()
    assert answers["analyst", "totals"].answer == [{"sum_trips": str(totals.sum_trips), "sum_total_revenue": str(totals.sum_total_revenue)}]
    runs = [{"run_id": r.run_id, "status": r.status, "finished_at": r.at} for r in ops.ops_latest_runs(spark, folder)
            .withColumn("at", F.date_format("finished_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    assert answers["ops", "last_runs"].answer == runs
    zones = [r.asDict() for r in access.kiosk_zone_list(spark, folder).collect()]
    assert answers["kiosk", "zones"].answer == zones
    best = [{"day": str(r.day), "total_revenue": str(r.total_revenue), "zone_name": r.taxi_zone.zone_name}
            for r in marts.top_zone_days_with_zone(spark, folder).collect()]
    assert answers["analyst", "top_zone_days"].answer == best


def test_an_answer_against_the_policy_fails(spark):
    tables = {"taxi_zones": spark.createDataFrame([(1, "n", "b")], "zone_id int, zone_name string, borough string")}
    seen = Request("analyst", "zones", lambda see: see.table("taxi_zones"), refused=True)
    hidden = Request("kiosk", "days", lambda see: see.table("taxi_zones").join(see.table("zone_daily_stats"), "zone_id"), {"x-borough": "b"})
    for request in (seen, hidden):
        with pytest.raises(AccessDenied):
            answer_requests(spark, tables, [request])


def test_percentiles_are_near_their_ranks(spark):
    log = [(dt.datetime(2024, m, 1 + i % 28), 7, None, "app", "select 1", float((i * 7919) % 5003) if i % 11 else None) for m in (1, 2, 4) for i in range(2000 * m)]
    log += [(dt.datetime(2024, 1, 1), 8, 1, "app", "select x from pg_catalog.t", 1.0), (dt.datetime(2024, 1, 1), 9, 1, "app", "select 2", None)]
    found = {(r.queryid, r.month.month): r for r in statement_latency(spark.createDataFrame(
        log, "executed_at timestamp, queryid bigint, userid bigint, datname string, query string, exec_ms double")).collect()}
    assert set(found) == {(7, 1), (7, 2), (7, 4), (9, 1)}
    assert (found[9, 1].calls, found[9, 1].p50_ms, found[9, 1].p95_ms) == (1, None, None)
    for m in (1, 2, 4):
        times, r = sorted(t[5] for t in log if t[0].month == m and t[1] == 7 and t[5] is not None), found[7, m]
        assert r.calls == 2000 * m
        for share, value in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            assert value in times
            low, high = bisect.bisect_left(times, value) + 1, bisect.bisect_right(times, value)
            wanted, slack = -(-len(times) * share // 1), max(1, 0.01 * len(times))
            assert low - slack <= wanted <= high + slack
    assert found[7, 2].p95_before_ms == found[7, 1].p95_ms and found[7, 4].p95_before_ms is None and found[7, 1].p95_before_ms is None


def test_ledger_and_outages_worked_by_hand(spark):
    from tessera.plans.runs import export_outages, run_ledger

    def at(minute):
        return dt.datetime(2024, 1, 1, 0, minute)

    events = [("a", at(0), "running", None), ("a", at(1), "failed", "x"), ("b", at(2), "running", None), ("b", at(3), "success", None),
              ("c", at(4), "running", None), ("d", at(5), "running", None), ("d", at(9), "failed", "late"), ("d", at(7), "success", None),
              ("e", at(10), "success", None), ("f", at(12), "failed", "y")]
    ledger = run_ledger(spark.createDataFrame([(r, t, s, None, e) for r, t, s, e in events], "run_id string, event_at timestamp, status string, rows_loaded string, error string"))
    rows = {r.run_id: r for r in ledger.collect()}
    # A run without a start event has no start; the later of two ends counts.
    assert rows["e"].started_at is None and rows["f"].started_at is None
    assert (rows["d"].status, rows["d"].finished_at, rows["d"].error) == ("failed", at(9), "late")
    assert (rows["c"].status, rows["c"].finished_at) == ("running", None)
    outages = sorted(tuple(r) for r in export_outages(ledger).collect())
    assert outages == [("a", at(1), 1, 1, None, at(3)), ("c", at(4), 2, 1, at(3), at(10)), ("f", at(12), 1, 1, at(10), None)]


def test_no_task_splits_a_whole_delivery(spark, scratch, small_tasks):
    tables = VersionedTables(spark, scratch)
    quarantine.quarantine_trips(tables, spark.range(1000, numPartitions=1).selectExpr("id AS vendor_id", "CAST(array() AS array<string>) AS faults"))
    accepted = tables.read(quarantine.ACCEPTED)
    assert (accepted.count(), len(accepted.inputFiles())) == (1000, 4)
