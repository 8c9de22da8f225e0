"""The dashboard computes all nine panels together and refreshes on a clock."""

import json
import time

from tessera.jobs import ops
from tessera.jobs.marts import TRIPS_PER_DAY_SQL
from tessera.plans.dashboard import PANELS
from tessera.sources.storage import VersionedTables
from tests.support import data_dir, duck_rows


def test_all_panels_present_and_consistent(spark):
    folder = data_dir("sf0.001")
    rows = ops.dashboard_refresh(spark, folder).collect()
    assert {r["panel"] for r in rows} == set(PANELS)
    top = sorted((r for r in rows if r["panel"] == "top_statements"), key=lambda r: r["position"])
    expected = duck_rows(folder, ops.TOP_STATEMENTS_SQL)
    assert [json.loads(r["payload"])["calls"] for r in top] == [e[0][1] for e in expected]
    status = [json.loads(r["payload"])["status"] for r in rows if r["panel"] == "last_run_status"]
    assert status == [duck_rows(folder, ops.LAST_RUN_STATUS_SQL)[0][0]]
    days = sorted((json.loads(r["payload"]) for r in rows if r["panel"] == "trips_per_day"), key=lambda p: p["time"])
    expected_days = duck_rows(folder, TRIPS_PER_DAY_SQL)
    assert [p["trips"] for p in days] == [e[1][1] for e in sorted(expected_days)]


def test_refresh_runs_on_a_clock(spark, scratch):
    folder = data_dir("sf0.001")
    wh = ops.published_warehouse(spark, folder)
    query = ops.start_dashboard(spark, wh, folder, scratch, interval="1 second")
    tables = VersionedTables(spark, scratch)
    try:
        deadline = time.time() + 120
        while time.time() < deadline and not tables.exists("dashboard"):
            time.sleep(1)
    finally:
        query.stop()
    assert {r["panel"] for r in tables.read("dashboard").collect()} == set(PANELS)
