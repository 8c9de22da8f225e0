"""The run ledger, its dashboards and the database reports agree with their SQL."""

import datetime as dt

import pytest

from tessera.jobs import ops as jobs
from tests.support import assert_matches_sql, data_dir

CASES = [
    (jobs.run_ledger, jobs.RUN_LEDGER_SQL),
    (jobs.ops_latest_runs, jobs.OPS_LATEST_RUNS_SQL),
    (jobs.last_run_status, jobs.LAST_RUN_STATUS_SQL),
    (jobs.runs_last_24h, jobs.RUNS_LAST_24H_SQL),
    (jobs.recent_runs, jobs.RECENT_RUNS_SQL),
    (jobs.session_count, jobs.SESSION_COUNT_SQL),
    (jobs.sessions_by_application, jobs.SESSIONS_BY_APPLICATION_SQL),
    (jobs.statement_count, jobs.STATEMENT_COUNT_SQL),
    (jobs.top_statements, jobs.TOP_STATEMENTS_SQL),
    (jobs.ingest_history, jobs.INGEST_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, data_dir(folder)), data_dir(folder), sql)


def test_ledger_folds_repeats_and_disorder(spark):
    from tessera.plans.runs import run_ledger

    t = dt.datetime(2024, 1, 1, 12, 0, 0)
    # Made-up run events for the test.
    events = spark.createDataFrame(
        [
            ("aaaaaaaa", t + dt.timedelta(seconds=90), "success", '{"taxi_zones": 3, "zone_daily_stats":7}', None),
            ("aaaaaaaa", t, "running", None, None),
            ("aaaaaaaa", t, "running", None, None),
            ("bbbbbbbb", t, "running", None, None),
            ("cccccccc", t, "running", None, None),
            ("cccccccc", t + dt.timedelta(seconds=5), "failed", None, "gate failed: zone_daily_stats\nline 2 é"),
        ],
        "run_id string, event_at timestamp, status string, rows_loaded string, error string",
    )
    rows = {r["run_id"]: r for r in run_ledger(events).collect()}
    assert rows["aaaaaaaa"]["status"] == "success"
    assert rows["aaaaaaaa"]["rows_loaded"] == {"taxi_zones": 3, "zone_daily_stats": 7}
    assert rows["bbbbbbbb"]["status"] == "running" and rows["bbbbbbbb"]["finished_at"] is None
    assert rows["cccccccc"]["status"] == "failed" and rows["cccccccc"]["rows_loaded"] is None
    assert rows["cccccccc"]["error"].endswith("é")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_history_matches_sql(spark, folder):
    assert_matches_sql(jobs.export_history(spark, data_dir(folder)), data_dir(folder), jobs.EXPORT_HISTORY_SQL)


def test_monitoring_filter_matches_ilike(spark):
    from pyspark.sql import functions as F

    from tessera.plans.dbstats import MONITORING_REGEX

    # Made-up statement texts for the test.
    texts = ["select * from PG_STAT_activity", "select pgXstats", "select 1 from pg\ncatalog.x", "select pg_catal",
             "SELECT c FROM Pg_Catalog.pg_class", "select 'pgstat'", "ßelect pg-stat ü", None]
    df = spark.createDataFrame([(t,) for t in texts], "query string")
    q = F.col("query")
    rows = df.select(q.rlike(MONITORING_REGEX).alias("a"),
                     (q.ilike("%pg_stat%") | q.ilike("%pg_catalog%")).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]
