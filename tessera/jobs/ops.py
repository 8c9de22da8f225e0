"""Operational jobs: the run ledger and its dashboards, database sessions and
statements, and the ingest history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import file_name_from_url
from tessera.plans import dbstats, runs
from tessera.sources.tables import load_table

# The instant the 24-hour run count looks back from (UTC).
RUNS_AS_OF = dt.datetime(2025, 2, 1, 0, 0, 0)


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_ledger(load_table(spark, data_dir, "run_events"))


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per run, folded from the run event log."""
    return _ledger(spark, data_dir)


def ops_latest_runs(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ops role's view of the latest runs."""
    return runs.latest_runs(_ledger(spark, data_dir), n).select("run_id", "status", "finished_at")


def last_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard stat: status of the most recently started run."""
    return runs.last_run_status(_ledger(spark, data_dir))


def runs_last_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard stat: runs started in the 24 hours before the reporting instant."""
    return runs.runs_last_24h(_ledger(spark, data_dir), RUNS_AS_OF)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: the latest ten runs with duration, counts and a short error."""
    return runs.recent_runs(_ledger(spark, data_dir), 10)


def export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per UTC day with how many succeeded, failed or are still running."""
    return runs.export_history(_ledger(spark, data_dir))


def export_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What makes exports fail: failed runs counted by cause."""
    return runs.failure_causes(_ledger(spark, data_dir))


def export_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which no export succeeded."""
    return runs.export_outages(_ledger(spark, data_dir))


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard series: sessions on the postgres database per sampled snapshot."""
    return dbstats.session_count(load_table(spark, data_dir, "db_sessions"))


def sessions_by_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: postgres sessions per application and state, largest first."""
    return dbstats.sessions_by_application(load_table(spark, data_dir, "db_sessions"))


def statement_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard stat: distinct tracked statements in the statement log."""
    return dbstats.statement_count(load_table(spark, data_dir, "statement_log"))


def top_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard table: the fifteen most-called statements, monitoring queries left out."""
    return dbstats.top_statements(load_table(spark, data_dir, "statement_log"), 15)


def statement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, median and 95th-percentile time per statement and month, beside the month before."""
    return dbstats.statement_latency(load_table(spark, data_dir, "statement_log"))


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested source files with time (to the minute) and row count, oldest first."""
    return ingest_history_of(load_table(spark, data_dir, "ingest_log"))


def ingest_history_of(log: DataFrame) -> DataFrame:
    """An ingest log as file names with time (to the minute) and row count, oldest first."""
    out = log.select(
        F.date_format(F.col("ingested_at"), "yyyy-MM-dd HH:mm").alias("ingested_at"),
        file_name_from_url(F.col("source_url")).alias("file_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )
    return out.orderBy("ingested_at", "file_name")


# --- SQL statements of the results ------------------------------------------

RUN_LEDGER_SQL = """
WITH f AS (
  SELECT run_id,
         MIN(event_at) FILTER (WHERE status = 'running') AS started_at,
         MAX(CASE WHEN status IN ('success', 'failed')
                  THEN struct_pack(at := event_at, status := status, rows_loaded := rows_loaded, error := error)
             END) AS e
  FROM run_events GROUP BY run_id)
SELECT run_id, started_at, e.at AS finished_at, COALESCE(e.status, 'running') AS status,
       CASE WHEN e.status = 'success' THEN CAST(CAST(e.rows_loaded AS JSON) AS MAP(VARCHAR, BIGINT)) END
         AS rows_loaded,
       e.error AS error
FROM f
"""

OPS_LATEST_RUNS_SQL = f"""
SELECT run_id, status, finished_at FROM ({RUN_LEDGER_SQL}) l
ORDER BY started_at DESC, run_id LIMIT 3
"""

LAST_RUN_STATUS_SQL = f"""
SELECT status FROM ({RUN_LEDGER_SQL}) l ORDER BY started_at DESC, run_id DESC LIMIT 1
"""

RUNS_LAST_24H_SQL = f"""
SELECT CAST(COUNT(*) AS INTEGER) AS runs FROM ({RUN_LEDGER_SQL}) l
WHERE started_at > TIMESTAMPTZ '2025-02-01 00:00:00+00' - INTERVAL 24 HOUR
"""

RECENT_RUNS_SQL = f"""
SELECT run_id, status, started_at,
       CAST(round(CAST(epoch_us(finished_at) - epoch_us(started_at) AS DECIMAL(38,6)) / 1000000, 1)
            AS DECIMAL(20,1)) AS duration_s,
       CAST(to_json(rows_loaded) AS VARCHAR) AS rows_loaded,
       left(error, 80) AS error
FROM ({RUN_LEDGER_SQL}) l
ORDER BY started_at DESC, run_id LIMIT 10
"""

EXPORT_HISTORY_SQL = f"""
SELECT CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'success') AS succeeded,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed,
       COUNT(*) FILTER (WHERE status = 'running') AS running
FROM ({RUN_LEDGER_SQL}) l GROUP BY 1
"""

EXPORT_FAILURE_CAUSES_SQL = f"""
SELECT regexp_replace(split_part(error, chr(10), 1), '[0-9]+', '#', 'g') AS cause, COUNT(*) AS runs,
       MIN(finished_at) AS first_at, MAX(finished_at) AS last_at
FROM ({RUN_LEDGER_SQL}) l WHERE status = 'failed' GROUP BY 1
"""

EXPORT_OUTAGES_SQL = f"""
WITH runs AS (SELECT run_id, status, COALESCE(finished_at, started_at) AS moment FROM ({RUN_LEDGER_SQL}) l),
 marked AS (SELECT *, COUNT(*) FILTER (WHERE status = 'success') OVER w AS spell,
                   MAX(CASE WHEN status = 'success' THEN moment END) OVER w AS data_from
            FROM runs WINDOW w AS (ORDER BY moment NULLS FIRST, run_id ROWS UNBOUNDED PRECEDING))
SELECT arg_min(run_id, (moment, run_id)) AS first_run_id, MIN(moment) AS began_at, COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed_runs, ANY_VALUE(data_from) AS data_from,
       (SELECT MIN(moment) FROM marked s WHERE s.status = 'success' AND s.spell = m.spell + 1) AS recovered_at
FROM marked m WHERE status <> 'success' GROUP BY spell
"""

SESSION_COUNT_SQL = """
SELECT snapshot_at, CAST(COUNT(*) FILTER (WHERE datname = 'postgres') AS INTEGER) AS connections
FROM db_sessions GROUP BY snapshot_at
"""

SESSIONS_BY_APPLICATION_SQL = """
SELECT CASE WHEN application_name IS NULL OR application_name = '' THEN '(unnamed)'
            ELSE application_name END AS application,
       COALESCE(state, '-') AS state,
       CAST(COUNT(*) AS INTEGER) AS connections
FROM db_sessions WHERE datname = 'postgres'
GROUP BY 1, 2
"""

STATEMENT_COUNT_SQL = """
SELECT CAST(COUNT(*) AS INTEGER) AS statements
FROM (SELECT DISTINCT userid, datname, queryid FROM statement_log) s
"""

TOP_STATEMENTS_SQL = """
SELECT COUNT(*) AS calls, round(SUM(exec_ms), 1) AS total_ms, round(AVG(exec_ms), 2) AS mean_ms,
       CAST(SUM(n_rows) AS BIGINT) AS rows, MIN(left(query, 160)) AS query, queryid, userid, datname
FROM statement_log
WHERE NOT (query ILIKE '%pg_stat%' OR query ILIKE '%pg_catalog%')
GROUP BY queryid, userid, datname
ORDER BY calls DESC, queryid NULLS FIRST, userid NULLS FIRST, datname NULLS FIRST
LIMIT 15
"""

INGEST_HISTORY_SQL = """
SELECT strftime(ingested_at, '%Y-%m-%d %H:%M') AS ingested_at,
       regexp_extract(source_url, '[^/]*$') AS file_name,
       row_count
FROM ingest_log
"""


def panels_of_warehouse(wh, data_dir: str) -> DataFrame:
    """All nine panels over a warehouse's published marts and the database logs.

    The marts come from the published snapshot (resolved once per refresh),
    never from raw trips, so a refresh costs the size of the marts, not of
    the trips.
    """
    from tessera.plans import export as ex
    from tessera.plans.dashboard import dashboard_panels

    spark = wh.spark
    marts = ex.published_marts(wh)
    if marts is None:
        raise RuntimeError("nothing is published yet")
    return dashboard_panels(marts, _ledger(spark, data_dir), load_table(spark, data_dir, "db_sessions"),
                            load_table(spark, data_dir, "statement_log"), RUNS_AS_OF)


def published_warehouse(spark: SparkSession, data_dir: str):
    """A fresh warehouse with the marts of ``data_dir`` staged and published once."""
    from tessera.jobs import inputs, warehouse

    wh = warehouse.new_warehouse(spark)
    warehouse.publish_given(wh, inputs.trips(spark, data_dir), inputs.zones(spark, data_dir))
    return wh


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of the nine dashboard panels against published marts.

    The marts are published once into a fresh warehouse; the panels then
    read that snapshot.  :func:`start_dashboard` repeats the refresh every
    ten seconds.
    """
    return panels_of_warehouse(published_warehouse(spark, data_dir), data_dir)


def start_dashboard(spark: SparkSession, wh, data_dir: str, root: str, interval: str = "10 seconds"):
    """Refresh the panels of ``wh`` every ``interval`` into versions under ``root``.

    Each refresh resolves the latest publication again, so a new publish
    shows on the next tick.
    """
    from tessera.sources.storage import VersionedTables
    from tessera.streaming.live import refresh_every

    tables = VersionedTables(spark, root)
    return refresh_every(spark, lambda: panels_of_warehouse(wh, data_dir), tables, "dashboard",
                         f"{root}/checkpoint", interval)
