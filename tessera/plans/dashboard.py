"""The operations dashboard: nine panels computed together in one job.

Each panel is an ordinary DataFrame (see the marts, run and database plans);
the refresh stacks them into one long table of ``panel, position, payload``
(``payload`` is the panel row as JSON), so a single write publishes a
consistent set of panels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans import dbstats, runs
from tessera.plans.marts import revenue_by_borough_day, trips_per_day

PANELS = (
    "last_run_status", "runs_last_24h", "session_count", "statement_count", "recent_runs",
    "sessions_by_application", "top_statements", "trips_per_day", "revenue_by_borough_day",
)


def _long(panel: str, df: DataFrame, sort_key: Column | None) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    if sort_key is None:
        return df.select(F.lit(panel).alias("panel"), F.lit(None).cast("int").alias("position"),
                         payload.alias("payload"))
    # Ordered panels are short (top-k tables and one-row stats): each is
    # gathered into one sorted list (bounded by the panel's limit) and
    # numbered by its place in the list.
    items = df.select(F.struct(sort_key.alias("k"), payload.alias("payload")).alias("item"))
    listed = items.agg(F.sort_array(F.collect_list("item")).alias("items"))
    placed = listed.select(F.posexplode("items").alias("pos", "item"))
    return placed.select(F.lit(panel).alias("panel"), (F.col("pos") + 1).cast("int").alias("position"),
                         F.col("item.payload").alias("payload"))


def dashboard_panels(marts: Mapping[str, DataFrame], ledger: DataFrame, sessions: DataFrame,
                     statements: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All nine panels as one DataFrame of ``panel, position, payload`` rows.

    Series panels (per snapshot, per day) have no position: their rows carry
    their own time.  Table panels are numbered in display order.
    """
    zone_days, zones = marts["zone_daily_stats"], marts["taxi_zones"]
    newest_first = F.struct(-F.unix_micros("started_at"), F.col("run_id"))
    most_called = F.struct(-F.col("calls"), F.col("queryid"), F.col("userid"), F.col("datname"))
    parts = [
        _long("last_run_status", runs.last_run_status(ledger), F.struct("status")),
        _long("runs_last_24h", runs.runs_last_24h(ledger, as_of), F.struct("runs")),
        _long("session_count", dbstats.session_count(sessions), None),
        _long("statement_count", dbstats.statement_count(statements), F.struct("statements")),
        _long("recent_runs", runs.recent_runs(ledger, 10), newest_first),
        _long("sessions_by_application", dbstats.sessions_by_application(sessions), F.struct(-F.col("connections"), "application", "state")),
        _long("top_statements", dbstats.top_statements(statements, 15), most_called),
        _long("trips_per_day", trips_per_day(zone_days), None),
        _long("revenue_by_borough_day", revenue_by_borough_day(zone_days, zones), None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
