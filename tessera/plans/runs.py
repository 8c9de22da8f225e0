"""The run ledger, folded from an append-only event log, and the dashboards on it.

A run writes a ``running`` event when it starts and one ``success`` or
``failed`` event when it ends; a killed run never ends.  Keeping events
append-only means a run never rewrites shared state, and folding them is one
grouped aggregation: exact repeats and arrival order cannot change it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, MapType, StringType

from tessera.functions.scalars import seconds_between, utc_date, utc_instant
from tessera.operators.relational import sort_keys, top_k, with_global_rank

ROWS_LOADED_TYPE = MapType(StringType(), LongType())
RUNNING, SUCCESS, FAILED = "running", "success", "failed"
ERROR_PREVIEW_CHARS = 80


def run_ledger(events: DataFrame) -> DataFrame:
    """One current row per run: start, finish, status, row counts or error.

    The start is the earliest ``running`` event, NULL if a run has none; the outcome is the latest end event, whose JSON row counts are
    read as a map.  A run without an end event is still ``running``.
    """
    status = F.col("status")
    is_end = status.isin(SUCCESS, FAILED)
    end = F.struct(F.col("event_at").alias("at"), status.alias("status"),
                   F.col("rows_loaded").alias("rows_loaded"), F.col("error").alias("error"))
    folded = events.groupBy("run_id").agg(
        F.min(F.when(status == RUNNING, F.col("event_at"))).alias("__start"),
        F.max(F.when(is_end, end)).alias("__end"),
    )
    outcome = F.col("__end")
    return folded.select(
        "run_id",
        F.col("__start").alias("started_at"),
        outcome["at"].alias("finished_at"),
        F.coalesce(outcome["status"], F.lit(RUNNING)).alias("status"),
        F.when(outcome["status"] == SUCCESS, F.from_json(outcome["rows_loaded"], ROWS_LOADED_TYPE))
        .alias("rows_loaded"),
        outcome["error"].alias("error"),
    )


def _latest_first():
    return sort_keys(("started_at", "desc", "last"), ("run_id", "asc", "last"))


def latest_runs(ledger: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most recently started runs (ties by run id)."""
    return top_k(ledger, _latest_first(), n)


def last_run_status(ledger: DataFrame) -> DataFrame:
    """Status of the most recently started run (ties: greatest run id); no row if none."""
    order = sort_keys(("started_at", "desc", "last"), ("run_id", "desc", "last"))
    return top_k(ledger, order, 1).select("status")


def runs_last_24h(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Runs started strictly after ``as_of`` minus 24 hours (no upper bound)."""
    since = utc_instant(as_of - dt.timedelta(hours=24))
    return ledger.agg(F.count_if(F.col("started_at") > since).cast("int").alias("runs"))


def recent_runs(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Latest ``n`` runs with duration to 0.1 s, counts as JSON text and a short error."""
    duration = F.round(seconds_between(F.col("started_at"), F.col("finished_at")), 1).cast(DecimalType(20, 1))
    return latest_runs(ledger, n).select(
        "run_id", "status", "started_at",
        duration.alias("duration_s"),
        F.to_json("rows_loaded").alias("rows_loaded"),
        F.left(F.col("error"), F.lit(ERROR_PREVIEW_CHARS)).alias("error"),
    ).orderBy(*_latest_first())


def export_history(ledger: DataFrame) -> DataFrame:
    """Per UTC day of start: runs started, and how many succeeded, failed or still run."""
    status = F.col("status")
    return ledger.groupBy(utc_date(F.col("started_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(status == SUCCESS).cast("bigint").alias("succeeded"),
        F.count_if(status == FAILED).cast("bigint").alias("failed"),
        F.count_if(status == RUNNING).cast("bigint").alias("running"),
    ).orderBy("day")


def failure_causes(ledger: DataFrame) -> DataFrame:
    """Failed runs per cause: the first line of the error, with numbers taken together."""
    first_line = F.substring_index("error", "\n", 1)
    return ledger.filter(F.col("status") == FAILED).groupBy(F.regexp_replace(first_line, "[0-9]+", "#").alias("cause")).agg(
        F.count(F.lit(1)).alias("runs"), F.min("finished_at").alias("first_at"), F.max("finished_at").alias("last_at"))


def export_outages(ledger: DataFrame) -> DataFrame:
    """Unbroken series of runs without a success, and how old the data was that readers saw meanwhile.

    A run's moment is its end, or its start if it hasn't ended.  The place of a
    run among all runs, less its place among those without success, is the same
    for exactly the runs of one outage; so runs are sorted, but never in one task.
    """
    order = [F.col("moment").asc_nulls_first(), F.col("run_id")]
    runs = with_global_rank(ledger.select("run_id", "status", F.coalesce("finished_at", "started_at").alias("moment")), order, "place")
    unsuccessful = with_global_rank(runs.filter(F.col("status") != SUCCESS), order, "place_without")
    first = F.min(F.struct("place", "run_id", "moment"))
    spells = unsuccessful.groupBy((F.col("place") - F.col("place_without")).alias("successes_before")).agg(
        first.alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == FAILED).alias("failed_runs"))
    successes = runs.filter(F.col("status") == SUCCESS)
    before = successes.select((F.col("place") + 1).alias("begins"), F.col("moment").alias("data_from"))
    after = successes.select((F.col("place") - 1).alias("ends"), F.col("moment").alias("recovered_at"))
    return (spells.join(before, F.col("first.place") == F.col("begins"), "left").join(after, F.col("last") == F.col("ends"), "left")
            .select(F.col("first.run_id").alias("first_run_id"), F.col("first.moment").alias("began_at"), "runs", "failed_runs", "data_from", "recovered_at"))
