"""Operational dashboards over sampled database sessions and the statement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import utc_date
from tessera.operators.relational import sort_keys, top_k

UNNAMED_APPLICATION = "(unnamed)"
NO_STATE = "-"
STATEMENT_PREVIEW_CHARS = 160
# Statements on the catalog and statistics views are the monitoring's own
# traffic: text matching ILIKE '%pg_stat%' or ILIKE '%pg_catalog%', where "_"
# is any one character.  Written as one regular expression so each text is
# scanned once: "." with DOTALL is any one character, newlines included, and
# (?i) folds the ASCII letters of the patterns.
MONITORING_REGEX = "(?is)pg.stat|pg.catalog"
STATEMENT_KEY = ("queryid", "userid", "datname")


def session_count(sessions: DataFrame, database: str = "postgres") -> DataFrame:
    """Per sampled snapshot: sessions on ``database`` (exact name), 0 when none."""
    return sessions.groupBy("snapshot_at").agg(
        F.count_if(F.col("datname") == database).cast("int").alias("connections"))


def sessions_by_application(sessions: DataFrame, database: str = "postgres") -> DataFrame:
    """Sessions on ``database`` per application and state, largest first."""
    app = F.col("application_name")
    named = F.when(app.isNull() | (app == ""), F.lit(UNNAMED_APPLICATION)).otherwise(app)
    counted = (sessions.filter(F.col("datname") == database)
               .groupBy(named.alias("application"), F.coalesce(F.col("state"), F.lit(NO_STATE)).alias("state"))
               .agg(F.count(F.lit(1)).cast("int").alias("connections")))
    return counted.orderBy(F.col("connections").desc(), "application", "state")


def statement_count(log: DataFrame) -> DataFrame:
    """Distinct tracked statements, keyed by (userid, datname, queryid); NULL parts count."""
    keys = log.groupBy(*STATEMENT_KEY).agg(F.lit(1).alias("__one"))
    return keys.agg(F.count(F.lit(1)).cast("int").alias("statements"))


def top_statements(log: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most-called statements, leaving out monitoring queries.

    Only numbers are aggregated over the whole log; texts, shortened, are then
    looked up for the ``n`` statements alone.
    """
    text = F.col("query")
    kept = log.filter(~text.rlike(MONITORING_REGEX))
    stats = kept.groupBy(*STATEMENT_KEY).agg(
        F.count(F.lit(1)).alias("calls"),
        F.round(F.sum("exec_ms"), 1).alias("total_ms"),
        F.round(F.avg("exec_ms"), 2).alias("mean_ms"),
        F.sum("n_rows").alias("rows"),
    )
    order = sort_keys(("calls", "desc", "last"), ("queryid", "asc", "first"), ("userid", "asc", "first"),
                      ("datname", "asc", "first"))
    best = top_k(stats, order, n)
    shown = best.select(*[F.col(c).alias(f"__{c}") for c in STATEMENT_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in STATEMENT_KEY]
    texts = kept.join(F.broadcast(shown), same, "left_semi").groupBy(*STATEMENT_KEY).agg(
        F.min(F.left(text, F.lit(STATEMENT_PREVIEW_CHARS))).alias("query"))
    texts = texts.select(*[F.col(c).alias(f"__{c}") for c in STATEMENT_KEY], "query")
    return best.join(texts, same).select("calls", "total_ms", "mean_ms", "rows", "query", *STATEMENT_KEY).orderBy(*order)


def statement_latency(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per statement and UTC month: calls, median and 95th-percentile time, beside the latter of the month before.

    Each task sketches the times it reads and the sketches are merged, so no
    statement's times are sorted in one place.  A percentile's rank is off by at
    most one in ``accuracy`` of the times.  Monitoring queries are left out.
    """
    month = F.trunc(utc_date(F.col("executed_at")), "month")
    monthly = log.filter(~F.col("query").rlike(MONITORING_REGEX)).groupBy(*STATEMENT_KEY, month.alias("month")).agg(
        F.count(F.lit(1)).alias("calls"), F.percentile_approx("exec_ms", [0.5, 0.95], accuracy).alias("p"))
    earlier = Window.partitionBy(*STATEMENT_KEY).orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    return monthly.select(*STATEMENT_KEY, "month", "calls", F.get("p", F.lit(0)).alias("p50_ms"), F.get("p", F.lit(1)).alias("p95_ms"),
                          F.when(follows, F.get(F.lag("p").over(earlier), F.lit(1))).alias("p95_before_ms"))
