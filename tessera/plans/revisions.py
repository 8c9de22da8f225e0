"""History of the published zone-day figures: what readers saw after each monthly publication.

The publication of a month holds the days up to that month's end, over the trip
files delivered by then.  A late trip therefore restates a day that was
published before.  The history keeps one row per zone-day and version of its
figures.  Every publication adds the versions that it starts as files of its
own, so earlier ones are never written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import month_span
from tessera.plans.marts import marts_from_subtotals

VERSIONS_SCHEMA = ("zone_id int, day date, trips bigint, total_revenue decimal(14,2), avg_distance_km decimal(8,3), "
                   "avg_tip_pct decimal(6,4), published date")


def _first_shown(months: Sequence[str], file_pattern: str) -> Column:
    """First publication that shows a subtotal: its day is in the span by then, and its file delivered.

    ``file_pattern`` captures the month in the names of monthly files; files with other names are there from the start.
    """
    month = F.regexp_extract("source_file", file_pattern, 1)
    delivered = F.when(month != "", F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd"))
    return F.greatest(F.lit(month_span(months)[0].date()), F.trunc("day", "month"), delivered)


def started_versions(subtotals: DataFrame, zones: DataFrame, months: Sequence[str], publications: Sequence[str], file_pattern: str) -> DataFrame:
    """Versions of zone-day figures that start with one of the ``publications``, given by month.

    ``subtotals`` are those per trip file; ``months`` are all that the published
    marts may cover.  A version starts whenever a zone-day gets new trips, since
    they change its number of trips.  Only zone-days with a new version are summed.
    """
    first, after = (bound.date() for bound in month_span(months))
    shown = subtotals.filter((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(after))).withColumn("shown", _first_shown(months, file_pattern))
    wanted = F.date_format("shown", "yyyy-MM").isin(list(publications))
    starts = shown.filter(wanted).select("zone_id", "day", F.col("shown").alias("published")).distinct()
    known_then = shown.join(starts, ["zone_id", "day"]).filter("shown <= published")
    return marts_from_subtotals(known_then, zones, ["published"])["zone_daily_stats"]


def add_publications(path: str, versions: DataFrame) -> None:
    """Add ``versions`` to the history at ``path``; a publication added again replaces only its own rows."""
    versions.repartition("published").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("published").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version with ``replaced``, the publication that starts the next one; NULL for current figures."""
    following = F.lead("published").over(Window.partitionBy("zone_id", "day").orderBy("published"))
    return spark.read.schema(VERSIONS_SCHEMA).parquet(path).select(
        "zone_id", "day", "published", following.alias("replaced"), "trips", "total_revenue", "avg_distance_km", "avg_tip_pct")


def as_published(history: DataFrame, month: str) -> DataFrame:
    """The zone-day mart as readers saw it after the publication of ``month``."""
    at = F.lit(month_span([month])[0].date())
    return history.filter((F.col("published") <= at) & (F.col("replaced").isNull() | (F.col("replaced") > at))).drop("published", "replaced")
