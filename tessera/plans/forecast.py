"""Forecast of each pickup zone's trips per day, from the published zone-day mart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import month_span

#: After so many days, a past day weighs half as much in a zone's level.
HALF_LIFE = 60.0
#: Days of the week differ little from year to year, so older weeks keep more of their weight there.
WEEKDAY_HALF_LIFE = 365.0


def forecast_zone_days(stats: DataFrame, zones: DataFrame, history: Sequence[str], month: str) -> DataFrame:
    """Expected trips per zone and day of ``month``, for every zone.

    A zone's level is its weighted mean over all days of the ``history`` months,
    recent ones weighing more; a day without a row had no trips.  The level is
    multiplied by how busy that day of the week is across all zones.
    """
    first, after = (bound.date() for bound in month_span(history))
    ages = range(1, (after - first).days + 1)

    def weight(half_life: float):
        return F.pow(F.lit(0.5), F.datediff(F.lit(after), F.col("day")) / half_life)

    days = stats.filter((F.col("day") >= F.lit(first)) & (F.col("day") < F.lit(after)))
    total = sum(0.5 ** (age / HALF_LIFE) for age in ages)
    level = days.groupBy("zone_id").agg((F.sum(F.col("trips") * weight(HALF_LIFE)) / total).alias("level"))

    # How much each day of the week (1 is Sunday) weighs in the calendar, whether or not it had trips.
    calendar = [0.0] * 7
    for age in ages:
        calendar[(after - dt.timedelta(days=age)).isoweekday() % 7] += 0.5 ** (age / WEEKDAY_HALF_LIFE)
    by_weekday = days.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum(F.col("trips") * weight(WEEKDAY_HALF_LIFE)).alias("busy"))
    all_days = by_weekday.agg(F.sum("busy").alias("all_busy"))
    share = F.element_at(F.array(*[F.lit(w / sum(calendar)) for w in calendar]), F.col("weekday"))
    factor = by_weekday.join(F.broadcast(all_days)).select("weekday", F.when((F.col("all_busy") > 0) & (share > 0), F.col("busy") / F.col("all_busy") / share).alias("factor"))

    start, end = (bound.date() for bound in month_span([month]))
    wanted = zones.select("zone_id", F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("day"))
    return (wanted.withColumn("weekday", F.dayofweek("day")).join(level, "zone_id", "left").join(F.broadcast(factor), "weekday", "left")
            .select("zone_id", "day", (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(0.0))).alias("forecast")))
