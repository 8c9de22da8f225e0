"""What publications hold and change: a check against raw trips, and the difference of two snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import require_finite, round_decimal
from tessera.plans.marts import DEFAULT_MONTHS, trips_in_span


def zone_day_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Zone-days that two snapshots of the zone-day mart don't share: added, removed or changed.

    NULL equals NULL.  A snapshot compared with itself gives no rows.
    """
    keys, values = ["zone_id", "day"], [c for c in before.columns if c not in ("zone_id", "day")]

    def side(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.select(*keys, F.struct(*values).alias(name))

    both = side(before, "before").join(side(after, "after"), keys, "full").filter(~F.col("before").eqNullSafe(F.col("after")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return both.select(*keys, change.alias("change"), F.col("before.trips").alias("trips_before"), F.col("after.trips").alias("trips_after"),
                       F.col("before.total_revenue").alias("revenue_before"), F.col("after.total_revenue").alias("revenue_after"))


def reconcile_marts(trips: DataFrame, marts: Mapping[str, DataFrame], months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Compare both daily marts with the raw trips, day by day.

    The zone-day mart leaves out trips of unknown zones, which are counted
    here.  Revenues were rounded before they are summed, so they may differ by
    half a cent for each rounded amount.  Every day with a raw trip has a row.
    """
    def money(total: Column) -> Column:
        return F.coalesce(total, F.lit(0)).cast("decimal(24,2)")

    def daily(mart: DataFrame, amount: str, name: str) -> DataFrame:
        return mart.groupBy("day").agg(F.sum("trips").alias(f"{name}_trips"), F.sum(amount).alias(f"{name}_sum"), F.count(amount).alias(f"{name}_amounts"))

    known = marts["taxi_zones"].select(F.col("zone_id").alias("pu_zone_id")).filter("pu_zone_id IS NOT NULL").distinct().withColumn("known", F.lit(True))
    # Trips are summed by zone first, so only daily sums meet the zones.
    by_zone = (trips_in_span(trips.select("pickup_at", "pu_zone_id", "total_amount"), months)
               .groupBy(F.to_date("pickup_at").alias("day"), "pu_zone_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")))
    stray = F.col("known").isNull()
    raw = by_zone.join(known, "pu_zone_id", "left").groupBy("day").agg(
        F.sum("n").alias("raw_trips"), F.coalesce(F.sum(F.when(stray, F.col("n"))), F.lit(0)).alias("unzoned_trips"),
        F.sum(F.when(stray, F.col("amount"))).alias("stray_sum"))
    joined = (raw.join(daily(marts["zone_daily_stats"], "total_revenue", "zone"), "day", "left")
              .join(daily(marts["payment_daily_stats"], "total_amount", "payment"), "day", "left"))
    out = joined.select(
        "day", "raw_trips", F.coalesce("zone_trips", F.lit(0)).alias("zone_trips"), "unzoned_trips",
        F.coalesce("payment_trips", F.lit(0)).alias("payment_trips"), money(F.col("zone_sum")).alias("zone_revenue"),
        money(round_decimal(require_finite(F.col("stray_sum"), "total_amount"), 24, 2)).alias("unzoned_revenue"),
        money(F.col("payment_sum")).alias("payment_revenue"),
        (F.coalesce("zone_amounts", F.lit(0)) + F.coalesce("payment_amounts", F.lit(0)) + F.col("stray_sum").isNotNull().cast("int")).alias("amounts"))
    gap = F.abs(F.col("zone_revenue") + F.col("unzoned_revenue") - F.col("payment_revenue"))
    agrees = ((F.col("payment_trips") == F.col("raw_trips")) & (F.col("zone_trips") + F.col("unzoned_trips") == F.col("raw_trips"))
              & (gap <= F.col("amounts") * F.lit("0.005").cast("decimal(4,3)")))
    return out.withColumn("reconciled", agrees).drop("amounts")
