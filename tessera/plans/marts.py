"""The three published marts and the reports built on them.

``taxi_zones`` is the zone dimension; ``zone_daily_stats`` (the flagship) and
``payment_daily_stats`` aggregate raw trips per day.  Both fact marts read only
trips inside the pinned month span, tested on the bare pickup time so the
Parquet scan skips what lies outside it.  Trips count by pickup time, whatever
file delivered them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import month_span, months_between, payment_label, require_finite, round_decimal, utc_midnight
from tessera.operators.nesting import object_relationship
from tessera.operators.relational import month_range_filter, sort_keys, top_k

# The pinned months when none are given: every month the warehouse serves.
DEFAULT_MONTHS = tuple(months_between("2023-01", "2024-12"))

MART_NAMES = ("taxi_zones", "zone_daily_stats", "payment_daily_stats")

# Miles to kilometres.
KM_PER_MILE = 1.60934
# A tip counts for at most ten times its fare, so that one odd entry can't move a day's mean.
MAX_TIP_RATIO = 10.0
# Fares below this leave the tip mean (but count everywhere else).
MIN_TIP_FARE = 1.0


def taxi_zones(zones: DataFrame) -> DataFrame:
    """Dimension mart: the raw zones' four columns, unchanged."""
    return zones.select("zone_id", "borough", "zone_name", "service_zone")


def trips_in_span(trips: DataFrame, months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Trips whose pickup lies in the span of ``months``."""
    return month_range_filter(trips, "pickup_at", months)


def tip_ratio() -> Column:
    """A trip's tip over its fare, at most ``MAX_TIP_RATIO``; NULL for small fares.

    A NaN or infinite tip or fare fails the job: the upper bound would hide it.
    """
    fare, tip = (require_finite(F.col(c), c) for c in ("fare_amount", "tip_amount"))
    # least() skips NULL, so a NULL tip on a valid fare scores the bound.
    return F.when(fare >= MIN_TIP_FARE, F.least(tip / fare, F.lit(MAX_TIP_RATIO)))


def zone_daily_stats(trips: DataFrame, zones: DataFrame, months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Per pickup zone and wall-clock day: trips, revenue, mean km and mean tip ratio.

    Trips whose pickup zone is not in ``zones`` are dropped by a semi join on
    the zone ids before aggregating, so nothing
    unneeded is shuffled and no zone row can multiply trips.  Aggregation is
    partial per input partition, which also absorbs hot zones.
    """
    facts = trips_in_span(trips.select("pickup_at", "pu_zone_id", "trip_distance_miles",
                                       "fare_amount", "tip_amount", "total_amount"), months)
    zone_ids = zones.select(F.col("zone_id").alias("pu_zone_id"))
    known = facts.join(zone_ids, "pu_zone_id", "left_semi")
    agg = known.groupBy(F.col("pu_zone_id").alias("zone_id"), F.to_date("pickup_at").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("__revenue"),
        F.avg("trip_distance_miles").alias("__miles"),
        F.avg(tip_ratio()).alias("__tip"),
    )
    return agg.select(
        "zone_id",
        "day",
        "trips",
        round_decimal(require_finite(F.col("__revenue"), "total_revenue"), 14, 2).alias("total_revenue"),
        round_decimal(require_finite(F.col("__miles") * F.lit(KM_PER_MILE), "avg_distance_km"), 8, 3)
        .alias("avg_distance_km"),
        round_decimal(require_finite(F.col("__tip"), "avg_tip_pct"), 6, 4).alias("avg_tip_pct"),
    )


def payment_daily_stats(trips: DataFrame, months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Per payment label and wall-clock day: trips and amount; every zone counts."""
    facts = trips_in_span(trips.select("pickup_at", "payment_type", "total_amount"), months)
    agg = facts.groupBy(payment_label(F.col("payment_type")).alias("payment_type"),
                        F.to_date("pickup_at").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("__amount"),
    )
    return agg.select("payment_type", "day", "trips",
                      round_decimal(require_finite(F.col("__amount"), "total_amount"), 14, 2).alias("total_amount"))


def build_marts(trips: DataFrame, zones: DataFrame, months: Sequence[str] = DEFAULT_MONTHS) -> dict[str, DataFrame]:
    """All three marts, by name, in publish order (dimension first).

    Each fact mart is its own plan (one scan of the trips each); use
    :func:`build_marts_shared` when the marts are materialized together.
    """
    return {
        "taxi_zones": taxi_zones(zones),
        "zone_daily_stats": zone_daily_stats(trips, zones, months),
        "payment_daily_stats": payment_daily_stats(trips, months),
    }


def day_subtotals(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Counts and sums per pickup day, pickup zone and payment label (and the columns ``by``).

    Both fact marts are roll-ups of these rows, whose number is bounded by
    days x zones x labels, however many trips there are.  Counts and sums skip
    NULLs and are 0 if nothing remains; a non-finite sum fails the job.
    """
    def totals(value: Column, count: str, total: str) -> list[Column]:
        return [F.count(value).alias(count), F.coalesce(F.sum(value), F.lit(0.0)).alias(total)]

    summed = (trips.filter(F.col("pickup_at").isNotNull())
              .groupBy(*by, F.to_date("pickup_at").alias("day"), F.col("pu_zone_id").alias("zone_id"),
                       payment_label(F.col("payment_type")).alias("payment_type"))
              .agg(F.count(F.lit(1)).alias("trips"), *totals(F.col("total_amount"), "amounts", "amount_sum"),
                   *totals(F.col("trip_distance_miles"), "miles", "miles_sum"), *totals(tip_ratio(), "tip_ratios", "tip_ratio_sum")))
    return summed.withColumns({c: require_finite(F.col(c), c) for c in ("amount_sum", "miles_sum", "tip_ratio_sum")})


def trip_day_facts(trips: DataFrame, months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """The subtotals of all trips in the span of ``months``, from one scan."""
    return day_subtotals(trips_in_span(trips.select("pickup_at", "pu_zone_id", "payment_type", "trip_distance_miles",
                                                    "fare_amount", "tip_amount", "total_amount"), months))


def _total(total: str, count: str) -> Column:
    return F.when(F.sum(count) > 0, F.sum(total))


def marts_from_subtotals(subtotals: DataFrame, zones: DataFrame, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Both fact marts, rolled up from :func:`day_subtotals` of the wanted days, for each value of the columns ``by``."""
    zone_ids = zones.select("zone_id").filter(F.col("zone_id").isNotNull())
    by_zone = subtotals.join(zone_ids, "zone_id", "left_semi").groupBy("zone_id", "day", *by).agg(
        F.sum("trips").alias("trips"), _total("amount_sum", "amounts").alias("revenue"),
        (_total("miles_sum", "miles") / F.sum("miles") * KM_PER_MILE).alias("km"),
        (_total("tip_ratio_sum", "tip_ratios") / F.sum("tip_ratios")).alias("tip"))
    by_label = subtotals.groupBy("payment_type", "day", *by).agg(F.sum("trips").alias("trips"), _total("amount_sum", "amounts").alias("amount"))

    def rounded(column: str, name: str, precision: int, scale: int) -> Column:
        return round_decimal(require_finite(F.col(column), name), precision, scale).alias(name)

    return {
        "zone_daily_stats": by_zone.select("zone_id", "day", "trips", rounded("revenue", "total_revenue", 14, 2),
                                           rounded("km", "avg_distance_km", 8, 3), rounded("tip", "avg_tip_pct", 6, 4), *by),
        "payment_daily_stats": by_label.select("payment_type", "day", "trips", rounded("amount", "total_amount", 14, 2), *by),
    }


class MartSet(dict):
    """Marts by name, holding the cached partial sums they share until released."""

    def __init__(self, marts: dict[str, DataFrame], shared: DataFrame | None = None):
        super().__init__(marts)
        self._shared = shared

    def release(self) -> None:
        """Drop the cached partial sums once the marts are written."""
        if self._shared is not None:
            self._shared.unpersist()


def build_marts_shared(trips: DataFrame, zones: DataFrame, months: Sequence[str] = DEFAULT_MONTHS) -> MartSet:
    """The three marts from a single scan of the trips, for writing them together.

    Both fact marts are roll-ups of the per zone, label and day partial sums,
    which are cached (memory, spilling to disk) so that marts written by
    separate jobs share them; cached blocks keep their lineage, so a lost
    executor's share is recomputed rather than lost.  Call ``release()`` on
    the result once the marts are written.  Results equal :func:`build_marts`.
    """
    facts = trip_day_facts(trips, months).persist(StorageLevel.MEMORY_AND_DISK)
    return MartSet({"taxi_zones": taxi_zones(zones), **marts_from_subtotals(facts, zones)}, facts)


def mart_row_counts(trips: DataFrame, zones: DataFrame, spans: Mapping[str, Sequence[str]]) -> DataFrame:
    """How many rows each mart has for several spans of months, one column per span, from one scan of the trips.

    A mart row is a day with a known zone or a payment label, so only those
    combinations are kept, and each span counts its own days.
    """
    pinned = [month for months in spans.values() for month in months]
    known = zones.filter(F.col("zone_id").isNotNull()).select(F.col("zone_id").alias("pu_zone_id"), F.lit(True).alias("known")).distinct()
    days = (trips_in_span(trips.select("pickup_at", "pu_zone_id", "payment_type"), pinned)
            .groupBy(F.to_date("pickup_at").alias("day"), "pu_zone_id", payment_label(F.col("payment_type")).alias("label")).agg(F.lit(1).alias("one"))
            .join(known, "pu_zone_id", "left"))
    keys = F.array(F.when(F.col("known"), F.struct(F.lit("zone_daily_stats").alias("mart"), F.col("pu_zone_id").cast("string").alias("part"))),
                   F.struct(F.lit("payment_daily_stats").alias("mart"), F.col("label").alias("part")))
    rows = days.select("day", F.explode(F.filter(keys, lambda k: k.isNotNull())).alias("k")).select("day", "k.*").distinct()

    def within(months: Sequence[str]) -> Column:
        first, after = month_span(months)
        return (F.col("day") >= F.lit(first.date())) & (F.col("day") < F.lit(after.date()))

    counted = rows.groupBy("mart").agg(*[F.count_if(within(months)).alias(name) for name, months in spans.items()])
    listed = trips.sparkSession.createDataFrame([(m,) for m in MART_NAMES[1:]], "mart string").join(counted, "mart", "left").fillna(0)
    dimension = zones.agg(F.count(F.lit(1)).alias("n")).select(F.lit(MART_NAMES[0]).alias("mart"), *[F.col("n").alias(name) for name in spans])
    return dimension.unionByName(listed)


def mart_totals(stats: DataFrame) -> DataFrame:
    """One row: total trips, total revenue and the unweighted mean of daily mean km.

    The mean is a plain sum over count of the non-NULL zone-day values, each
    zone-day weighing the same whatever its trips.
    """
    km = F.col("avg_distance_km")
    return stats.agg(
        F.sum("trips").cast("bigint").alias("sum_trips"),
        F.sum("total_revenue").cast("decimal(24,2)").alias("sum_total_revenue"),
        (F.sum(km).cast("double") / F.count(km)).alias("avg_avg_distance_km"),
    )


def trips_per_day(stats: DataFrame) -> DataFrame:
    """Dashboard series: trips per day over all zones, in day order; gaps stay gaps."""
    daily = stats.groupBy("day").agg(F.sum("trips").cast("bigint").alias("trips"))
    return daily.select(utc_midnight(F.col("day")).alias("time"), "trips").orderBy("time")


def revenue_by_borough_day(stats: DataFrame, zones: DataFrame) -> DataFrame:
    """Dashboard series: revenue per day and borough as ``time, metric, revenue``."""
    joined = stats.select("zone_id", "day", "total_revenue").join(
        zones.select("zone_id", "borough"), "zone_id", "inner")
    agg = joined.groupBy("day", "borough").agg(F.sum("total_revenue").cast("decimal(24,2)").alias("revenue"))
    return agg.select(utc_midnight(F.col("day")).alias("time"), F.col("borough").alias("metric"), "revenue") \
        .orderBy("time", F.col("metric").asc_nulls_first())


def top_zone_days_with_zone(stats: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` zone-days with most revenue, each with its zone name and borough nested."""
    order = sort_keys(("total_revenue", "desc", "last"), ("zone_id", "asc", "last"), ("day", "asc", "last"))
    best = top_k(stats.select("zone_id", "day", "total_revenue"), order, k)
    nested = object_relationship(best, zones, "zone_id", "zone_id", "taxi_zone", ["zone_name", "borough"])
    return nested.orderBy(*order)


def high_revenue_days(stats: DataFrame, zones: DataFrame, min_revenue: float = 100000, n: int = 5) -> DataFrame:
    """Zone-days above ``min_revenue``, top ``n`` by revenue, with the zone nested."""
    order = sort_keys(("total_revenue", "desc", "last"), ("zone_id", "asc", "last"), ("day", "asc", "last"))
    rich = stats.filter(F.col("total_revenue") > F.lit(min_revenue)).select("zone_id", "day", "trips", "total_revenue")
    nested = object_relationship(top_k(rich, order, n), zones, "zone_id", "zone_id", "taxi_zone",
                                 ["zone_name", "borough"])
    return nested.orderBy(*order)


def zone_pair_flows(trips: DataFrame, zones: DataFrame, months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Per pickup zone, dropoff zone and month of pickup: trips, revenue and mean km.

    Pickup zones must be in the lookup (as in the zone-day mart); any dropoff
    zone counts, NULL included.  Like the daily mart this is one pruned scan,
    a checked broadcast semi join and a partial aggregate, so a hot pickup
    zone is combined before the shuffle.
    """
    facts = trips_in_span(trips.select("pickup_at", "pu_zone_id", "do_zone_id", "trip_distance_miles",
                                       "total_amount"), months)
    zone_ids = zones.select(F.col("zone_id").alias("pu_zone_id"))
    known = facts.join(zone_ids, "pu_zone_id", "left_semi")
    agg = known.groupBy(F.col("pu_zone_id"), F.col("do_zone_id"),
                        F.trunc(F.to_date("pickup_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("__revenue"),
        F.avg("trip_distance_miles").alias("__miles"),
    )
    return agg.select(
        "pu_zone_id", "do_zone_id", "month", "trips",
        round_decimal(require_finite(F.col("__revenue"), "revenue"), 16, 2).alias("revenue"),
        round_decimal(require_finite(F.col("__miles") * F.lit(KM_PER_MILE), "avg_distance_km"), 8, 3)
        .alias("avg_distance_km"),
    )


def zone_hour_profile(trips: DataFrame, zones: DataFrame, months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Per pickup zone and hour of the day: trips, mean fare, and how busy the hour is for the zone (1: busiest)."""
    facts = trips_in_span(trips.select("pickup_at", F.col("pu_zone_id").alias("zone_id"), "fare_amount"), months)
    hourly = (facts.join(zones.select("zone_id"), "zone_id", "left_semi").groupBy("zone_id", F.hour("pickup_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare")))
    # At most 24 rows a zone.
    busiest = Window.partitionBy("zone_id").orderBy(F.col("trips").desc(), "hour")
    return hourly.withColumn("busy_rank", F.row_number().over(busiest))


def trip_drop_days(stats: DataFrame, zones: DataFrame, months: Sequence[str] = DEFAULT_MONTHS, days_before: int = 28) -> DataFrame:
    """Per borough and calendar day: trips, their mean over the days before, and whether over half of them are missing.

    Days without trips count as 0, so a missing delivery shows.  Each window
    holds one borough's calendar, whatever the number of trips.
    """
    first, after = month_span(months)
    last = after.date() - dt.timedelta(days=1)
    calendar = zones.select("borough").distinct().withColumn("day", F.explode(F.sequence(F.lit(first.date()), F.lit(last))))
    daily = stats.join(zones.select("zone_id", F.col("borough").alias("of")), "zone_id").groupBy("of", F.col("day").alias("on")).agg(F.sum("trips").alias("n"))
    filled = (calendar.join(daily, F.col("borough").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")), "left")
              .select("borough", "day", F.coalesce("n", F.lit(0)).alias("trips")))
    earlier = Window.partitionBy("borough").orderBy("day").rowsBetween(-days_before, -1)
    usual = F.when(F.count("trips").over(earlier) == days_before, F.avg("trips").over(earlier))
    return filled.withColumn("usual_trips", usual).withColumn("dropped", F.coalesce(F.col("trips") < F.col("usual_trips") / 2, F.lit(False)))


def stray_rows_by_file(trips: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Per delivered file: where its rows' pickup times fall relative to the file's month.

    The file's month is read from its name (``..._YYYY-MM.parquet``); without
    one, dated rows count as elsewhere.  Rows
    are counted as in the month, in the month before (late rows), in the
    month after, elsewhere, or without a pickup time.  One aggregation, with
    no shuffle of trip rows beyond the per-file partial counts.
    """
    month_text = F.regexp_extract(F.col(source_col), r"(\d{4}-\d{2})", 1)
    file_month = F.try_to_date(F.concat(month_text, F.lit("-01")))
    pickup_month = F.trunc(F.to_date("pickup_at"), "month")
    offset = F.coalesce(F.months_between(pickup_month, file_month).cast("int"), F.lit(99))
    has_time = F.col("pickup_at").isNotNull()
    return trips.groupBy(F.col(source_col).alias("source_file")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(has_time & (offset == 0)).cast("bigint").alias("in_month"),
        F.count_if(has_time & (offset == -1)).cast("bigint").alias("month_before"),
        F.count_if(has_time & (offset == 1)).cast("bigint").alias("month_after"),
        F.count_if(has_time & ~offset.between(-1, 1)).cast("bigint").alias("elsewhere"),
        F.count_if(~has_time).cast("bigint").alias("no_pickup"),
    )
