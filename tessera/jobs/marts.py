"""Mart jobs over the input tables: the three marts and the reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs import inputs
from tessera.operators.relational import month_range_filter
from tessera.plans import marts as plan
from tessera.plans.forecast import forecast_zone_days

# --- SQL stating each result over the input tables (DuckDB dialect) ---------

# Trips under the column contract.
TRIPS_SQL = """
SELECT CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_at,
       CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_at,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DOUBLE) AS trip_distance_miles,
       CAST(PULocationID AS INTEGER) AS pu_zone_id,
       CAST(DOLocationID AS INTEGER) AS do_zone_id,
       CAST(payment_type AS INTEGER) AS payment_type,
       CAST(fare_amount AS DOUBLE) AS fare_amount,
       CAST(tip_amount AS DOUBLE) AS tip_amount,
       CAST(total_amount AS DOUBLE) AS total_amount,
       CAST(source_file AS VARCHAR) AS source_file
FROM trip_records
"""

TRIP_CONTRACT_SCAN_SQL = TRIPS_SQL

TAXI_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS zone_id, Borough AS borough, Zone AS zone_name, service_zone
FROM zone_lookup
"""

MONTH_RANGE_FILTER_SQL = f"""
SELECT * FROM ({TRIPS_SQL}) t
WHERE pickup_at >= TIMESTAMP '2024-01-01 00:00:00' AND pickup_at < TIMESTAMP '2024-04-01 00:00:00'
"""

DIMENSION_JOIN_SQL = f"""
SELECT t.pu_zone_id, t.pickup_at, t.total_amount, z.borough, z.zone_name, z.service_zone
FROM ({TRIPS_SQL}) t JOIN ({TAXI_ZONES_SQL}) z ON t.pu_zone_id = z.zone_id
"""


def _rides_between(first_day: str, end_day: str) -> str:
    return f"SELECT *, pickup_at::DATE AS day FROM ({TRIPS_SQL}) WHERE pickup_at::DATE BETWEEN DATE '{first_day}' AND DATE '{end_day}' - 1"


def zone_daily_stats_sql(first_day: str = "2023-01-01", end_day: str = "2025-01-01") -> str:
    """SQL of the zone-day mart over the span [first_day, end_day)."""
    return f"""
WITH scored AS (
  SELECT *, CASE WHEN fare_amount < 1 OR fare_amount IS NULL THEN NULL
                 WHEN tip_amount <= 10 * fare_amount THEN tip_amount / fare_amount ELSE 10 END AS tip_score
  FROM ({_rides_between(first_day, end_day)}) SEMI JOIN ({TAXI_ZONES_SQL}) zones ON pu_zone_id = zones.zone_id
), sums AS (
  SELECT pu_zone_id, day, COUNT(*) AS trips, SUM(total_amount) AS revenue,
         1.60934 * AVG(trip_distance_miles) AS km, AVG(tip_score) AS tip
  FROM scored GROUP BY ALL
)
SELECT pu_zone_id AS zone_id, day, trips, round(revenue::DECIMAL(38,9), 2)::DECIMAL(14,2) AS total_revenue,
       round(km::DECIMAL(38,9), 3)::DECIMAL(8,3) AS avg_distance_km, round(tip::DECIMAL(38,9), 4)::DECIMAL(6,4) AS avg_tip_pct
FROM sums
"""


def payment_daily_stats_sql(first_day: str = "2023-01-01", end_day: str = "2025-01-01") -> str:
    """SQL of the payment-day mart over the span [first_day, end_day)."""
    return f"""
WITH labels(code, label) AS (
  VALUES (1, 'credit_card'), (2, 'cash'), (3, 'no_charge'), (4, 'dispute'), (5, 'unknown'), (6, 'voided')
), labelled AS (
  SELECT COALESCE(label, 'other') AS payment_type, day, total_amount
  FROM ({_rides_between(first_day, end_day)}) rides LEFT JOIN labels ON rides.payment_type = labels.code
)
SELECT payment_type, day, COUNT(*) AS trips, round(SUM(total_amount)::DECIMAL(38,9), 2)::DECIMAL(14,2) AS total_amount
FROM labelled GROUP BY ALL
"""


ZONE_DAILY_STATS_SQL = zone_daily_stats_sql()
PAYMENT_DAILY_STATS_SQL = payment_daily_stats_sql()

MART_TOTALS_SQL = f"""
SELECT CAST(SUM(trips) AS BIGINT) AS sum_trips,
       CAST(SUM(total_revenue) AS DECIMAL(24,2)) AS sum_total_revenue,
       CAST(SUM(avg_distance_km) AS DOUBLE) / COUNT(avg_distance_km) AS avg_avg_distance_km
FROM ({ZONE_DAILY_STATS_SQL}) s
"""

TRIPS_PER_DAY_SQL = f"""
SELECT CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' AS time, CAST(SUM(trips) AS BIGINT) AS trips
FROM ({ZONE_DAILY_STATS_SQL}) s GROUP BY day
"""

REVENUE_BY_BOROUGH_DAY_SQL = f"""
SELECT CAST(s.day AS TIMESTAMP) AT TIME ZONE 'UTC' AS time, z.borough AS metric,
       CAST(SUM(s.total_revenue) AS DECIMAL(24,2)) AS revenue
FROM ({ZONE_DAILY_STATS_SQL}) s JOIN ({TAXI_ZONES_SQL}) z ON s.zone_id = z.zone_id
GROUP BY s.day, z.borough
"""

TOP_ZONE_DAYS_WITH_ZONE_SQL = f"""
SELECT s.zone_id, s.day, s.total_revenue,
       CASE WHEN z.zone_id IS NULL THEN NULL
            ELSE struct_pack(zone_name := z.zone_name, borough := z.borough) END AS taxi_zone
FROM (SELECT * FROM ({ZONE_DAILY_STATS_SQL}) x
      ORDER BY total_revenue DESC NULLS LAST, zone_id, day LIMIT 3) s
LEFT JOIN ({TAXI_ZONES_SQL}) z ON s.zone_id = z.zone_id
"""

HIGH_REVENUE_DAYS_SQL = f"""
SELECT s.zone_id, s.day, s.trips, s.total_revenue,
       CASE WHEN z.zone_id IS NULL THEN NULL
            ELSE struct_pack(zone_name := z.zone_name, borough := z.borough) END AS taxi_zone
FROM (SELECT * FROM ({ZONE_DAILY_STATS_SQL}) x WHERE total_revenue > 100000
      ORDER BY total_revenue DESC NULLS LAST, zone_id, day LIMIT 5) s
LEFT JOIN ({TAXI_ZONES_SQL}) z ON s.zone_id = z.zone_id
"""


# --- jobs ---------------------------------------------------------------------

def trip_contract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered trip, under the trip column contract."""
    return inputs.trips(spark, data_dir)


def taxi_zones_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension mart."""
    return plan.taxi_zones(inputs.zones(spark, data_dir))


def month_range_filter_job(spark: SparkSession, data_dir: str, months=("2024-03", "2024-01")) -> DataFrame:
    """Trips whose pickup lies in the span of the pinned months (here January to March)."""
    return month_range_filter(inputs.trips(spark, data_dir), "pickup_at", months)


def dimension_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with their pickup zone's borough, name and service zone."""
    from tessera.operators.relational import dimension_join

    joined = dimension_join(inputs.trips(spark, data_dir).select("pu_zone_id", "pickup_at", "total_amount"),
                            plan.taxi_zones(inputs.zones(spark, data_dir)), "pu_zone_id", "zone_id",
                            ["borough", "zone_name", "service_zone"])
    return joined.select("pu_zone_id", "pickup_at", "total_amount", "borough", "zone_name", "service_zone")


def zone_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship zone-day mart over the default months."""
    return plan.zone_daily_stats(inputs.trips(spark, data_dir), inputs.zones(spark, data_dir))


def payment_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment-day mart over the default months."""
    return plan.payment_daily_stats(inputs.trips(spark, data_dir))


def mart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips, total revenue and the unweighted mean of daily mean km over the zone-day mart."""
    return plan.mart_totals(zone_daily_stats(spark, data_dir))


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard series of trips per day over all zones."""
    return plan.trips_per_day(zone_daily_stats(spark, data_dir))


def revenue_by_borough_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard series of revenue per day and borough."""
    return plan.revenue_by_borough_day(zone_daily_stats(spark, data_dir), inputs.zones(spark, data_dir))


def top_zone_days_with_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zone-days earned the most: the top three with their zone nested."""
    return plan.top_zone_days_with_zone(zone_daily_stats(spark, data_dir), inputs.zones(spark, data_dir), k=3)


def high_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-days above 100,000 in revenue, top five, with their zone nested."""
    return plan.high_revenue_days(zone_daily_stats(spark, data_dir), inputs.zones(spark, data_dir),
                                  min_revenue=100000, n=5)


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean km per pickup zone, dropoff zone and month."""
    return plan.zone_pair_flows(inputs.trips(spark, data_dir), inputs.zones(spark, data_dir))


ZONE_PAIR_FLOWS_SQL = f"""
SELECT t.pu_zone_id, t.do_zone_id, CAST(date_trunc('month', t.pickup_at) AS DATE) AS month, COUNT(*) AS trips,
       CAST(round(CAST(SUM(t.total_amount) AS DECIMAL(38,9)), 2) AS DECIMAL(16,2)) AS revenue,
       CAST(round(CAST(AVG(t.trip_distance_miles) * 1.60934 AS DECIMAL(38,9)), 3) AS DECIMAL(8,3)) AS avg_distance_km
FROM ({TRIPS_SQL}) t
WHERE t.pickup_at >= TIMESTAMP '2023-01-01 00:00:00' AND t.pickup_at < TIMESTAMP '2025-01-01 00:00:00'
  AND t.pu_zone_id IN (SELECT zone_id FROM ({TAXI_ZONES_SQL}) z)
GROUP BY 1, 2, 3
"""


def zone_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per pickup zone and hour of the day, busiest hours ranked first."""
    return plan.zone_hour_profile(inputs.trips(spark, data_dir), inputs.zones(spark, data_dir))


ZONE_HOUR_PROFILE_SQL = f"""
WITH hourly AS (
  SELECT pu_zone_id AS zone_id, CAST(hour(pickup_at) AS INTEGER) AS hour, COUNT(*) AS trips, AVG(fare_amount) AS mean_fare
  FROM ({_rides_between("2023-01-01", "2025-01-01")}) r SEMI JOIN ({TAXI_ZONES_SQL}) z ON pu_zone_id = z.zone_id GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY trips DESC, hour) AS INTEGER) AS busy_rank FROM hourly
"""


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trips per pickup zone and day of December 2024, from the published months before it."""
    history = plan.DEFAULT_MONTHS[:-1]
    zones = inputs.zones(spark, data_dir)
    return forecast_zone_days(plan.zone_daily_stats(inputs.trips(spark, data_dir), zones, history), zones, history, plan.DEFAULT_MONTHS[-1])


def trip_drop_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a borough lost over half its usual trips, among all its days."""
    return plan.trip_drop_days(zone_daily_stats(spark, data_dir), inputs.zones(spark, data_dir))


TRIP_DROP_DAYS_SQL = f"""
WITH zones AS ({TAXI_ZONES_SQL}),
 daily AS (SELECT borough, day, SUM(trips) AS n FROM ({ZONE_DAILY_STATS_SQL}) s JOIN zones USING (zone_id) GROUP BY ALL),
 filled AS (
  SELECT b.borough, CAST(d AS DATE) AS day, CAST(COALESCE(n, 0) AS BIGINT) AS trips
  FROM (SELECT DISTINCT borough FROM zones) b CROSS JOIN range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)
  LEFT JOIN daily ON daily.borough IS NOT DISTINCT FROM b.borough AND daily.day = CAST(d AS DATE)),
 usual AS (SELECT *, CASE WHEN day >= DATE '2023-01-29' THEN AVG(trips) OVER (PARTITION BY borough ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS usual_trips
           FROM filled)
SELECT *, COALESCE(trips < usual_trips / 2, false) AS dropped FROM usual
"""


def stray_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip file: rows dated in its month, the month before or after, elsewhere, or undated."""
    return plan.stray_rows_by_file(inputs.trips(spark, data_dir))


STRAY_ROWS_BY_FILE_SQL = f"""
WITH t AS (SELECT source_file, pickup_at,
                  CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS DATE) AS file_month
           FROM ({TRIPS_SQL}) x),
     o AS (SELECT source_file, pickup_at,
                  datediff('month', file_month, CAST(date_trunc('month', pickup_at) AS DATE)) AS shift FROM t)
SELECT source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE pickup_at IS NOT NULL AND shift = 0) AS in_month,
       COUNT(*) FILTER (WHERE pickup_at IS NOT NULL AND shift = -1) AS month_before,
       COUNT(*) FILTER (WHERE pickup_at IS NOT NULL AND shift = 1) AS month_after,
       COUNT(*) FILTER (WHERE pickup_at IS NOT NULL AND shift NOT BETWEEN -1 AND 1) AS elsewhere,
       COUNT(*) FILTER (WHERE pickup_at IS NULL) AS no_pickup
FROM o GROUP BY source_file
"""
