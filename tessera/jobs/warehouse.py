"""Warehouse jobs: ingest, mart refresh, staging, publishing, backfill, upsert,
mutations and inspection.  Each job builds its warehouse in a fresh folder
under the session's shared folder (``spark.checkpoint.dir``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import months_between, wall_clock
from tessera.jobs import inputs
from tessera.jobs.marts import (
    TAXI_ZONES_SQL,
    TRIPS_SQL,
    ZONE_DAILY_STATS_SQL,
    payment_daily_stats_sql,
    zone_daily_stats_sql,
)
from tessera.operators.mutate import delete_where, update_where, upsert
from tessera.plans import deliveries
from tessera.plans import export as ex
from tessera.plans.marts import DEFAULT_MONTHS, MART_NAMES, build_marts_shared, zone_daily_stats
from tessera.plans.publications import reconcile_marts, zone_day_changes
from tessera.plans.revisions import add_publications, read_history, started_versions
from tessera.plans.runs import run_ledger
from tessera.session import fresh_dir
from tessera.sources.ingest import Warehouse, ingest_trip_files, ingest_zones, monthly_urls, table_source_reader, url_file_name
from tessera.sources.storage import VersionedTables
from tessera.sources.tables import load_table

# Where the data set's files are published: one trip file per month and the
# zone lookup.  Rows of trip_records are tagged with their file's name.
TRIP_URL_TEMPLATE = "https://trip-data.example.test/trip-data/yellow_tripdata_{month}.parquet"
LOOKUP_URL = "https://trip-data.example.test/misc/zone_lookup.csv"
MONTHLY_FILE = r"^yellow_tripdata_(\d{4}-\d{2})\.parquet$"
MIN_SOURCE_ROWS = 1000


def trip_urls(months) -> list[str]:
    """URLs of the monthly trip files of ``months``."""
    return monthly_urls(TRIP_URL_TEMPLATE, months)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """An empty warehouse in a fresh folder under the shared folder."""
    return Warehouse(spark, fresh_dir(spark, "warehouse"))


def _reader(spark, data_dir):
    return table_source_reader(load_table(spark, data_dir, "trip_records"))


def loaded_warehouse(spark: SparkSession, data_dir: str, leave_out: str | None = None, min_rows: int = 0) -> Warehouse:
    """A fresh warehouse that has ingested the zone lookup and every delivered trip file but ``leave_out``."""
    wh = new_warehouse(spark)
    ingest_zones(wh, load_table(spark, data_dir, "zone_lookup"), LOOKUP_URL)
    files = load_table(spark, data_dir, "trip_records").select("source_file").distinct().collect()
    folder = TRIP_URL_TEMPLATE.rsplit("/", 1)[0]
    urls = [url for row in sorted(files) if (url := f"{folder}/{row['source_file']}") != leave_out]
    ingest_trip_files(wh, urls, _reader(spark, data_dir), min_rows)
    return wh


def _counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(m, counts[m]) for m in MART_NAMES], "mart string, rows bigint")


def zone_lookup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup into a new warehouse's raw zones (once) and return them."""
    return ingest_zones(new_warehouse(spark), load_table(spark, data_dir, "zone_lookup"), LOOKUP_URL)


def trip_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pinned trip files not yet in the given ingest log; returns appended rows."""
    wh = new_warehouse(spark)
    wh.append_ingest_log(load_table(spark, data_dir, "ingest_log"))
    return ingest_trip_files(wh, trip_urls(DEFAULT_MONTHS), _reader(spark, data_dir), MIN_SOURCE_ROWS)


def export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One export into an empty warehouse; returns the run's ledger row."""
    wh = new_warehouse(spark)
    run_id = ex.export_run(wh, trip_urls(DEFAULT_MONTHS), _reader(spark, data_dir),
                           load_table(spark, data_dir, "zone_lookup"), LOOKUP_URL, DEFAULT_MONTHS, MIN_SOURCE_ROWS)
    ledger = run_ledger(ex.read_run_events(wh))
    return ledger.filter(F.col("run_id") == run_id).select("run_id", "status", "rows_loaded", "error")


class RunStopped(BaseException):
    """Stands for a kill: not an ``Exception``, so the run records no outcome."""


def export_rerun_after_stop(spark: SparkSession, data_dir: str, stop_at: str = "trips_written") -> DataFrame:
    """Stop an export after it wrote raw trips but before logging them, rerun it,
    and report the published row count of each mart."""
    wh = new_warehouse(spark)
    lookup = load_table(spark, data_dir, "zone_lookup")

    def stop(step: str) -> None:
        if step == stop_at:
            raise RunStopped(step)

    args = (trip_urls(DEFAULT_MONTHS), _reader(spark, data_dir), lookup, LOOKUP_URL, DEFAULT_MONTHS, MIN_SOURCE_ROWS)
    try:
        ex.export_run(wh, *args, on_step=stop)
    except RunStopped:
        pass
    ex.export_run(wh, *args)
    published = ex.published_marts(wh)
    if published is None:
        # Nothing could be published (a gate or constraint failed both times).
        return _counts_frame(spark, {name: 0 for name in MART_NAMES})
    from tessera.operators.quality import row_counts

    return row_counts({name: published[name] for name in MART_NAMES})


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every mart of a loaded warehouse; one row per mart with its row count."""
    wh = loaded_warehouse(spark, data_dir)
    return _counts_frame(spark, ex.refresh_marts(wh, DEFAULT_MONTHS))


def _staged(wh: Warehouse, trips: DataFrame, zones: DataFrame, months=DEFAULT_MONTHS) -> str:
    """Build and stage the three marts from one scan of the trips; returns the run id."""
    run_id = ex.new_run_id()
    marts = build_marts_shared(trips, zones, months)
    try:
        ex.stage_marts(wh, marts, run_id)
    finally:
        marts.release()
    return run_id


def publish_given(wh: Warehouse, trips: DataFrame, zones: DataFrame, months=DEFAULT_MONTHS) -> str:
    """Publish the marts of given trips as they are, gated on size only; returns the run id."""
    run_id = _staged(wh, trips, zones, months)
    ex.publish_snapshot(wh, run_id, audit=None)
    return run_id


def stage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the marts under a fresh per-run folder; counts read back from it."""
    wh = new_warehouse(spark)
    run_id = _staged(wh, inputs.trips(spark, data_dir), inputs.zones(spark, data_dir))
    from tessera.operators.quality import row_counts

    return row_counts(ex.read_snapshot(wh, run_id))


def atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 2024 marts, then gate and publish the full-span marts over them."""
    wh = new_warehouse(spark)
    trips, zones = inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    publish_given(wh, trips, zones, months_between("2024-01", "2024-12"))
    second = _staged(wh, trips, zones)
    # The size gate alone decides here; an export audits the constraints as well.
    return ex.publish_snapshot(wh, second, audit=None, raise_on_failure=False)


def publication_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-days that readers saw change when the file of December 2024 was published and the span moved by a month."""
    wh = new_warehouse(spark)
    trips, zones = inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    held = trips.filter(F.col("source_file") != url_file_name(TRIP_URL_TEMPLATE.format(month="2024-12")))
    publish_given(wh, held, zones, months_between("2023-01", "2024-11"))
    latest = publish_given(wh, trips, zones, months_between("2023-02", "2024-12"))
    before = ex.read_snapshot(wh, ex.published_before(wh, latest))
    return zone_day_changes(before["zone_daily_stats"], ex.published_marts(wh)["zone_daily_stats"])


def zone_day_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What readers saw of each zone-day after every monthly publication; the last month joins a stored history."""
    wh = new_warehouse(spark)
    deliveries.store_subtotals(wh, deliveries.file_subtotals(inputs.trips(spark, data_dir)))
    history = f"{wh.root}/zone-day-history"
    for publications in (DEFAULT_MONTHS[:-1], DEFAULT_MONTHS[-1:]):
        add_publications(history, started_versions(deliveries.read_subtotals(wh), inputs.zones(spark, data_dir), DEFAULT_MONTHS, publications, MONTHLY_FILE))
    return read_history(spark, history)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published daily marts against the raw trips, day by day."""
    wh = new_warehouse(spark)
    trips = inputs.trips(spark, data_dir)
    publish_given(wh, trips, inputs.zones(spark, data_dir))
    return reconcile_marts(trips, ex.published_marts(wh))


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of a warehouse loaded from scratch and refreshed."""
    wh = loaded_warehouse(spark, data_dir)
    ex.refresh_marts(wh, DEFAULT_MONTHS)
    return ex.table_inventory(wh)


def warehouse_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tables and marts with their row counts, then the logged files; only reads, and writes nothing."""
    tables = {("raw", "trips"): inputs.trips(spark, data_dir), ("raw", "zones"): inputs.zones(spark, data_dir)}
    tables |= {("marts", name): mart for name, mart in inputs.marts(spark, data_dir).items()}
    return ex.overview(tables, load_table(spark, data_dir, "ingest_log"))


def backfilled_marts(spark: SparkSession, data_dir: str, month: str = "2024-12",
                     min_rows: int = 0) -> dict[str, DataFrame]:
    """Both fact marts after backfilling ``month`` into a warehouse holding the months before it."""
    before, url = [m for m in DEFAULT_MONTHS if m < month], TRIP_URL_TEMPLATE.format(month=month)
    wh = loaded_warehouse(spark, data_dir, leave_out=url)
    deliveries.build_from_subtotals(wh, before)
    return deliveries.backfill_month(wh, month, before, url, _reader(spark, data_dir), min_rows)


def backfill_month(spark: SparkSession, data_dir: str, month: str = "2024-12", min_rows: int = 0) -> DataFrame:
    """The zone-day mart after backfilling one month into a warehouse holding the months before it."""
    return backfilled_marts(spark, data_dir, month, min_rows)["zone_daily_stats"]


def mart_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotals per trip file, day, pickup zone and payment label, stored for building marts."""
    wh = new_warehouse(spark)
    deliveries.store_subtotals(wh, deliveries.file_subtotals(inputs.trips(spark, data_dir)))
    return deliveries.read_subtotals(wh)


def zone_day_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zone-days of mid to late 2024 into those of 2023 to mid 2024."""
    trips, zones = inputs.trips(spark, data_dir), inputs.zones(spark, data_dir)
    target = zone_daily_stats(trips, zones, months_between("2023-01", "2024-06"))
    updates = zone_daily_stats(trips, zones, months_between("2024-06", "2024-12"))
    tables = VersionedTables(spark, fresh_dir(spark, "tables"))
    # Stored first: the upsert reads them for its key check, to find replaced rows and to add them.
    tables.write("updates", updates)
    tables.write("zone_daily_stats", upsert(target, tables.read("updates"), ["zone_id", "day"]))
    return tables.read("zone_daily_stats")


# Cut-offs of the example changes to articles.
UPDATE_BEFORE = dt.datetime(2023, 7, 1)
DELETE_BEFORE = dt.datetime(2023, 4, 1)


def update_where_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unpublished articles created before July 2023, as a new table version."""
    articles = load_table(spark, data_dir, "articles")
    pred = (F.col("created_at") < wall_clock(UPDATE_BEFORE)) & (F.col("is_published") == F.lit(False))
    tables = VersionedTables(spark, fresh_dir(spark, "tables"))
    tables.write("articles", update_where(articles, pred, {"is_published": F.lit(True)}))
    return tables.read("articles")


def delete_where_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unpublished articles created before April 2023, as a new table version."""
    articles = load_table(spark, data_dir, "articles")
    pred = (F.col("is_published") == F.lit(False)) & (F.col("created_at") < wall_clock(DELETE_BEFORE))
    tables = VersionedTables(spark, fresh_dir(spark, "tables"))
    tables.write("articles", delete_where(articles, pred))
    return tables.read("articles")


# --- SQL statements of the results ------------------------------------------

ZONE_LOOKUP_INGEST_SQL = TAXI_ZONES_SQL

TRIP_FILE_INGEST_SQL = f"""
SELECT * FROM ({TRIPS_SQL}) t
WHERE source_file NOT IN (SELECT regexp_extract(source_url, '[^/]*$') FROM ingest_log)
  AND source_file IN (SELECT 'yellow_tripdata_' || strftime(m, '%Y-%m') || '.parquet'
                      FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m))
"""

MART_COUNTS_SQL = f"""
SELECT 'taxi_zones' AS mart, CAST(COUNT(*) AS BIGINT) AS rows FROM ({TAXI_ZONES_SQL}) z
UNION ALL SELECT 'zone_daily_stats', CAST(COUNT(*) AS BIGINT) FROM ({ZONE_DAILY_STATS_SQL}) s
UNION ALL SELECT 'payment_daily_stats', CAST(COUNT(*) AS BIGINT) FROM ({payment_daily_stats_sql()}) p
"""

EXPORT_RERUN_AFTER_STOP_SQL = MART_COUNTS_SQL
MART_REFRESH_SQL = MART_COUNTS_SQL
STAGE_SNAPSHOT_SQL = MART_COUNTS_SQL

ATOMIC_PUBLISH_SQL = f"""
WITH staged AS ({MART_COUNTS_SQL}),
     published AS (
       SELECT 'taxi_zones' AS mart, COUNT(*) AS rows FROM ({TAXI_ZONES_SQL}) z
       UNION ALL SELECT 'zone_daily_stats', COUNT(*) FROM ({zone_daily_stats_sql("2024-01-01")}) s
       UNION ALL SELECT 'payment_daily_stats', COUNT(*) FROM ({payment_daily_stats_sql("2024-01-01")}) p)
SELECT s.mart, s.rows AS staged_rows, CAST(p.rows AS BIGINT) AS published_rows,
       s.rows > 0 AND (p.rows = 0 OR s.rows >= 0.5 * p.rows) AS passed
FROM staged s JOIN published p USING (mart)
"""

TABLE_INVENTORY_SQL = f"""
SELECT 'raw' AS schema_name, 'trips' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM trip_records
UNION ALL SELECT 'raw', 'zones', CAST(COUNT(*) AS BIGINT) FROM zone_lookup
UNION ALL SELECT 'marts', mart, rows FROM ({MART_COUNTS_SQL}) m
"""

_WITHOUT_DECEMBER = f"{TRIPS_SQL} WHERE source_file <> 'yellow_tripdata_2024-12.parquet'"

PUBLICATION_DIFF_SQL = f"""
SELECT zone_id, day, CASE WHEN a.trips IS NULL THEN 'removed' WHEN b.trips IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.trips AS trips_before, a.trips AS trips_after, b.total_revenue AS revenue_before, a.total_revenue AS revenue_after
FROM ({zone_daily_stats_sql("2023-01-01", "2024-12-01").replace(TRIPS_SQL, _WITHOUT_DECEMBER)}) b
FULL JOIN ({zone_daily_stats_sql("2023-02-01", "2025-01-01")}) a USING (zone_id, day)
WHERE a.trips IS DISTINCT FROM b.trips OR a.total_revenue IS DISTINCT FROM b.total_revenue
   OR a.avg_distance_km IS DISTINCT FROM b.avg_distance_km OR a.avg_tip_pct IS DISTINCT FROM b.avg_tip_pct
"""

# Every publication in full, one beside the other; a version is where one differs from the one before.
ZONE_DAY_REVISIONS_SQL = f"""
WITH rides AS (
  SELECT *, CAST(pickup_at AS DATE) AS day, regexp_extract(source_file, '^yellow_tripdata_([0-9]{{4}}-[0-9]{{2}})[.]parquet$', 1) AS file_month,
         CASE WHEN fare_amount >= 1 THEN CASE WHEN tip_amount <= 10 * fare_amount THEN tip_amount / fare_amount ELSE 10 END END AS ratio
  FROM ({TRIPS_SQL}) t SEMI JOIN ({TAXI_ZONES_SQL}) z ON pu_zone_id = z.zone_id WHERE pickup_at >= DATE '2023-01-01'
), published AS (
  SELECT pu_zone_id AS zone_id, day, CAST(m AS DATE) AS published, COUNT(*) AS trips,
         round(SUM(total_amount)::DECIMAL(38,9), 2)::DECIMAL(14,2) AS total_revenue,
         round((1.60934 * AVG(trip_distance_miles))::DECIMAL(38,9), 3)::DECIMAL(8,3) AS avg_distance_km,
         round(AVG(ratio)::DECIMAL(38,9), 4)::DECIMAL(6,4) AS avg_tip_pct
  FROM rides JOIN range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(m)
    ON day < m + INTERVAL 1 MONTH AND file_month <= strftime(m, '%Y-%m')
  GROUP BY ALL
), versions AS (
  SELECT *, lag((trips, total_revenue, avg_distance_km, avg_tip_pct)) OVER w IS DISTINCT FROM (trips, total_revenue, avg_distance_km, avg_tip_pct) AS new
  FROM published WINDOW w AS (PARTITION BY zone_id, day ORDER BY published)
)
SELECT zone_id, day, published, lead(published) OVER (PARTITION BY zone_id, day ORDER BY published) AS replaced,
       trips, total_revenue, avg_distance_km, avg_tip_pct
FROM versions WHERE new
"""

MART_RECONCILIATION_SQL = f"""
WITH raw AS (
  SELECT CAST(pickup_at AS DATE) AS day, COUNT(*) AS raw_trips, COUNT(*) FILTER (WHERE z.zone_id IS NULL) AS unzoned_trips,
         round(CAST(COALESCE(SUM(total_amount) FILTER (WHERE z.zone_id IS NULL), 0) AS DECIMAL(38,9)), 2) AS unzoned_revenue
  FROM ({TRIPS_SQL}) t LEFT JOIN (SELECT DISTINCT zone_id FROM ({TAXI_ZONES_SQL})) z ON pu_zone_id = z.zone_id
  WHERE pickup_at >= DATE '2023-01-01' AND pickup_at < DATE '2025-01-01' GROUP BY 1),
 by_zone AS (SELECT day, SUM(trips) AS n, SUM(total_revenue) AS amount FROM ({ZONE_DAILY_STATS_SQL}) s GROUP BY day),
 by_label AS (SELECT day, SUM(trips) AS n, SUM(total_amount) AS amount FROM ({payment_daily_stats_sql()}) p GROUP BY day)
SELECT day, raw_trips, CAST(COALESCE(z.n, 0) AS BIGINT) AS zone_trips, unzoned_trips, CAST(COALESCE(p.n, 0) AS BIGINT) AS payment_trips,
       CAST(COALESCE(z.amount, 0) AS DECIMAL(24,2)) AS zone_revenue, CAST(unzoned_revenue AS DECIMAL(24,2)) AS unzoned_revenue,
       CAST(COALESCE(p.amount, 0) AS DECIMAL(24,2)) AS payment_revenue, true AS reconciled
FROM raw LEFT JOIN by_zone z USING (day) LEFT JOIN by_label p USING (day)
"""

MART_SUBTOTALS_SQL = f"""
WITH labels(code, label) AS (
  VALUES (1, 'credit_card'), (2, 'cash'), (3, 'no_charge'), (4, 'dispute'), (5, 'unknown'), (6, 'voided')
), scored AS (
  SELECT t.*, CASE WHEN fare_amount >= 1 THEN CASE WHEN tip_amount <= 10 * fare_amount THEN tip_amount / fare_amount ELSE 10 END END AS ratio,
         COALESCE(label, 'other') AS method
  FROM ({TRIPS_SQL}) t LEFT JOIN labels ON t.payment_type = code WHERE pickup_at IS NOT NULL
)
SELECT source_file, CAST(pickup_at AS DATE) AS day, pu_zone_id AS zone_id, method AS payment_type, COUNT(*) AS trips,
       COUNT(total_amount) AS amounts, round(COALESCE(SUM(total_amount), 0), 6) AS amount_sum,
       COUNT(trip_distance_miles) AS miles, round(COALESCE(SUM(trip_distance_miles), 0), 6) AS miles_sum,
       COUNT(ratio) AS tip_ratios, round(COALESCE(SUM(ratio), 0), 6) AS tip_ratio_sum
FROM scored GROUP BY ALL
"""

BACKFILL_MONTH_SQL = ZONE_DAILY_STATS_SQL
ZONE_DAY_UPSERT_SQL = ZONE_DAILY_STATS_SQL

UPDATE_WHERE_SQL = """
SELECT id, title, author_id,
       CASE WHEN created_at < TIMESTAMP '2023-07-01 00:00:00' AND is_published = false THEN true
            ELSE is_published END AS is_published,
       created_at
FROM articles
"""

DELETE_WHERE_SQL = """
SELECT id, title, author_id, is_published, created_at FROM articles
WHERE NOT COALESCE(is_published = false AND created_at < TIMESTAMP '2023-04-01 00:00:00', false)
"""
