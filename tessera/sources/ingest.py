"""Incremental ingest into the raw layer of a warehouse.

Sources are loaded at most once: a source whose URL is in the ingest log is
skipped.  Trip files are gated on size *before* anything is written, then
written into the raw trips table partitioned by source file with dynamic
partition overwrite, and only then logged.  A crash between the write and
the log therefore leaves a partition that the rerun overwrites, never a
duplicate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import GateFailed, enforce, source_size_gate
from tessera.sources.contract import TRIP_CONTRACT, ColumnContract, contract_report, contract_scan
from tessera.sources.storage import PointerLog, VersionedTables, dealt, has_files, path_exists
from tessera.sources.zones import zones_from_lookup

INGEST_LOG_SCHEMA = "source_url string, ingested_at timestamp_ntz, row_count bigint"

REPORT_SCHEMA = "source_file string, column_name string, present boolean, bad_values bigint, passed boolean"

StepHook = Callable[[str], None]


def write_trips(trips: DataFrame, path: str, delivery: str, source_col: str = "source_file") -> None:
    """Add one delivery of trips to the raw table at ``path``.

    Every source file and delivery has its own partition, so writing a
    delivery again replaces it and leaves all others alone.
    """
    (dealt(trips, source_col).withColumn("delivery", F.lit(delivery))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(source_col, "delivery").parquet(path))


def replace_file(rows: DataFrame, path: str, file_name: str, by: Sequence[str] = ()) -> None:
    """Put ``rows`` in place of all that the table at ``path`` holds of one source file."""
    folder = rows.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(file_name)
    (rows.drop("source_file").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*by).parquet(f"{path}/source_file={folder}"))


def read_trips(spark: SparkSession, path: str, contract: ColumnContract = TRIP_CONTRACT) -> DataFrame:
    """All trips of the raw table at ``path``, whatever delivery brought them."""
    return spark.read.schema(contract.target_schema).parquet(path).select(contract.target_schema.fieldNames())


def monthly_urls(template: str, months: Sequence[str]) -> list[str]:
    """Source URLs of pinned months, from a template with a ``{month}`` field."""
    return [template.format(month=m) for m in months]


def url_file_name(url: str) -> str:
    """The last segment of a source URL: the name rows are tagged with."""
    return url.rstrip("/").rsplit("/", 1)[-1]


@dataclass(frozen=True)
class DataSource:
    """What a warehouse holds: a table of facts, a dimension, and the marts published from them."""

    facts: str
    dimension: str
    contract: ColumnContract
    shape_dimension: Callable[[DataFrame], DataFrame]
    marts: tuple[str, ...]
    # Facts are sorted by this column within each file, so that range reads skip row groups.
    cluster_by: str | None = None


TAXI_SOURCE = DataSource("trips", "zones", TRIP_CONTRACT, zones_from_lookup,
                         ("taxi_zones", "zone_daily_stats", "payment_daily_stats"), "pickup_at")


@dataclass
class Warehouse:
    """Folder layout of one warehouse under ``root`` (a shared file system path).

    ``source`` says what it holds, taxi trips by default; ``raw_trips`` and
    ``raw_zones`` are then its facts and its dimension.
    """

    spark: SparkSession
    root: str
    source: DataSource = TAXI_SOURCE
    publications: PointerLog = field(init=False)
    tables: VersionedTables = field(init=False)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        self.publications = PointerLog(self.spark, f"{self.root}/publications")
        self.tables = VersionedTables(self.spark, f"{self.root}/versions")

    @property
    def raw_trips(self) -> str:
        return f"{self.root}/raw/{self.source.facts}"

    @property
    def raw_zones(self) -> str:
        return f"{self.root}/raw/{self.source.dimension}"

    @property
    def subtotals(self) -> str:
        return f"{self.root}/raw/subtotals"

    @property
    def ingest_log(self) -> str:
        return f"{self.root}/raw/ingest_log"

    @property
    def run_events(self) -> str:
        return f"{self.root}/export_runs"

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def staging_dir(self, run_id: str) -> str:
        return f"{self.root}/staging/{run_id}"

    def deliveries(self) -> DataFrame:
        """One row per source: its latest log record, and whether it came as a whole ``file`` or by ``stream``."""
        schema = f"{INGEST_LOG_SCHEMA}, delivery string"
        if not path_exists(self.spark, self.ingest_log):
            return self.spark.createDataFrame([], schema)
        log = self.spark.read.schema(schema).parquet(self.ingest_log)
        latest = log.groupBy("source_url").agg(F.max(F.struct("ingested_at", "row_count", "delivery")).alias("latest"))
        return latest.select("source_url", "latest.*").fillna("file", "delivery")

    def read_ingest_log(self) -> DataFrame:
        return self.deliveries().drop("delivery")

    def append_ingest_log(self, rows: DataFrame, delivery: str = "file") -> None:
        rows.select("source_url", F.col("ingested_at").cast("timestamp_ntz"), F.col("row_count").cast("bigint"), F.lit(delivery).alias("delivery")) \
            .coalesce(1).write.mode("append").parquet(self.ingest_log)

    def read_raw_trips(self) -> DataFrame:
        """Raw facts with the contract's schema.

        Giving the schema keeps the partition column (the file name) a string
        even when names look like dates or numbers.
        """
        return read_trips(self.spark, self.raw_trips, self.source.contract)

    def read_raw_zones(self) -> DataFrame:
        return self.spark.read.parquet(self.raw_zones)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ingest_zones(wh: Warehouse, lookup: DataFrame, url: str, now: dt.datetime | None = None) -> DataFrame:
    """Load the zone lookup into raw zones once; when the table exists, leave it.

    The lookup is written as one file, which appears whole or not at all, so a
    stopped load is simply repeated.  Its URL and row count go to the ingest log
    unless they are there already.
    """
    spark = wh.spark
    if not has_files(spark, wh.raw_zones):
        wh.source.shape_dimension(lookup).coalesce(1).write.mode("append").parquet(wh.raw_zones)
    zones = wh.read_raw_zones()
    if wh.read_ingest_log().filter(F.col("source_url") == url).isEmpty():
        wh.append_ingest_log(spark.createDataFrame([(url, now or _now(), zones.count())], INGEST_LOG_SCHEMA))
    return zones


SourceReader = Callable[[Sequence[str]], DataFrame]


def table_source_reader(table: DataFrame, contract: ColumnContract = TRIP_CONTRACT) -> SourceReader:
    """Sources that are slices of one table tagged by file name (one pruned scan)."""
    def read(urls: Sequence[str]) -> DataFrame:
        names = [url_file_name(u) for u in urls]
        scanned = contract_scan(table, contract)
        return scanned.filter(F.col(contract.source_file).isin(names))
    return read


def file_source_reader(spark: SparkSession, contract: ColumnContract = TRIP_CONTRACT) -> SourceReader:
    """Sources that are Parquet files, one per URL.

    Files may differ in physical types, so each is read and cast under the
    contract on its own and the results are unioned by name.
    """
    def read(urls: Sequence[str]) -> DataFrame:
        frames = [contract_scan(spark.read.parquet(u), contract, source_file=url_file_name(u)) for u in urls]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
    return read


def pending_sources(wh: Warehouse, urls: Sequence[str]) -> list[str]:
    """URLs not yet loaded as whole files, in the given order; what a stream brought of one doesn't count.

    Only the log's URLs reach the driver: one short row per loaded file.
    """
    listed = wh.spark.createDataFrame([(u,) for u in dict.fromkeys(urls)], "source_url string")
    missing = {r["source_url"] for r in listed.join(wh.deliveries().filter("delivery = 'file'"), "source_url", "left_anti").collect()}
    return [u for u in dict.fromkeys(urls) if u in missing]


def _streamed_files(wh: Warehouse, names: Sequence[str]) -> list[str]:
    """Which of the files have raw rows that a stream brought, logged or not."""
    if not path_exists(wh.spark, wh.raw_trips):
        return []
    schema = wh.source.contract.target_schema.add("delivery", "string")
    rows = wh.spark.read.schema(schema).parquet(wh.raw_trips).filter(F.col("source_file").isin(list(names)) & (F.col("delivery") != "file"))
    return [r["source_file"] for r in rows.select("source_file").distinct().collect()]


def forget_subtotals(wh: Warehouse, names: Sequence[str]) -> None:
    """Empty the stored subtotals of files whose raw rows changed; they are made again when needed."""
    if path_exists(wh.spark, wh.subtotals):
        held = wh.spark.read.parquet(wh.subtotals)
        for row in held.filter(F.col("source_file").isin(list(names))).select("source_file").distinct().collect():
            replace_file(held.limit(0), wh.subtotals, row["source_file"])


def ingest_stream_batch(wh: Warehouse, trips: DataFrame, delivery: str, folder_url: str) -> None:
    """Add a batch of streamed trips to the raw table and log how much of each file has arrived.

    Trips of files that were loaded whole are there already and are passed
    over.  A batch that is repeated after a stop replaces itself.
    """
    spark = wh.spark
    whole = wh.deliveries().filter("delivery = 'file'").select(F.substring_index("source_url", "/", -1).alias("source_file"))
    fresh = trips.join(whole, "source_file", "left_anti").select(trips.columns)
    names = [r["source_file"] for r in fresh.select("source_file").distinct().collect()]
    if not names:
        return
    write_trips(fresh, wh.raw_trips, delivery)
    forget_subtotals(wh, names)
    held = wh.read_raw_trips().filter(F.col("source_file").isin(names)).groupBy("source_file").count().collect()
    wh.append_ingest_log(spark.createDataFrame([(f"{folder_url.rstrip('/')}/{r['source_file']}", _now(), r["count"]) for r in held], INGEST_LOG_SCHEMA), "stream")


def ingest_trip_files(wh: Warehouse, urls: Sequence[str], read_sources: SourceReader, min_rows: int = 1000,
                      now: dt.datetime | None = None, on_step: StepHook | None = None,
                      source_col: str = "source_file") -> DataFrame:
    """Append pending trip files to raw trips, in order, gated on size.

    All pending files are counted in one aggregation first.  Files before the
    first one under ``min_rows`` are written in one job (partitioned by file,
    dynamic overwrite) and logged; then the undersized file stops the run with
    :class:`GateFailed`, leaving it and later files unwritten.  Returns the
    rows this run appended, read back from the raw table.
    """
    spark = wh.spark
    step = on_step or (lambda _name: None)
    pending = pending_sources(wh, urls)
    if not pending:
        return wh.read_raw_trips().limit(0) if path_exists(spark, wh.raw_trips) else \
            read_sources(list(urls)[:1]).limit(0)
    batch = read_sources(pending)
    names = [url_file_name(u) for u in pending]
    counts = {r["source_file"]: r["rows"] for r in source_size_gate(batch, names, min_rows, source_col).collect()}
    accepted: list[str] = []
    failure = None
    for url in pending:
        if counts[url_file_name(url)] < min_rows:
            failure = f"source {url_file_name(url)} has {counts[url_file_name(url)]} rows, fewer than {min_rows}"
            break
        accepted.append(url)
    accepted_names = [url_file_name(u) for u in accepted]
    if accepted:
        step("trips_checked")
        accepted_rows = batch.filter(F.col(source_col).isin(accepted_names))
        if wh.source.cluster_by:
            accepted_rows = accepted_rows.sortWithinPartitions(source_col, wh.source.cluster_by)
        streamed = _streamed_files(wh, accepted_names)
        for name in streamed:
            whole = accepted_rows.filter(F.col(source_col) == name).withColumn("delivery", F.lit("file"))
            replace_file(whole, wh.raw_trips, name, ["delivery"])
        if len(streamed) < len(accepted_names):
            write_trips(accepted_rows.filter(~F.col(source_col).isin(streamed)), wh.raw_trips, "file", source_col)
        forget_subtotals(wh, accepted_names)
        step("trips_written")
        ingested_at = now or _now()
        wh.append_ingest_log(spark.createDataFrame(
            [(u, ingested_at, counts[url_file_name(u)]) for u in accepted], INGEST_LOG_SCHEMA))
        step("trips_logged")
    if failure:
        raise GateFailed(failure)
    if not accepted:
        return batch.limit(0)
    return wh.read_raw_trips().filter(F.col(source_col).isin(accepted_names))


def ingest_checked_files(wh: Warehouse, urls: Sequence[str], min_rows: int = 1000) -> DataFrame:
    """Load Parquet files only if all of them meet the column contract; returns the check's report.

    Publishers rename and retype columns over the years.  Every pending file is
    checked before any is loaded, and one failing column stops them all with
    :class:`GateFailed`.
    """
    pending = pending_sources(wh, urls)
    if not pending:
        return wh.spark.createDataFrame([], REPORT_SCHEMA)
    found = contract_report({url_file_name(u): wh.spark.read.parquet(u) for u in pending}, wh.source.contract).collect()
    report = wh.spark.createDataFrame(found, REPORT_SCHEMA)
    enforce(report, "column contract")
    ingest_trip_files(wh, pending, file_source_reader(wh.spark, wh.source.contract), min_rows)
    return report
