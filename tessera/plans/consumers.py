"""The apps that read the warehouse: what each asks for, and what its role lets it have."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tessera.operators.policy import AccessDenied, Claims, Policies, RoleCatalogue
from tessera.operators.relational import top_k
from tessera.plans.access import BOROUGH_CLAIM, WAREHOUSE_POLICIES
from tessera.plans.marts import mart_totals, top_zone_days_with_zone
from tessera.plans.runs import latest_runs


@dataclass(frozen=True)
class Request:
    """A question of a role, as a query over the tables that it sees; the answer has few rows, in order."""

    role: str | None
    name: str
    ask: Callable[[RoleCatalogue], DataFrame]
    claims: Mapping[str, str] = field(default_factory=dict)
    refused: bool = False


def _last_runs(see: RoleCatalogue) -> DataFrame:
    return latest_runs(see.table("export_runs"), 3).select("run_id", "status", "finished_at")


def _totals(see: RoleCatalogue) -> DataFrame:
    return see.aggregate("zone_daily_stats", mart_totals).select("sum_trips", "sum_total_revenue")


def _top_zone_days(see: RoleCatalogue) -> DataFrame:
    return top_zone_days_with_zone(see.table("zone_daily_stats"), see.table("taxi_zones")).select("day", "total_revenue", "taxi_zone.zone_name")


def kiosk_zones(see: RoleCatalogue, n: int = 4) -> DataFrame:
    """The kiosk screen: the first ``n`` zones that the kiosk sees, by name."""
    order = [F.col("zone_name").asc_nulls_last(), F.col("zone_id").asc_nulls_last()]
    return top_k(see.table("taxi_zones"), order, n).select("zone_name", "borough")


def _first_rows(table: str) -> Callable[[RoleCatalogue], DataFrame]:
    return lambda see: see.table(table).limit(5)


_NORTHGATE = {BOROUGH_CLAIM: "Northgate"}
CONSUMER_REQUESTS = (
    Request("ops", "last_runs", _last_runs),
    Request("ops", "zone_stats", _first_rows("zone_daily_stats"), refused=True),
    Request("analyst", "totals", _totals),
    Request("analyst", "top_zone_days", _top_zone_days),
    Request("analyst", "runs", _first_rows("export_runs"), refused=True),
    Request("kiosk", "zones", kiosk_zones, _NORTHGATE),
    Request("kiosk", "zone_stats", _first_rows("zone_daily_stats"), _NORTHGATE, refused=True),
    Request(None, "zones", _first_rows("taxi_zones"), refused=True),
)


def _as_text(df: DataFrame) -> DataFrame:
    """Every value as text; instants in UTC with microseconds."""
    def text(name: str, kind) -> Column:
        if isinstance(kind, TimestampType):
            utc = F.convert_timezone(None, F.lit("UTC"), F.col(name).cast("timestamp_ntz"))
            return F.date_format(utc, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.col(name).cast("string")

    return df.select(*[text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def answer_requests(spark: SparkSession, tables: Mapping[str, DataFrame], requests: Sequence[Request] = CONSUMER_REQUESTS,
                    policies: Policies = WAREHOUSE_POLICIES) -> DataFrame:
    """Put each request under its role; returns what it got, or that it was refused.

    A request that is answered though it must be refused, or refused though it
    must be answered, raises :class:`AccessDenied`.
    """
    rows = []
    for request in requests:
        try:
            found = _as_text(request.ask(RoleCatalogue(tables, policies, request.role, Claims(request.claims))))
        except AccessDenied:
            found = None
        if (found is None) != request.refused:
            raise AccessDenied(f"{request.role} {request.name}: {'refused' if found is None else 'answered'} against its policy")
        rows.append((request.role or "anonymous", request.name, found is None, None if found is None else [r.asDict() for r in found.collect()]))
    return spark.createDataFrame(rows, "role string, request string, denied boolean, answer array<map<string,string>>")
