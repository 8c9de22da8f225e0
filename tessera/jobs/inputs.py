"""Input tables of the warehouse, read under their contracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.marts import DEFAULT_MONTHS, build_marts
from tessera.sources.contract import TRIP_CONTRACT, contract_scan
from tessera.sources.tables import load_table
from tessera.sources.zones import zones_from_lookup


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered trips under the trip column contract."""
    return contract_scan(load_table(spark, data_dir, "trip_records"), TRIP_CONTRACT)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup as the raw zones table (id cast to integer, names renamed)."""
    return zones_from_lookup(load_table(spark, data_dir, "zone_lookup"))


def marts(spark: SparkSession, data_dir: str, months: Sequence[str] = DEFAULT_MONTHS) -> dict[str, DataFrame]:
    """The three marts as lazy plans for jobs that read them once.

    Each fact mart aggregates the trips directly: such a job hands its plan
    to the caller and could not release a shared cache.  The export and
    refresh paths, which write the marts themselves, share one cached scan
    instead (``build_marts_shared``).
    """
    return build_marts(trips(spark, data_dir), zones(spark, data_dir), months)
