"""The zone lookup: a headed CSV of ids, boroughs, zone names and service zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_csv_text

# Lookup header and the raw zones table's column for each.
ZONE_CONTRACT = (
    ("LocationID", "zone_id"),
    ("Borough", "borough"),
    ("Zone", "zone_name"),
    ("service_zone", "service_zone"),
)


def zones_from_lookup(lookup: DataFrame) -> DataFrame:
    """Cast the id to an integer and rename; text is kept exactly as read."""
    by_lower = {name.lower(): name for name in lookup.columns}
    missing = [src for src, _ in ZONE_CONTRACT if src.lower() not in by_lower]
    if missing:
        raise ValueError(f"zone lookup lacks columns: {', '.join(missing)}")
    cols = []
    for src, dst in ZONE_CONTRACT:
        column = F.col(f"`{by_lower[src.lower()]}`")
        cols.append((column.cast("int") if dst == "zone_id" else column.cast("string")).alias(dst))
    return lookup.select(*cols)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup CSV as text columns."""
    return read_csv_text(spark, path)
