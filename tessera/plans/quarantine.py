"""Split delivered trips into accepted ones and those with faults, which are kept apart with their reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import month_span, wall_clock
from tessera.operators.quality import outside_range, row_faults
from tessera.plans.marts import DEFAULT_MONTHS
from tessera.sources.storage import VersionedTables

ACCEPTED, QUARANTINED = "accepted_trips", "quarantined_trips"


def with_faults(trips: DataFrame, zones: DataFrame, ranges: Mapping[str, tuple[float, float]], months: Sequence[str] = DEFAULT_MONTHS) -> DataFrame:
    """Add ``faults``: the trip's columns whose value can't be right, in alphabetical order.

    A pickup time must lie in the span of ``months``, a pickup zone in the
    lookup, and the columns of ``ranges`` in theirs, where NULL is no fault.
    """
    first, after = month_span(months)
    known = zones.select(F.col("zone_id").alias("__zone")).filter("__zone IS NOT NULL").distinct()
    faults = {"pickup_at": ~((F.col("pickup_at") >= wall_clock(first)) & (F.col("pickup_at") < wall_clock(after))),
              "pu_zone_id": F.col("__zone").isNull(), **{c: outside_range(c, *span) for c, span in ranges.items()}}
    return trips.join(known, F.col("pu_zone_id") == F.col("__zone"), "left").withColumn("faults", row_faults(faults)).drop("__zone")


def quarantine_trips(tables: VersionedTables, judged: DataFrame) -> None:
    """Write accepted and faulty trips to tables of their own, in one pass; readers see both or neither."""
    table = F.when(F.size("faults") == 0, ACCEPTED).otherwise(QUARANTINED)
    tables.write_split(judged.withColumn("table", table), "table", [ACCEPTED, QUARANTINED])
