"""Column contracts: the fixed shape a source must have before it is ingested.

A contract names, for each kept column, the source column, the target name and
the target type.  Applying it keeps, casts and renames exactly those columns;
extra source columns are ignored and a missing one fails loudly, before any
row is read.  The contract is a value, so a different source only needs a
different contract.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


class ContractError(ValueError):
    """A source does not meet its column contract."""


@dataclass(frozen=True)
class ContractColumn:
    """One kept column: its source name, its name after ingest and its type."""

    source: str
    target: str
    dtype: DataType


@dataclass(frozen=True)
class ColumnContract:
    """The kept columns of a source, plus the column tagging rows with their file."""

    columns: tuple[ContractColumn, ...]
    # Name of the column tagging each row with the file it came from.
    source_file: str = "source_file"

    @property
    def target_names(self) -> list[str]:
        return [c.target for c in self.columns] + [self.source_file]

    @property
    def target_schema(self) -> StructType:
        """Schema of rows under the contract, the file tag last."""
        return StructType([StructField(c.target, c.dtype, True) for c in self.columns]
                          + [StructField(self.source_file, StringType(), True)])


def _cast(column: Column, source_type: DataType, target_type: DataType) -> Column:
    # Floating values headed for an integer round to nearest, ties to even,
    # instead of Spark's truncation (2.7 -> 3, 2.5 -> 2).
    if isinstance(target_type, _INTEGRAL) and isinstance(source_type, _FRACTIONAL):
        return F.bround(column, 0).cast(target_type)
    return column.cast(target_type)


def contract_scan(df: DataFrame, contract: ColumnContract, source_file: str | Column | None = None) -> DataFrame:
    """Apply ``contract`` to ``df``.

    Source names match case-insensitively.  ``source_file`` tags the rows: a
    file name (string), any column expression, or, when omitted, the source's
    own column of that name, kept verbatim.
    """
    by_lower = {field.name.lower(): field for field in df.schema.fields}
    missing = [c.source for c in contract.columns if c.source.lower() not in by_lower]
    if source_file is None and contract.source_file.lower() not in by_lower:
        missing.append(contract.source_file)
    if missing:
        raise ContractError(f"source lacks contract columns: {', '.join(missing)}")
    out = []
    for c in contract.columns:
        field = by_lower[c.source.lower()]
        out.append(_cast(F.col(f"`{field.name}`"), field.dataType, c.dtype).alias(c.target))
    if source_file is None:
        tag = F.col(f"`{by_lower[contract.source_file.lower()].name}`").cast(StringType())
    elif isinstance(source_file, str):
        tag = F.lit(source_file)
    else:
        tag = source_file
    out.append(tag.alias(contract.source_file))
    return df.select(*out)


def _try_cast(column: Column, source_type: DataType, target_type: DataType) -> Column:
    """Like ``_cast``, but NULL where a value can't be converted."""
    rounded = isinstance(target_type, _INTEGRAL) and isinstance(source_type, _FRACTIONAL)
    return (F.bround(column, 0) if rounded else column).try_cast(target_type)


def contract_report(files: Mapping[str, DataFrame], contract: ColumnContract) -> DataFrame:
    """Per file and contract column: whether it is there, and how many values can't be converted.

    One aggregation over each file, reading only contract columns.
    ``bad_values`` is NULL for a missing column; a column passes if it is there
    and has no such value.
    """
    parts = []
    for name, df in files.items():
        by_lower = {field.name.lower(): field for field in df.schema.fields}
        bad = []
        for c in contract.columns:
            field = by_lower.get(c.source.lower())
            if field is None:
                bad.append(F.lit(None).cast("bigint"))
                continue
            value = F.col(f"`{field.name}`")
            bad.append(F.count_if(value.isNotNull() & _try_cast(value, field.dataType, c.dtype).isNull()))
        rows = [F.struct(F.lit(c.source).alias("column_name"), F.lit(c.source.lower() in by_lower).alias("present"), n.alias("bad_values"))
                for c, n in zip(contract.columns, bad)]
        parts.append(df.agg(F.array(*rows).alias("rows")).select(F.lit(name).alias("source_file"), F.explode("rows").alias("r")).select("source_file", "r.*"))
    if not parts:
        raise ValueError("no files to check")
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("present") & F.coalesce(F.col("bad_values") == 0, F.lit(False)))


# The trip files' contract: source column, raw column, raw type.
TRIP_CONTRACT = ColumnContract(
    columns=(
        ContractColumn("VendorID", "vendor_id", IntegerType()),
        ContractColumn("tpep_pickup_datetime", "pickup_at", TimestampNTZType()),
        ContractColumn("tpep_dropoff_datetime", "dropoff_at", TimestampNTZType()),
        ContractColumn("passenger_count", "passenger_count", IntegerType()),
        ContractColumn("trip_distance", "trip_distance_miles", DoubleType()),
        ContractColumn("PULocationID", "pu_zone_id", IntegerType()),
        ContractColumn("DOLocationID", "do_zone_id", IntegerType()),
        ContractColumn("payment_type", "payment_type", IntegerType()),
        ContractColumn("fare_amount", "fare_amount", DoubleType()),
        ContractColumn("tip_amount", "tip_amount", DoubleType()),
        ContractColumn("total_amount", "total_amount", DoubleType()),
    ),
)
