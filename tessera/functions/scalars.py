"""Scalar building blocks.  Each returns a Spark ``Column`` so that the whole
expression stays inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Trip payment codes and the labels the payment mart reports; any other code,
# 0 and NULL included, is reported as "other".
PAYMENT_LABELS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided",
}
OTHER_PAYMENT = "other"

# Scale used to strip floating-point summation noise before the final rounding:
# sums of cent amounts differ by far less than 1e-9 between evaluation orders.
_NOISE_SCALE = 9


def round_decimal(value: Column, precision: int, scale: int) -> Column:
    """Double to ``DECIMAL(precision, scale)``, rounding half away from zero.

    The value first becomes a 9-place decimal so that a sum computed in any
    order (partial aggregates merge in arbitrary order) rounds the same way.
    With ANSI mode on, a value that does not fit raises instead of wrapping.
    """
    wide = value.cast(DecimalType(38, _NOISE_SCALE))
    return F.round(wide, scale).cast(DecimalType(precision, scale))


def require_finite(value: Column, what: str) -> Column:
    """Pass ``value`` through, failing the job on NaN or infinity.

    Spark turns a non-finite double into NULL when casting to a decimal, which
    would hide broken input behind a nullable column; this raises instead.
    """
    bad = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
    return F.when(bad, F.raise_error(F.lit(f"{what}: value is not a finite number"))).otherwise(value)


def month_span(months: Iterable[str]) -> tuple[dt.datetime, dt.datetime]:
    """``[start, end)`` covering pinned ``YYYY-MM`` months as one span.

    The span runs from midnight on the first day of the earliest month to
    midnight on the first day of the month after the latest; months between
    the two are inside it even when not listed.
    """
    pinned = np.array(sorted(map(str, months)), dtype="datetime64[M]")
    if not pinned.size:
        raise ValueError("at least one month must be pinned")
    first, after = (edge.astype("datetime64[us]").item() for edge in (pinned[0], pinned[-1] + 1))
    return first, after


def wall_clock(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time.

    Built from text, so neither the Python process's zone nor the session
    zone can shift it; Catalyst folds it into a plain literal that still
    reaches the Parquet scan as a pushed filter.
    """
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_instant(value: dt.datetime) -> Column:
    """A TIMESTAMP literal of an instant; a naive ``value`` is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.isoformat()).cast("timestamp")


def months_between(first: str, last: str) -> list[str]:
    """Every ``YYYY-MM`` from ``first`` to ``last`` inclusive."""
    year, mon = (int(p) for p in first.split("-"))
    end_year, end_mon = (int(p) for p in last.split("-"))
    out = []
    while (year, mon) <= (end_year, end_mon):
        out.append(f"{year:04d}-{mon:02d}")
        year, mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return out


def payment_label(code: Column) -> Column:
    """Map a payment code to its label; unknown codes and NULL become ``other``."""
    expr = None
    for number, label in PAYMENT_LABELS.items():
        expr = F.when(code == number, label) if expr is None else expr.when(code == number, label)
    return expr.otherwise(OTHER_PAYMENT)


def file_name_from_url(url: Column) -> Column:
    """The part of a URL (or path) after its last slash."""
    return F.substring_index(url, "/", -1)


def utc_midnight(day: Column) -> Column:
    """A DATE as the TIMESTAMP of 00:00 UTC that day, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as a decimal, from microseconds."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return micros.cast(DecimalType(38, 6)) / F.lit(1_000_000).cast(DecimalType(38, 6))
