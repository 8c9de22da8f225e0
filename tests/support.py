"""Helpers shared by the tests: data folders, result normalisation, SQL comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = (
    "trip_records", "zone_lookup", "ingest_log", "run_events", "db_sessions", "statement_log",
    "authors", "articles", "app_users", "app_roles", "orders", "customer",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A data folder by name: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(data_root(), name)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value == value.to_integral() else str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        # A struct compares as its named fields, like a DuckDB struct (a dict).
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.asDict().items())))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` with top-level UTC timestamps rendered as UTC wall clock."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, TimestampType):
            # Microseconds since the epoch do not depend on any time zone.
            c = F.unix_micros(c)
        cols.append(c.alias(field.name))
    instants = {i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, TimestampType)}
    epoch = dt.datetime(1970, 1, 1)

    def value(i, v):
        if i in instants and v is not None:
            return epoch + dt.timedelta(microseconds=v)
        return v

    return [tuple(_norm(value(i, v)) for i, v in enumerate(row)) for row in df.select(*cols).collect()]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        rows = con.execute(sql).fetchall()
    finally:
        con.close()
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if ordered:
        for i, (a, e) in enumerate(zip(actual, expected)):
            assert a == e, f"row {i}: {a} != {e}"
        return
    missing = Counter(expected) - Counter(actual)
    extra = Counter(actual) - Counter(expected)
    assert not missing and not extra, f"missing {list(missing)[:5]}, unexpected {list(extra)[:5]}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str, ordered: bool = False) -> None:
    assert_same_rows(spark_rows(df), duck_rows(folder, sql), ordered=ordered)
