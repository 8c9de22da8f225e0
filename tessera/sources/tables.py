"""Loading the warehouse's input tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Nothing is read until an action runs, so later projections and filters
    reach the Parquet scan (column pruning, predicate and row-group pushdown).
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Stands for an empty unquoted field while reading; no text file holds it.
_MISSING = "\x00"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV as text columns: an empty field is NULL, a quoted empty one is empty text.

    A doubled quote inside a quoted field reads as one quote, fields may span
    lines, and blanks around a value are part of it.
    """
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _MISSING).option("emptyValue", "").option("inferSchema", False).csv(path))
