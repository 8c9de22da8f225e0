"""Storage primitives of the warehouse: path checks and append-only pointer logs.

Tables are immutable Parquet folders.  A change never rewrites the folder a
reader may be using: it writes a new folder and then appends one small record
to a pointer log.  Readers resolve the latest record once per query, so they
see either the previous or the new version, never a mixture.  This relies on
one writer per log and on a single-file commit being atomic, which holds for
HDFS and local file systems and for object stores with an atomic committer.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


PARTS = 64


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed file; what an unfinished write left behind doesn't count."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/part-*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return found is not None and len(found) > 0


def new_version_id(now: dt.datetime | None = None) -> str:
    """Sortable, unique folder name for a new table version."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def dealt(df: DataFrame, *by: str) -> DataFrame:
    """``df`` for a write that is partitioned by the columns ``by``.

    Such a write sorts what each task holds.  Here adaptive execution cuts the
    rows into tasks of like size first, so that no task sorts a large input
    file whole.  Each folder's rows come in up to ``PARTS`` parts, by content.
    """
    parts = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)))
    return parts.hint("rebalance", *[F.col(c) for c in (*by, "__part")]).drop("__part")


POINTER_SCHEMA = "name string, version string, path string, committed_at timestamp, run_id string"


class PointerLog:
    """Append-only log of ``(name, version, path, committed_at, run_id)`` records."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, name: str, version: str, path: str, run_id: str | None = None,
               committed_at: dt.datetime | None = None) -> None:
        self.append_all([(name, version, path)], run_id, committed_at)

    def append_all(self, versions: Sequence[tuple[str, str, str]], run_id: str | None = None,
                   committed_at: dt.datetime | None = None) -> None:
        """Add ``(name, version, path)`` records in one file, so that readers see all of them or none."""
        committed_at = committed_at or dt.datetime.now(dt.timezone.utc)
        self._write(self.spark.createDataFrame([(*v, committed_at, run_id) for v in versions], POINTER_SCHEMA))

    def _write(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(self.path)

    def records(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], POINTER_SCHEMA)
        return self.spark.read.schema(POINTER_SCHEMA).parquet(self.path)

    def latest(self, name: str) -> Row | None:
        """The newest record of ``name`` (versions sort by time of creation)."""
        rows = (self.records().filter(F.col("name") == name)
                .orderBy(F.col("version").desc()).limit(1).collect())
        return rows[0] if rows else None


class CompactedLog(PointerLog):
    """A pointer log whose readers need only the newest record of each name.

    Records are kept in numbered chapters.  After ``chapter_size`` appends a new
    chapter begins with the newest record of every name, so a read costs the
    same however many versions were ever written.
    """

    def __init__(self, spark: SparkSession, path: str, chapter_size: int = 100):
        super().__init__(spark, path)
        self.chapter_size = chapter_size

    def _files(self, pattern: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().getName() for f in found or []]

    def _chapter(self) -> tuple[str | None, int]:
        """The newest chapter with a committed file, and its number of files."""
        for name in sorted(self._files("chapter-*"), reverse=True):
            if n := len(self._files(f"{name}/part-*")):
                return name, n
        return None, 0

    def records(self) -> DataFrame:
        chapter, _ = self._chapter()
        if chapter is None:
            return self.spark.createDataFrame([], POINTER_SCHEMA)
        return self.spark.read.schema(POINTER_SCHEMA).parquet(f"{self.path}/{chapter}")

    def _write(self, rows: DataFrame) -> None:
        chapter, n = self._chapter()
        if n >= self.chapter_size:
            newest = self.records().groupBy("name").agg(F.max_by(F.struct("*"), "version").alias("r")).select("r.*")
            rows, chapter = newest.unionByName(rows), None if chapter is None else f"chapter-{int(chapter[8:]) + 1:012d}"
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/{chapter or f'chapter-{0:012d}'}")


class VersionedTables:
    """Named tables whose every change is written as a new immutable version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CompactedLog(spark, f"{self.root}/version_log")
        self.followed: set[str] = set()

    def write(self, name: str, df: DataFrame, run_id: str | None = None) -> str:
        return self.write_all({name: df}, run_id)[name]

    def write_all(self, tables: Mapping[str, DataFrame], run_id: str | None = None) -> dict[str, str]:
        """Write new versions of several tables, which then switch together; returns their folders."""
        version = new_version_id()
        paths = {name: f"{self.root}/tables/{name}/{version}" for name in tables}
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(paths[name])
        self.log.append_all([(name, version, path) for name, path in paths.items()], run_id)
        for name in self.followed & set(tables):
            self.follow(name)
        return paths

    def follow(self, name: str) -> str:
        """Give the table's rows a temp view of its name, which moves on with every version written here."""
        self.read(name).createOrReplaceTempView(name)
        self.followed.add(name)
        return name

    def write_split(self, df: DataFrame, table_col: str, names: Sequence[str], run_id: str | None = None) -> None:
        """Deal the rows of ``df`` to the tables that ``table_col`` names, in one pass; all ``names`` switch together."""
        version = new_version_id()
        folder = f"{self.root}/tables/{'-'.join(names)}/{version}"
        dealt(df, table_col).write.mode("errorifexists").partitionBy(table_col).parquet(folder)
        paths = {name: f"{folder}/{table_col}={name}" for name in names}
        for path in paths.values():
            if not path_exists(self.spark, path):
                df.drop(table_col).limit(0).write.parquet(path)
        self.log.append_all([(name, version, path) for name, path in paths.items()], run_id)

    def exists(self, name: str) -> bool:
        return self.log.latest(name) is not None

    def read(self, name: str) -> DataFrame:
        record = self.log.latest(name)
        if record is None:
            raise KeyError(f"no table named {name}")
        return self.spark.read.parquet(record["path"])
