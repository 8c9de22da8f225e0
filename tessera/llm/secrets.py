"""Find secrets in every version of every file, reading each content once.

Contents are addressed by their SHA-256.  A ledger table records, for each
content and each version of a rule, what was found, or that nothing was.  A
scan reads only contents for which a rule's current version is not in the
ledger yet, appends its findings and joins them back to all paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.storage import path_exists


class Rule(NamedTuple):
    """A kind of secret.  Change ``version`` with the pattern, and contents are scanned for it anew.

    ``least`` is the number of characters that ``group`` needs; matches with
    fewer are dropped after matching.  ``hint`` is text that every match holds.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    hint: str = ""


# A run of 24 or more characters is the same match as a run of any length of which 24 are asked.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", hint="-----BEGIN "),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", hint="eyJ"),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<start:bigint,end:bigint>>"
LEDGER = f"blob string, kind string, version int, spans {SPANS}"


def match_spans(text: Column, rule: Rule) -> Column:
    """Start and end (code points, end exclusive) of the rule's matches, left to right.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.  Finished spans are set aside in blocks,
    which keeps the cost in proportion to the number of matches.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    steps = F.zip_with(found, F.split(text, rule.pattern, -1), lambda m, gap: F.struct(
        F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("size"),
        (F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least).alias("kept")))
    none, blocks = F.array().cast(SPANS), F.array().cast(f"array<{SPANS}>")

    def step(state: Column, s: Column) -> Column:
        begin = state["at"] + s["gap"]
        end = begin + s["size"]
        full = F.size(state["open"]) >= 256
        now = F.when(full, none).otherwise(state["open"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"),
                        F.when(full, F.concat(state["done"], F.array(state["open"]))).otherwise(state["done"]).alias("done"),
                        F.when(s["kept"], F.concat(now, span)).otherwise(now).alias("open"))

    start = F.struct(F.lit(0).cast("long").alias("at"), blocks.alias("done"), none.alias("open"))
    # The last gap has no match after it.
    spans = F.aggregate(F.filter(steps, lambda s: s["size"].isNotNull()), start, step,
                        lambda state: F.flatten(F.concat(state["done"], F.array(state["open"]))))
    possible = text.rlike(rule.pattern)
    if rule.hint:
        possible = F.contains(text, F.lit(rule.hint)) & possible
    return F.when(possible, spans).otherwise(none)


def scan_versions(files: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets of every path, scanning only what the ledger lacks.

    ``files`` has ``path`` and ``text`` (NULL counts as empty); repeated rows and
    paths with many versions are fine.  Returns one row per row of ``files``:
    ``path``, ``blob`` and ``found``, an array of ``(start, place, end, kind)``
    sorted by start, then the rules' order.  A scan that stops before its
    findings are committed leaves the ledger as it was and can be repeated.
    """
    spark = files.sparkSession
    files = files.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    holders = files.groupBy("blob").agg(F.min("path").alias("path"))
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    if path_exists(spark, ledger_path):
        known = (spark.read.schema(LEDGER).parquet(ledger_path)
                 .groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("known")))
        holders = (holders.join(known, "blob", "left")
                   .withColumn("wanted", F.array_except(current, F.coalesce("known", F.array().cast(
                       "array<struct<kind:string,version:int>>"))))
                   .filter(F.size("wanted") > 0).drop("known"))
    else:
        holders = holders.withColumn("wanted", current)
    of_holder = (F.col("held") == F.col("blob")) & F.col("path").eqNullSafe(F.col("holder"))
    texts = files.withColumnRenamed("blob", "held").join(holders.withColumnRenamed("path", "holder"), of_holder)
    scans = [F.when(F.array_contains(F.transform("wanted", lambda w: w["kind"]), r.kind), F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), match_spans(F.col("text"), r).alias("spans")))
        for r in rules]
    (texts.select("blob", F.explode(F.array_compact(F.array(*scans))).alias("scan")).select("blob", "scan.*")
     .write.mode("append").parquet(ledger_path))

    place = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    valid = F.array_contains(current, F.struct("kind", "version"))
    found = (spark.read.schema(LEDGER).parquet(ledger_path).filter(valid & (F.size("spans") > 0))
             .dropDuplicates(["blob", "kind"])
             .groupBy("blob").agg(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), place[F.col("kind")].alias("place"), s["end"].alias("end"),
                 F.col("kind").alias("kind"))))).alias("found")))
    return (files.select("path", "blob").join(found, "blob", "left")
            .select("path", "blob", F.sort_array(F.coalesce("found", F.array().cast(
                "array<struct<start:bigint,place:int,end:bigint,kind:string>>"))).alias("found")))
