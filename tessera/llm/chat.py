"""Turn dialogues into training texts, once from every participant's point of view.

For each speaker of a dialogue the same turns are rendered again with that
speaker as the assistant and everybody else as a named user.  Masks mark the
parts that the model learns to write: the chosen speaker's own turns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import with_position

START, END = "<|im_start|>", "<|im_end|>"


# Characters that a name in a header can't hold; each gets a code of its own, so different speakers keep different names.
_IN_NAMES = {"_": "__"} | {c: f"_{i}" for i, c in enumerate(" \t\n\v\f\r<>|")}


def _name(role: Column) -> Column:
    for character, code in _IN_NAMES.items():
        role = F.replace(role, F.lit(character), F.lit(code))
    return F.coalesce(role, F.lit("_"))


def _harmless(text: Column) -> Column:
    """The text with blanks inside what would read as a mark, so that no turn can begin or end another."""
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "<| ")


def _header(role: Column, perspective: Column, directors: Sequence[str]) -> Column:
    name = _name(role)
    return (F.when(role.eqNullSafe(perspective), F.lit(f"{START}assistant\n"))
            .when(role.isin(*directors), F.concat(F.lit(START), role, F.lit("\n")))
            .otherwise(F.concat(F.lit(f"{START}user name="), name, F.lit("\n"))))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 64, directors: Sequence[str] = ("system",)) -> DataFrame:
    """Render every dialogue for every participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Roles in ``directors`` speak for nobody and keep their role.  Long
    dialogues come in parts of ``turns_per_part`` turns, so no task holds a
    whole one; all turns appear.  Returns ``conv_id, perspective, part, n_turns,
    text, mask``: ``mask`` lists the ``start`` and ``end`` (code points, end
    exclusive) of what the model learns, end marks included.

    Turns are ordered by number, missing numbers first, then by role and text,
    so repeated turns stay and reruns agree.  A missing role is the participant
    ``NULL``, shown to others as ``_``; a missing text is empty.  Marks inside a
    text get a blank, ``<| im_end|>``, and are ordinary text.  A
    dialogue of directors alone gives no rows.
    """
    narrow = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                          _harmless(F.coalesce("text", F.lit(""))).alias("text"))
    placed = with_position(narrow, "conv_id", ["turn", "role", "text"], "position")
    parts = (placed.groupBy("conv_id", F.floor(F.col("position") / turns_per_part).alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("said")))
    people = (placed.select(F.col("conv_id").alias("of"), F.col("role").alias("perspective"))
              .filter(F.col("perspective").isNull() | ~F.col("perspective").isin(*directors)).distinct())
    seen = parts.join(people, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
    pieces = F.transform("said", lambda t: F.struct(
        _header(t["role"], F.col("perspective"), directors).alias("head"),
        F.concat(t["text"], F.lit(f"{END}\n")).alias("body"),
        t["role"].eqNullSafe(F.col("perspective")).alias("learned")))
    seen = seen.select("conv_id", "perspective", "part", F.size("said").cast("long").alias("n_turns"), pieces.alias("pieces"))
    start = F.struct(F.lit(0).cast("long").alias("at"),
                     F.array().cast("array<struct<start:bigint,end:bigint>>").alias("mask"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        span = F.struct(begin.cast("long").alias("start"), (end - 1).cast("long").alias("end"))
        return F.struct(end.cast("long").alias("at"),
                        F.when(piece["learned"], F.concat(state["mask"], F.array(span))).otherwise(state["mask"]).alias("mask"))

    return seen.select(
        "conv_id", "perspective", "part", "n_turns",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        F.aggregate("pieces", start, step)["mask"].alias("mask"))
