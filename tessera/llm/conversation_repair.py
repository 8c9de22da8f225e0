"""Repair the structure of conversations with the cheapest edits.

A conversation is sound when its roles are an optional system turn and then
user and assistant in turns.  Edits keep, re-role, delete or insert turns.  The
cheapest ones, and among equals those whose letters come first, are a shortest
path: its weight is one integer whose high digits are the cost and whose low
digits, base 5, are the letters of the edits, with zeros at the end.  The
smaller integer is the better repair.

A long conversation's integer has many digits, so it is held in parts, one for
every ``PART`` turns.  The best path between any two states across a part is
found for all parts at once; a conversation then only chains its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored, with_position

# Edits in the order of their letters; digit 0 is "no more edits".
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = "DIKR"
PART = 10
DIGITS = 2 * PART
HIGH = 5**DIGITS
# What a repaired conversation ends in so far: nothing, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
WORD = r"[^\x20\x09-\x0D]"


def _div(number: Column, by: int) -> Column:
    """Division of whole numbers; ``/`` would go through a double."""
    return F.call_function("div", number, F.lit(by).cast("long"))


def _prepend(weight: Column, cost: Column | int, *letters: int) -> Column:
    """The weight of a path that begins with ``letters`` and goes on like ``weight``."""
    low = F.pmod(weight, F.lit(HIGH))
    first = sum(letter * 5 ** (DIGITS - 1 - i) for i, letter in enumerate(letters))
    return weight - low + cost * F.lit(HIGH) + F.lit(first) + _div(low, 5 ** len(letters))


def _before(turn: Column, after: Column) -> Column:
    """The least weights from each state before a turn, given those after it; NULL where there is no way."""
    initial, doomed = turn["initial"], F.coalesce(turn["fault"].isin("blank", "duplicate"), F.lit(False))
    cut = F.when(turn["fault"] == "truncated", 5).otherwise(0)

    def edits(state: int, cost: int, *letters: int) -> list[Column]:
        speaks, to = ("a", ASSISTANT) if state == USER else ("u", USER)
        fits = initial == speaks
        keep = [F.when(~doomed & fits, _prepend(after[to], cut + cost, *letters, KEEP))]
        if state == START:
            keep.append(F.when(~doomed & (initial == "s"), _prepend(after[SYSTEM], cut + cost, *letters, KEEP)))
        return [*keep, _prepend(after[state], cost + 2, *letters, DELETE), F.when(~doomed, _prepend(after[to], cut + cost + 1, *letters, REROLE))]

    # Two insertions in a row never pay: without both, the rest fits as well.
    return F.array(*[F.least(*edits(s, 0), *edits(ASSISTANT if s == USER else USER, 5, INSERT)) for s in range(4)])


def _least_ways(said: Column) -> Column:
    """For every state before a part and every state after it, the least weight; NULL where there is no way."""
    def to(end: int) -> Column:
        arrived = F.array(*[F.lit(0 if s == end else None).cast("long") for s in range(4)])
        return F.aggregate(F.reverse(said), arrived, lambda after, turn: _before(turn, after))

    return F.array(*[to(end) for end in range(4)])


def _chained(parts: Column) -> Column:
    """The best way through all parts: the cost, then for each part its letters and, as the last digit, its first state."""
    def number(*values: Column | int) -> Column:
        return F.array(*[F.lit(v).cast("long") if isinstance(v, int) else v for v in values])

    none = F.lit(None).cast("array<bigint>")
    last = number(5, INSERT * 5 ** (DIGITS - 1) * 4 + USER)
    finish = F.array(number(0), none, last, number(0))

    def step(after: Column, part: Column) -> Column:
        def way(start: int, end: int) -> Column:
            weight = part[end][start]
            digits = F.pmod(weight, F.lit(HIGH))
            cost = _div(weight, HIGH)
            return F.when(weight.isNotNull() & after[end].isNotNull(),
                          F.concat(F.array(after[end][0] + cost, digits * 4 + start), F.slice(after[end], 2, F.size(after[end]))))

        return F.array(*[F.array_min(F.array(*[way(start, end) for end in range(4)])) for start in range(4)])

    return F.aggregate(F.reverse(parts), finish, step)[START]


def _letters(digits: Column) -> Column:
    """The letters of a part; ``conv`` writes the number to base 5, ``translate`` drops the zeros."""
    return F.translate(F.conv(_div(digits, 4).cast("string"), 10, 5), "12340", LETTERS)


def _repaired(said: Column, letters: Column, state: Column) -> Column:
    """The lines that a part's turns become."""
    def step(at: Column, letter: Column) -> Column:
        turn = F.get(said, at["next"])
        kept_system = (letter == "K") & (turn["initial"] == "s")
        role = F.when(at["state"] == USER, "assistant").otherwise("user")
        line = (F.when(letter == "K", F.concat(turn["role"], F.lit(":"), turn["text"])).when(letter == "I", F.concat(role, F.lit(":")))
                .when(letter == "R", F.concat(role, F.lit(":"), turn["text"])))
        moved = F.when(letter == "D", at["state"]).when(kept_system, SYSTEM).when(at["state"] == USER, ASSISTANT).otherwise(USER)
        return F.struct(moved.cast("int").alias("state"), (at["next"] + (letter != "I").cast("int")).cast("int").alias("next"),
                        F.when(letter == "D", at["lines"]).otherwise(F.concat(at["lines"], F.array(line))).alias("lines"))

    start = F.struct(state.cast("int").alias("state"), F.lit(0).alias("next"), F.array().cast("array<string>").alias("lines"))
    return F.aggregate(F.filter(F.split(letters, ""), lambda c: c != ""), start, step)["lines"]


def _faults(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each: blank, duplicate or truncated."""
    placed = with_position(turns, "conv_id", ["turn", "role", "text"], "position")
    first = (placed.withColumn("said", F.sha2("text", 256)).groupBy("conv_id", "role", "said").agg(F.min("position").alias("position"))
             .select("conv_id", "position", F.lit(True).alias("new")))
    last = F.regexp_extract("text", rf"({WORD})[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(F.col("new").isNull(), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return placed.join(first, ["conv_id", "position"], "left").withColumn("fault", fault).withColumn("initial", F.left("role", F.lit(1)))


def repair(turns: DataFrame) -> DataFrame:
    """Repair every conversation and report what was wrong with it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by number, missing numbers first, then by role
    and text.  A turn's first fault counts: ``blank`` (no word), ``duplicate``
    (role and text stood before) or ``truncated`` (doesn't end in a full stop,
    exclamation or question mark).  Keeping a turn costs nothing, giving it the
    role user or assistant 1, deleting it 2, inserting an empty one 5; a
    truncated turn that stays adds 5, and blank and duplicate ones must go.

    Returns per conversation ``gaps`` (turn numbers missing between the first and
    last), the numbers of faults, ``illegal`` (neighbouring roles that can't
    follow each other), ``cost``, ``audit`` (the edits' letters: Delete, Insert,
    Keep, Rerole) and ``repaired``, its lines ``role:text``.  A NULL role or text
    reads as a blank.  A repaired conversation is one row, so it must fit there.
    """
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    found = _faults(clean)
    said = F.sort_array(F.collect_list(F.struct("position", "initial", "fault", "role", "text")))
    parts = stored(found.groupBy("conv_id", F.floor(F.col("position") / PART).alias("part")).agg(said.alias("said"))
                   .withColumn("ways", _least_ways(F.transform("said", lambda t: F.struct(t["initial"].alias("initial"), t["fault"].alias("fault"))))), "conversation-parts")
    counts = found.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    chained = (parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "part", "ways", F.transform("said", lambda t: t["initial"]).alias("initials")))).alias("parts"))
        .withColumn("best", _chained(F.transform("parts", lambda p: p["ways"])))
        .withColumn("initials", F.flatten(F.transform("parts", lambda p: p["initials"]))))
    pairs = F.zip_with(F.slice("initials", 1, F.size("initials") - 1), F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))
    plans = stored(chained.select("conv_id", "best", F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal")), "conversation-plans")
    steps = plans.select("conv_id", F.posexplode(F.slice("best", 2, F.size("best"))).alias("part", "digits"))
    lines = (steps.join(parts.select("conv_id", "part", "said"), ["conv_id", "part"], "left")
             .withColumn("letters", _letters(F.col("digits")))
             .withColumn("lines", _repaired(F.col("said"), F.col("letters"), F.pmod(F.col("digits"), F.lit(4)))))
    whole = lines.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "letters", "lines"))).alias("parts")).select(
        "conv_id", F.array_join(F.transform("parts", lambda p: p["letters"]), "").alias("audit"),
        F.array_join(F.flatten(F.transform("parts", lambda p: p["lines"])), "\n").alias("repaired"))
    return counts.join(plans.select("conv_id", "illegal", F.col("best")[0].alias("cost")), "conv_id").join(whole, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired")
