"""Drop lines that repeat an earlier line of the corpus, exactly or but for a few edits.

Edits are counted in words, of which longer lines may differ in more (one in
``WORDS_AN_EDIT``), and in characters, of which any line may differ in ``EDITS``.
Two lines within ``n`` edits share one of ``n + 1`` segments, moved by no more
than the edits allow.  Every line gives the hashes of the few places where such
a segment could stand, and only hashes that different lines share are kept.
Lines that share one are compared by their sets of words first, then by an edit
distance: of words, or a banded bit-parallel one of characters.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import may_be_in, stored

#: Words and characters in which near lines may differ: one word in so many, and so many characters.
WORDS_AN_EDIT = 16
EDITS = 2
#: In lines of fewer words, one word is too much to differ in.
LEAST_WORDS = 8
#: With more edits of words than these, every place of a line is tried.
MOVED_EDITS = 16
#: Lines are cut into segments of characters by their length, in steps of so many.
LENGTHS = 8
BAND = 2 * EDITS + 1
_ONES = (1 << BAND) - 1


def _with(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _after_common_start(pair: Column) -> Column:
    """What two strings hold after their common start, reversed.

    The start grows by halving steps; of one of 8192 characters or more, a part may stay.
    """
    a, b = pair["a"], pair["b"]

    def grown(same: Column, step: Column) -> Column:
        equal = F.substring(a, same + 1, step) == F.substring(b, same + 1, step)
        return F.when((same + step <= F.least(F.length(a), F.length(b))) & equal, same + step).otherwise(same)

    steps = F.array(*[F.lit(1 << power) for power in range(12, -1, -1)])
    return _with(F.aggregate(steps, F.lit(0), grown),
                 lambda same: F.struct(*[F.reverse(F.substring(x, same + 1, F.length(x))).alias(name) for name, x in (("a", a), ("b", b))]))


def within_edits(a: Column, b: Column) -> Column:
    """Whether two strings are at most ``EDITS`` edits apart.

    A common start or end never needs an edit, so only what lies between is compared.
    """
    between = _with(F.struct(a.alias("a"), b.alias("b")), lambda pair: _with(_after_common_start(pair), _after_common_start))
    return F.when(F.abs(F.length(a) - F.length(b)) > EDITS, False).otherwise(_with(between, lambda pair: _banded(pair["a"], pair["b"])))


def _banded(a: Column, b: Column) -> Column:
    """Whether at most ``EDITS`` edits turn ``a`` into ``b``, by a banded bit-parallel edit distance.

    Each character of ``b`` is one step along the diagonal of the edit table.
    Bit ``k`` of a step's numbers stands for the ``k``-th row of the band
    around the diagonal: rows where the table grows or falls from one to the
    next, and whether the character matches there.  The distance never falls
    along a diagonal, so once no row of the band can return to ``EDITS``, the
    remaining characters are passed over.
    """
    n, m = F.length(a), F.length(b)
    left, nothing = F.split(a, ""), F.lit(None).cast("string")
    # The k-th of these has, beside each character of b, the one that stands k - EDITS further on in a.
    beside = [F.concat(F.array(*[nothing] * (EDITS - k)), left) if k < EDITS else F.slice(left, k - EDITS + 1, n + 1) for k in range(BAND)]
    pairs = F.slice(F.arrays_zip(F.split(b, "").alias("own"), *[x.alias(f"near{k}") for k, x in enumerate(beside)]), 1, m)

    def matches(c: Column) -> Column:
        total = F.lit(0)
        for k in range(BAND):
            total = total + F.when(c["own"] == c[f"near{k}"], 1 << k).otherwise(0)
        return total

    def step(state: Column, c: Column) -> Column:
        return F.when(state["distance"] > EDITS + BAND - 1, state).otherwise(_with(matches(c), lambda match: advance(state, match)))

    def advance(state: Column, match: Column) -> Column:
        grows, falls = state["grows"], state["falls"]

        def finish(diagonal: Column) -> Column:
            def shifted(right_grows: Column) -> Column:
                next_diagonal = F.shiftright(diagonal, 1)
                return F.struct(
                    (diagonal.bitwiseAND(grows)).bitwiseOR(F.bitwise_not(next_diagonal.bitwiseOR(right_grows)).bitwiseAND(_ONES)).alias("grows"),
                    next_diagonal.bitwiseAND(right_grows).alias("falls"),
                    (state["distance"] + 1 - F.shiftright(diagonal, BAND - 1)).alias("distance"))

            return _with(falls.bitwiseOR(F.bitwise_not(diagonal.bitwiseOR(grows)).bitwiseAND(_ONES)), shifted)

        equal = (match.bitwiseAND(grows) + grows).bitwiseXOR(grows).bitwiseOR(match).bitwiseOR(falls).bitwiseAND(_ONES)
        return _with(equal, finish)

    start = F.struct(F.lit(_ONES & ~((1 << EDITS) - 1)).alias("grows"), F.lit(0).alias("falls"), F.lit(EDITS).alias("distance"))

    def at_end(state: Column) -> Column:
        """From the band's last row back up to the last character of ``a``."""
        distance = state["distance"]
        for k in range(BAND - 1):
            beyond = n - m + EDITS <= k
            bit = F.lit(1 << k)
            change = F.when(state["grows"].bitwiseAND(bit) != 0, 1).otherwise(0) - F.when(state["falls"].bitwiseAND(bit) != 0, 1).otherwise(0)
            distance = distance - F.when(beyond, change).otherwise(0)
        return distance <= EDITS

    compared = F.aggregate(pairs, start, step, at_end)
    return F.when((m == 0) | (n == 0), n + m <= EDITS).otherwise(compared)


def _moves(edits: int) -> Iterator[tuple[int, bool, int]]:
    """Segment, whether it is counted from the start, and move, of all places where one of ``edits + 1`` segments could stand."""
    for k in range(edits + 1):
        reach = min(k, edits - k)
        yield from ((k, 2 * k <= edits, move) for move in range(-reach, reach + 1))


def segment_keys(line: Column, length: Column) -> tuple[Column, Column]:
    """Keys of a line's own segments, and of all places where a segment of a line as long or shorter could stand in it.

    All lines of a step of ``LENGTHS`` have segments of one size.  An unchanged
    one has as many edits before it as segments, and the rest behind it.  So the
    first stands at the start, the last at the end, counted from there, and the
    middle one within one place of its own.
    """
    step = F.floor(length / LENGTHS).cast("int")

    def keys(step: Column, own: bool = False) -> list[Column]:
        size = (step * LENGTHS / (EDITS + 1)).cast("int")
        return [F.xxhash64(F.lit(k), step, F.substring(line, (size * k if from_start else length - size * (EDITS + 1 - k)) + (move + 1), size))
                for k, from_start, move in _moves(EDITS) if not (own and move)]

    probes = F.array(*keys(step))
    # A line little longer than those of the step below may be near one of them.
    return F.array(*keys(step, own=True)), F.when(length % LENGTHS < EDITS, F.concat(probes, F.array(*keys(step - 1)))).otherwise(probes)


def line_words(line: Column) -> Column:
    """The words of a line; the slower pattern is used only where words aren't parted by single blanks."""
    return F.when(line.rlike(r"  |[\t\x0B\f\r]"), F.split(line, r"\s+")).otherwise(F.split(line, " "))


def word_codes(line: Column) -> Column:
    """The line with one character for each word, so that an edit of a character is one of a word.

    There are 2 ** 20 such characters; two given words share one as rarely as that.
    """
    code = F.transform(F.split(line, r"\s+"), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(1 << 20)) + (1 << 16)), 8, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-32")


def _level(n_words: Column) -> Column:
    """Lines are compared by levels; one of level ``l`` has at least ``2 ** l`` words and fewer than twice as many."""
    return F.floor(F.log2(F.greatest(n_words, F.lit(1)) + 0.5)).cast("int")


def _level_edits(level: Column) -> Column:
    return F.greatest(F.lit(1), F.floor(F.pow(F.lit(2.0), level) / WORDS_AN_EDIT)).cast("int")


def within_word_edits(a: Column, b: Column) -> Column:
    """Whether two lines, given as ``word_codes``, differ in no more words than the shorter one's level allows."""
    shorter = F.least(F.length(a), F.length(b))
    allowed = _level_edits(_level(shorter))
    return (shorter >= LEAST_WORDS) & (F.call_function("levenshtein", a, b, allowed) >= 0)


def _place(segment: int, sizes: int, start: int) -> Column:
    """A segment's place: so many sizes of a segment and ``start`` on, from 1, or from the end if negative."""
    return F.struct(F.lit(segment).alias("segment"), F.lit(sizes).alias("sizes"), F.lit(start).alias("start"))


def word_segment_keys(words: Column) -> Column:
    """Keys of which two lines that differ in few words share one.

    At each level, a line's first and last words make one segment more than
    edits are allowed.  One of them is whole in any near line, with as many
    edits before it as segments, and the rest behind it.  So it is looked for
    near its place, counted from the nearer end.  With many edits, trying every
    place takes fewer keys than trying every move.
    """
    n = F.size(words)

    def belongs(level: int) -> Column:
        # A line little longer than those of a level may be near one of them.
        return (n >= 1 << level) & (n < (2 << level) + max(1, (1 << level) // WORDS_AN_EDIT))

    def near_places(level: int) -> Column:
        edits = max(1, (1 << level) // WORDS_AN_EDIT)
        size = (1 << level) // (edits + 1)
        places = F.array(*[_place(k, size, k * size + move + 1 if from_start else move - (edits + 1 - k) * size) for k, from_start, move in _moves(edits)])
        return F.transform(places, lambda at: F.xxhash64(F.lit(level), at["segment"], F.slice(words, at["start"], at["sizes"])))

    def all_places(level: Column) -> Column:
        size = F.floor(F.pow(F.lit(2.0), level) / (_level_edits(level) + 1)).cast("int")
        return _with(size, lambda size: F.transform(F.sequence(F.lit(1), n - size + 1), lambda start: F.xxhash64(level, F.slice(words, start, size))))

    none, first, long = F.array().cast("array<bigint>"), LEAST_WORDS.bit_length() - 1, (MOVED_EDITS * WORDS_AN_EDIT).bit_length()
    own = _level(n)
    levels = F.filter(F.array(own, own - 1), lambda level: (level >= long) & (n < F.pow(F.lit(2.0), level + 1) + _level_edits(level)))
    return F.concat(*[F.when(belongs(level), near_places(level)).otherwise(none) for level in range(first, long)],
                    F.when(n >= 1 << long, F.flatten(F.transform(levels, all_places))).otherwise(none))


def _word_bits(words: Column) -> Column:
    """64 bits, each telling whether an odd number of words fall to it; a changed word changes two at most."""
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(w).bitwiseAND(63).cast("int"))))


def _may_be_near(a: str, b: str) -> Column:
    """Whether two lines' lengths and words are alike enough; never false for near lines.

    An edit of a character changes two words into one, one into two, or one.
    """
    changed = F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits")))
    words = F.least(f"{a}.n_words", f"{b}.n_words")
    by_words = (words >= LEAST_WORDS) & (changed <= 2 * _level_edits(_level(words)))
    return by_words | ((F.abs(F.col(f"{a}.length") - F.col(f"{b}.length")) <= EDITS) & (changed <= 4 * EDITS))


def _later_of_near(pairs: DataFrame, texts: DataFrame, least_near: int) -> DataFrame:
    """``id`` of every line ``later`` that is near the line ``earlier`` of its pair."""
    sides = [texts.select(F.col("id").alias(s), F.col("line").alias(f"{s}_line"), F.col("codes").alias(f"{s}_codes")) for s in ("earlier", "later")]
    lines, codes = [[F.col(f"{s}_{what}") for s in ("earlier", "later")] for what in ("line", "codes")]
    lengths = [F.length(line) for line in lines]
    near = ((F.least(*lengths) >= least_near) & within_word_edits(*codes)) | ((F.greatest(*lengths) >= least_near) & within_edits(*lines))
    found = pairs.join(sides[0], "earlier").join(sides[1], "later").filter(near)
    return stored(found.select(F.col("later").alias("id")).distinct(), "later-lines")


def _near_lines(lines: DataFrame, least_near: int) -> DataFrame:
    """``id`` of the lines that are near an earlier one.

    One earlier line is enough for a line to go.  So each is first compared with
    the earliest line of every key, and only those still in with all others.
    """
    split = lines.filter(F.length("line") >= least_near - EDITS).select("id", "line", line_words(F.col("line")).alias("words"))
    # Lines of so many words that all edits of characters are allowed as edits of words need no keys of characters.
    few_words = F.size("words") < 2 * EDITS * (WORDS_AN_EDIT + 1)
    none = F.array().cast("array<bigint>")
    keys = F.concat(word_segment_keys(F.col("words")), F.when(few_words, segment_keys(F.col("line"), F.length("line"))[1]).otherwise(none))
    of_key = Window.partitionBy("key")
    keyed = split.select("id", F.explode(keys).alias("key")).withColumn("least", F.min("id").over(of_key)).withColumn("most", F.max("id").over(of_key))
    shared = stored(keyed.filter("least < most").select("key", "id").distinct(), "shared-segments")

    # Stored tables have a known size, so the planner moves the small side of the joins below, not the texts.
    wanted = stored(shared.select("id").distinct(), "lines-with-shared-segments")
    once = lines.filter(may_be_in(F.col("id"), wanted)).join(wanted, "id").groupBy("id").agg(F.min("order").alias("first"), F.any_value("line").alias("line"))
    texts = stored(once.withColumn("words", line_words(F.col("line"))).select(
        "id", "first", "line", word_codes(F.col("line")).alias("codes"), F.length("line").alias("length"), F.size("words").alias("n_words"),
        _word_bits(F.col("words")).alias("bits")), "line-texts")
    # Of two lines that stand first at the same place, the one with the greater id counts as earlier.
    line = F.struct("first", F.bitwise_not("id").alias("turn"), "id", "length", "n_words", "bits")
    members = stored(shared.join(texts.drop("line", "codes"), "id").select("key", line.alias("later")), "lines-by-segment")

    def pairs(earlier: DataFrame, later: DataFrame) -> DataFrame:
        met = later.join(earlier, "key").filter((F.col("earlier") < F.col("later")) & _may_be_near("earlier", "later"))
        return met.select(F.col("earlier.id").alias("earlier"), F.col("later.id").alias("later")).distinct()

    by_head = stored(pairs(members.groupBy("key").agg(F.min("later").alias("earlier")), members), "line-pairs")
    later = _later_of_near(by_head, texts, least_near)
    undecided = members.join(later, F.col("later.id") == later["id"], "left_anti")
    others = stored(pairs(members.withColumnRenamed("later", "earlier"), undecided).join(by_head, ["earlier", "later"], "left_anti"), "line-pairs")
    return later.union(_later_of_near(others, texts, least_near)).distinct()


def repeated_lines(docs: DataFrame, least: int = 20, least_near: int = 40) -> DataFrame:
    """Places of the lines to drop: ``row`` and ``places``, an array of 0-based line numbers.

    ``docs`` has a ``row`` of its own for each text, the same whenever it is read.

    A line goes if an equal line stands earlier in the corpus (by ``doc_id``,
    then line), or if it differs from another that does in few words or within
    ``EDITS`` characters.  Blanks around a line don't count.  Lines of fewer than ``least`` characters stay,
    as they carry structure rather than content; those of fewer than
    ``least_near`` go only when equal.
    """
    numbered = docs.select("row", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                           F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    order = (F.col("doc_id").cast("decimal(38,0)") * (1 << 31) + F.col("place")).cast("decimal(38,0)")
    lines = (numbered.withColumn("line", F.btrim("line", F.lit(" \t\r\v\f"))).filter(F.length("line") >= least)
             .select("row", "place", "line", order.alias("order"), F.xxhash64("line").alias("id")))

    near = _near_lines(lines, least_near).withColumn("near", F.lit(True))
    seen = lines.groupBy("id").agg(F.min("order").alias("first"), F.min_by("row", "order").alias("first_row"), F.count(F.lit(1)).alias("n"))
    marked = stored(seen.join(near, "id", "left").filter((F.col("n") > 1) | F.col("near")).drop("n"), "repeated-lines")
    places = lines.select("id", "row", "place", "order").join(marked, "id")
    # Rows with the same doc_id can hold a line at the same place; only one of them has it first.
    return stored(places.filter((F.col("order") > F.col("first")) | (F.col("row") != F.col("first_row")) | F.col("near"))
                  .groupBy("row").agg(F.collect_list("place").alias("places")), "repeated-places")


def drop_repeated_lines(docs: DataFrame, least: int = 20, least_near: int = 40, count_as: str = "n_dropped", row: Column | None = None) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and the number dropped as the column ``count_as``.

    Other columns stay as they are, but for one named ``count_as``, which is replaced.  A document without repeated lines keeps
    its text to the letter; one that is repeated whole has an empty text left.
    NULL stays NULL.  Rows with the same ``doc_id``, or none, are texts of their own.
    ``row`` is a number that each row keeps whenever ``docs`` is read, as ``file_row``
    gives it; without one, rows are numbered and written first.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-texts") if row is None else docs.withColumn("__row", row)
    found = repeated_lines(rows.select(F.col("__row").alias("row"), "doc_id", "text"), least, least_near)
    found = found.select(F.col("row").alias("__row"), F.col("places").alias("__places"))
    # Texts without repeated lines stay where they are.
    touched = may_be_in(F.col("__row"), found.select("__row"))
    whole = rows.filter(~touched).withColumn("__places", F.lit(None).cast(found.schema["__places"].dataType))
    joined = rows.filter(touched).join(found, "__row", "left").unionByName(whole)
    lines = F.split("text", "\n", -1)
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__places"))
    kept = F.array_join(_with(lines, lambda split: F.transform(numbers, lambda i: split[i])), "\n")
    text = F.when(F.col("__places").isNull() | F.col("text").isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != count_as],
                         F.coalesce(F.size("__places"), F.lit(0)).alias(count_as))
