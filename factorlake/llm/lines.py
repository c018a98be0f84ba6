"""Find lines that repeat across documents, also when a few characters differ.

Two lines within ``edits`` edits of each other share one of ``edits + 1`` segments
that the shorter one is cut into, at nearly the same place. So every line is entered
under its own segments, looks for those of each length that it could match, and the
pairs that meet are checked by their edit distance, worked out for all places of a narrow
band at once. Everything runs as DataFrame operations.

Lines that meet under one key are first compared with the commonest of them. Those close
to it are linked through it and need no comparison with each other, so a line with many
variants costs one comparison for each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir, new_run_folder
from .components import connected


# Lines that may be entered under one key before it is compared block by block.
CROWD = 64

# Hash buckets that tell which lines' texts are worth fetching.
ID_BUCKETS = 1 << 20


def entry_places(edits: int) -> list[tuple[int, int, int]]:
    """``(0, number, 0)`` of the segments under which a line is entered."""
    return [(0, number, 0) for number in range(edits + 1)]


def probe_places(edits: int) -> list[tuple[int, int, int]]:
    """``(shorter, number, shift)`` of what a line looks up: segments of lines so much shorter, read so much further on.

    Of the edits, at most ``number`` can lie before a segment and the rest behind it,
    or an earlier segment would match as well.
    """
    return [
        (shorter, number, shift)
        for shorter in range(edits + 1)
        for number in range(edits + 1)
        for shift in range(-number, number + 1)
        # lines of one length look each other up, so one direction of a shift will do
        if abs(shift - shorter) <= edits - number and (shorter or shift >= 0)
    ]


def segment_keys(lines: DataFrame, places: list[tuple[int, int, int]], edits: int) -> DataFrame:
    """``(id, times, key)``: each line's segments at the given places, as the keys under which lines meet.

    The places are rows before a key is worked out, which keeps the generated code small enough to be compiled.
    """
    each = F.explode(F.array(*[F.struct(*map(F.lit, place)) for place in places])).alias("place")
    placed = lines.select("id", "times", "line", F.length("line").alias("size"), each)
    shorter, number, shift = (F.col(f"place.col{nth}") for nth in (1, 2, 3))
    size = F.col("size") - shorter
    short = F.floor(size / (edits + 1)).cast("int")
    late = number - (edits + 1 - size % (edits + 1))  # the last segments are one longer, if the length does not divide
    start = short * number + F.greatest(F.lit(0), late) + 1 + shift
    return placed.select("id", "times", F.xxhash64(size, number, F.substring("line", start, short + (late >= 0).cast("int"))).alias("key"))


def placed_lines(documents: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, id)``: lines counted from 0 and the hash that stands for their text.

    A null text gives one row with a null line.
    """
    lines = F.posexplode_outer(F.split(F.col("text").cast("string"), "\n")).alias("line_no", "line")
    return documents.select(F.col("doc_id").cast("long"), lines).withColumn("id", F.xxhash64("line"))


def letter_marks(line: Column) -> Column:
    """64 bits, each telling whether its letters occur an odd number of times; one edit changes two bits at most."""
    return _odd(F.transform(F.split(line, ""), lambda letter: F.ascii(letter)))


def twin_marks(line: Column) -> Column:
    """The same for every two letters that follow each other; one edit changes four bits at most."""
    with_next = lambda signs: F.zip_with(signs, F.slice(signs, 2, F.size(signs)), lambda one, other: F.hash(one, other))
    return _odd(_bound(F.split(line, ""), with_next))


def _odd(numbers: Column) -> Column:
    """The remainders of 64 that occur an odd number of times, as bits."""
    flip = lambda marks, number: marks.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64))))
    return F.aggregate(numbers, F.lit(0).cast("long"), flip)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, not again for each element that a function in ``use`` visits."""
    return F.get(F.transform(F.array(value), use), 0)


def alike(edits: int) -> Column:
    """Whether the marks of two lines, ``marks`` and ``other_marks``, allow them to be within ``edits`` edits."""
    differ = lambda name: F.bit_count(F.col(f"marks.{name}").bitwiseXOR(F.col(f"other_marks.{name}")))
    return (differ("letters") <= 2 * edits) & (differ("twins") <= 4 * edits)


def texts_of(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, line)`` of the ``wanted`` ids.

    A bounded table of hash buckets keeps most other lines from being shuffled.
    """
    bucket = lambda column: F.pmod(F.col(column), F.lit(ID_BUCKETS)).alias("bucket")
    likely = lines.select("*", bucket("id")).join(F.broadcast(wanted.select(bucket("id")).distinct()), "bucket", "left_semi")
    return likely.join(wanted, "id", "left_semi").select("id", "line")


def within_edits(one: Column, other: Column, edits: int) -> Column:
    """Whether two arrays of characters are at most ``edits`` edits apart.

    Bit ``d`` of a level's number says that some beginning of ``other``, ``d - edits`` characters longer than
    what has been read of ``one``, can be reached with as many edits as the level's number. One
    step reads a character of ``one`` for the whole band.
    """
    band = (1 << 2 * edits + 1) - 1
    either = lambda bits: reduce(lambda some, more: some.bitwiseOR(more), bits)
    equal = F.transform(
        one,
        lambda sign, at: either(
            [F.when(F.get(other, at + shift - edits) == sign, 1 << shift).otherwise(0) for shift in range(2 * edits + 1)]
        ),
    )

    def step(levels: Column, equal: Column) -> Column:
        reached = []
        for level in range(edits + 1):
            now = levels[f"l{level}"].bitwiseAND(equal)
            if level:
                fewer = levels[f"l{level - 1}"]
                now = either([now, fewer, F.shiftright(fewer, 1), F.shiftleft(reached[-1], 1).bitwiseAND(F.lit(band))])
            reached.append(now)
        return F.struct(*[now.alias(f"l{level}") for level, now in enumerate(reached)])

    start = F.struct(*[F.lit(((1 << level + 1) - 1) << edits).alias(f"l{level}") for level in range(edits + 1)])
    longer = F.size(other) - F.size(one)
    last = F.aggregate(equal, start, step)[f"l{edits}"]
    return (F.abs(longer) <= edits) & (F.call_function("shiftright", last, longer + edits).bitwiseAND(F.lit(1)) == 1)


def _verified(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """The ``(id, other)`` pairs whose lines are near."""
    lines = texts.select("id", "line")
    both = F.struct(F.split("line", "").alias("one"), F.split("other_line", "").alias("other"))
    near = _bound(both, lambda pair: within_edits(pair["one"], pair["other"], edits))
    return pairs.distinct().join(lines, "id").join(lines.toDF("other", "other_line"), "other").where(near).select("id", "other")


def near_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``(a, b)`` ids of different lines at most ``edits`` edits apart: enough of them to tie each class together.

    Where several lines are entered under one key, the commonest is its hub. All lines
    that meet there are compared with the hub. After that only pairs of which one line is not
    near the hub are compared, block by block where they are many.
    """
    # every text once, so that a line which many documents share is looked up once
    folder = new_run_folder(lines.sparkSession, "lines")
    lines.groupBy("id", "line").agg(F.count("*").alias("times")).write.parquet(folder)
    lines = lines.sparkSession.read.parquet(folder)
    entered = segment_keys(lines, entry_places(edits), edits)
    asked = segment_keys(lines, probe_places(edits), edits).drop("times")
    keys = entered.groupBy("key").agg(F.count("*").alias("n"), F.max_by("id", F.struct("times", "id")).alias("hub"))
    met = asked.join(keys, "key").where("n > 1 or hub <> id").select("id", "key", "hub", "n").checkpoint()
    crowds = met.where("n > 1").groupBy("key").agg(F.first("hub").alias("hub"), F.first("n").alias("n"))
    members = entered.select("id", "key").join(crowds, "key").select("id", "key", "hub", "n").checkpoint()
    both = met.select("id", "hub").union(members.select("id", "hub")).distinct()
    texts = texts_of(lines, both.select("id").union(both.select("hub")).distinct().checkpoint())
    marks = F.struct(letter_marks(F.col("line")).alias("letters"), twin_marks(F.col("line")).alias("twins"))
    texts = texts.withColumn("marks", marks).checkpoint()
    marks = texts.select("id", "marks")
    likely = both.where("id <> hub").join(marks, "id").join(marks.toDF("hub", "other_marks"), "hub").where(alike(edits))
    spokes = _verified(likely.select("id", F.col("hub").alias("other")), texts, edits).checkpoint()
    tied = spokes.select("id", F.col("other").alias("hub"), F.lit(True).alias("near"))

    def apart(rows: DataFrame) -> DataFrame:
        rows = rows.where("n > 1 and id <> hub").join(tied, ["id", "hub"], "left").join(marks, "id")
        return rows.select("id", "key", "marks", F.ceil(F.col("n") / CROWD).cast("int").alias("blocks"), F.col("near").isNotNull().alias("near"))

    own = apart(members).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks").checkpoint()
    block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    askers = apart(met).select(F.col("id").alias("other"), "key", F.col("marks").alias("other_marks"), "near", block).checkpoint()

    def met_pairs(some: str, others: str) -> DataFrame:
        met_here = own.where(some).drop("near").join(askers.where(others).drop("near"), ["key", "block"])
        return met_here.where(alike(edits) & (F.col("id") != F.col("other"))).select(
            F.least("id", "other").alias("id"), F.greatest("id", "other").alias("other")
        )

    pairs = met_pairs("not near", "true").union(met_pairs("near", "not near"))
    return spokes.union(_verified(pairs, texts, edits)).toDF("a", "b")


def repeated_lines(documents: DataFrame, edits: int = 2, least_chars: int = 20) -> DataFrame:
    """``(doc_id, n_lines, removed)``: the numbers of each document's lines that came earlier.

    Lines that are equal, or linked by steps of at most ``edits`` edits between lines of
    ``least_chars`` characters or more, form a class; the one with the smallest
    ``doc_id`` and line number stays and the others are ``removed``, an array in
    ascending order. Shorter lines are only compared for equality, and lines of nothing
    but white space always stay. A null text has no lines. Rows with the same ``doc_id``
    are put together. Other columns are not read.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    placed = placed_lines(documents)
    classes = connected(near_lines(placed.where(F.length("line") >= least_chars).select("id", "line"), edits))
    filled = F.when(F.col("line").rlike(r"(?U)\S"), F.col("id")).alias("id")
    short = placed.select("doc_id", "line_no", filled).checkpoint()
    named = short.join(classes, F.col("id") == F.col("node"), "left").select(
        "doc_id", "line_no", F.coalesce("component", "id").alias("class")
    )
    first = (
        named.where("class is not null")
        .groupBy("class")
        .agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("class", "first")
        .checkpoint()
    )
    late = F.when(F.struct("doc_id", "line_no") > F.col("first"), F.col("line_no"))
    return (
        named.join(first, "class", "left")
        .groupBy("doc_id")
        .agg(F.count("line_no").alias("n_lines"), F.sort_array(F.collect_list(late)).alias("removed"))
    )


def drop_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """``documents`` with the ``removed`` lines taken out of their texts."""
    kept = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("removed", at))
    gone = repeated.select("doc_id", "removed")
    text = F.when(F.size("removed") > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))
    return documents.drop("removed").join(gone, "doc_id", "left").withColumn("text", text).drop("removed")


def line_listing(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document has, and which of them repeat an earlier line."""
    found = repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_lines", F.size("removed").alias("n_removed"), "removed")
