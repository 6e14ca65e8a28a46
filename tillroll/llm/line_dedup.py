"""Removing lines that repeat, exactly or nearly, across documents.

How many edits still make two lines nearly the same grows with their length,
up to ``max_edits``.  Lines ``edits`` edits apart are found by cutting
``edits + 1`` segments out of the shorter one, by turns from its beginning and
from its end.  Counted from its end of the line, some segment appears whole in
the other line with no more edits before it than segments, and so is shifted
by no more letters than that.  The other line is probed at these places only.
Lines that share a segment are then compared by their edit distance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import saved

#: Letters whose counts are compared before whole lines are.
LETTERS = "etaoinsrhldcumfp"
#: Lines are compared within groups of lengths this wide.
LENGTHS = 16
#: Up to this many ids of lines to compare, of 8 bytes each, are sent to every task; more are joined by a shuffle.
SENT_LINES = 1_000_000
#: Lines are cut alike in steps of at least this many letters; more edits than that are not supported.
STEP = 8
#: The first space is looked for in at most this many letters of a segment, and in none of segments that are no longer.
SLACK = 14
#: How a key is used: as a line's own segment, and as a substring that can be a segment of another line.
OWN, OTHER = 1, 2


def _about(length: Column) -> Column:
    """``length`` rounded down, in steps of a quarter of it at most."""
    step = F.greatest(F.lit(STEP), F.pow(F.lit(2), F.floor(F.log2(length)) - 2).cast("int"))
    return length - length % step


def allowed_edits(length: Column, max_edits: int, letters_an_edit: int) -> Column:
    """How many edits make two lines nearly the same if the longer has ``length`` letters."""
    return F.least(F.lit(max_edits), F.floor(_about(length) / letters_an_edit).cast("int"))


def with_segments(
    lines: DataFrame, max_edits: int, letters_an_edit: int = 1, chosen: Callable[[DataFrame], DataFrame] = lambda keyed: keyed
) -> DataFrame:
    """``lines`` with their ``length``, once for each ``key``: its own segments (``own``), and its substrings that can be one of a shorter line.

    Keys are hashes.  The longer line decides on edits and segment size; a
    line that may meet one of the next step has its own segments in both
    sizes.

    Long segments are known by the text that follows their first space, which
    is mostly the same for all shifts of a substring and then one key only.
    A line's own segment is also its substring without a shift.  ``chosen``
    picks from the keys while both are still one row, with ``OWN``, ``OTHER``
    or their sum as ``uses``.
    """
    assert max_edits < STEP
    length = F.length("line")
    sized = lines
    for name, longer in (("here", length), ("next", length + max_edits)):
        edits = allowed_edits(longer, max_edits, letters_an_edit)
        size = F.floor((_about(longer) - edits) / (edits + 1)).cast("int")
        sized = sized.withColumn(name, F.struct(edits.alias("edits"), size.alias("size")))
    cuts = []
    for segment in range(max_edits + 1):
        number, from_end = divmod(segment, 2)
        place = f"{segment} AS segment, {from_end} AS from_end, {-number - 1 if from_end else number} AS sizes"
        cuts += [f"struct({place}, {number} AS shifts, false AS next)", f"struct({place}, 0 AS shifts, true AS next)"]
    # Cuts become rows before anything is computed for them, which keeps the generated code small and fast.
    each = F.expr(f"explode(array({', '.join(cuts)}))")
    by = F.when(F.col("cut.next"), F.col("next")).otherwise(F.col("here"))
    start = F.col("cut.from_end") * F.col("length") + F.col("cut.sizes") * F.col("by.size") - F.col("cut.shifts")
    slack = F.greatest(F.lit(0), F.least(F.lit(SLACK), F.floor((F.col("by.size") - SLACK) / 2).cast("int")))
    parts = (
        sized.withColumn("length", length)
        .withColumn("cut", each)
        .where(~F.col("cut.next") | (F.col("here") != F.col("next")))
        .withColumn("by", by)
        .where(F.col("cut.segment") <= F.col("by.edits"))
        .withColumn("part", F.substring("line", start + 1, F.col("by.size") + 2 * F.col("cut.shifts")))
        .withColumn("slack", slack)
        .withColumn("at", F.explode(F.sequence(F.lit(0), 2 * F.col("cut.shifts"))))
    )
    # Of shifts with the same first space, the one nearest to no shift gives the key.
    shift = F.col("at") - F.col("cut.shifts")
    low = F.expr("at - int(at > cut.shifts)")
    same_space = (F.call_function("locate", F.lit(" "), F.col("part"), low + 1) - low).between(2, F.col("slack") + 1)
    space = F.expr("locate(' ', part, at + 1) - at - 1")
    skipped = F.when(space.between(0, F.col("slack") - 1), space).otherwise(F.col("slack"))
    text = F.substring("part", F.col("at") + skipped + 1, F.col("by.size") - F.col("slack"))
    keyed = parts.where((shift == 0) | ~same_space).select(
        *lines.columns,
        "length",
        F.xxhash64("cut.segment", "by.edits", "by.size", text).alias("key"),
        F.when(F.col("cut.next"), OWN).when(shift == 0, OWN + OTHER).otherwise(OTHER).alias("uses"),
    )
    own = F.when(F.col("uses") == OWN + OTHER, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.col("uses") == OWN))
    return chosen(keyed).withColumn("own", F.explode(own)).drop("uses")


def letter_counts(line: Column) -> Column:
    """How often each of ``LETTERS`` occurs, in a byte each: 127 stands for more, too."""
    times = F.transform(F.split(F.lit(LETTERS), ""), lambda letter: F.length(line) - F.length(F.replace(line, letter, F.lit(""))))
    return F.transform(times, lambda count: F.least(count, F.lit(127)).cast("tinyint"))


def may_be_close(a: Column, b: Column, edits: Column) -> Column:
    """False only where the lengths and letter counts of two lines differ more than ``edits`` can explain.

    An edit that leaves the length alone changes two counts at most, others one.
    """
    longer = F.abs(a["length"] - b["length"])
    apart = F.aggregate(F.zip_with(a["letters"], b["letters"], lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    return (longer <= edits) & (apart <= 2 * edits - longer)


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def edit_distance(a: Column, b: Column, most: int) -> Column:
    """The edit distance of two texts if it is at most ``most``, else some number above it."""
    distance = F.levenshtein(a, b, most)
    return F.when(distance < 0, most + 1).otherwise(distance)


def _lines(docs: DataFrame, least: int) -> DataFrame:
    """``doc_id, text_hash, place, line, line_id`` for each line of at least ``least`` characters."""
    return (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.xxhash64("text").alias("text_hash"),
            F.posexplode(F.split("text", "\n")).alias("place", "line"),
        )
        .where(F.length("line") >= least)
        .withColumn("line_id", F.xxhash64("line"))
    )


def _sent(ids: DataFrame) -> DataFrame:
    """``ids`` (a saved table), marked for sending to every task if they are few enough."""
    return F.broadcast(ids) if ids.count() <= SENT_LINES else ids


def _first_lines(docs: DataFrame, repeats: DataFrame, least: int) -> DataFrame:
    """``doc_id, line, line_id``: every different line of at least ``least`` characters from the document it comes first in.

    ``repeats`` holds ``line_id, first_id`` of the lines that occur several
    times; all others need not move to be known as different.
    """
    lines = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("line"))
        .where(F.length("line") >= least)
        .withColumn("line_id", F.xxhash64("line"))
    )
    known = repeats.select("line_id", "first_id", F.lit(True).alias("again"))
    first = F.col("again").isNull() | F.col("doc_id").eqNullSafe(F.col("first_id"))
    return lines.join(_sent(known), "line_id", "left").where(first).select("doc_id", "line", "line_id")


def near_lines(lines: DataFrame, max_edits: int, letters_an_edit: int) -> DataFrame:
    """``line_id, first_id`` of the ``lines`` (``doc_id, line, line_id``) that have an earlier line nearly the same.

    ``first_id`` is the line's lowest document.  A line is earlier when its
    ``first_id`` is lower, or equal with a lower hash.

    A line is first compared with the earliest line of each segment it shares.
    In a large group of lines that are nearly the same, this settles almost
    all of them at a cost that grows with their number, not its square.  Only
    those still unsettled are then compared with every earlier line of about
    their length that shares a segment, and only if both have nearly the same
    letters.
    """
    group = Window.partitionBy("key")
    by_length = group.orderBy("length")
    met = (F.bit_or("uses").over(group) == OWN + OTHER) & (F.min("line_id").over(group) != F.max("line_id").over(group))
    # If any line of a group is close in length, then so is the next shorter or the next longer one.
    shorter, longer = (F.coalesce(F.abs(F.col("length") - F.lag("length", step).over(by_length)) <= max_edits, F.lit(False)) for step in (1, -1))

    def shared_keys(keyed: DataFrame) -> DataFrame:
        return keyed.select("key", "line_id", "length", "uses").withColumn("met", met & (shorter | longer)).where("met").drop("met", "length")

    shared = saved(with_segments(lines.select("line", "line_id"), max_edits, letters_an_edit, shared_keys).distinct())
    texts = saved(
        lines.join(_sent(saved(shared.select("line_id").distinct())), "line_id", "left_semi")
        .groupBy("line_id", "line")
        .agg(F.min("doc_id").alias("first_id"))
    )
    # Compared from left to right, so the earliest line is the least.
    described = F.struct(
        F.col("first_id").isNull().alias("none"), "first_id", "line_id", F.length("line").alias("length"), letter_counts(F.col("line")).alias("letters")
    )

    def plausible(earlier: str) -> Column:
        edits = allowed_edits(F.greatest("this.length", f"{earlier}.length"), max_edits, letters_an_edit)
        return (F.col(earlier) < F.col("this")) & may_be_close(F.col("this"), F.col(earlier), edits)

    # The lines that have a segment and those that may hold it: each side meets the earliest of the other.
    sides = {"own": F.col("own"), "held": ~F.col("own")}
    firsts = {f"{side}_first": F.min(F.when(at, F.col("this"))).over(group) for side, at in sides.items()}
    counts = {f"{side}_count": F.count_if(at).over(group) for side, at in sides.items()}
    placed = saved(
        shared.join(texts.select("line_id", described.alias("this")), "line_id")
        .select("key", "own", "this")
        .withColumns(firsts | counts)
        .withColumn("first", F.when(F.col("own"), F.col("held_first")).otherwise(F.col("own_first")))
        .select(
            "key",
            "own",
            "this",
            F.col("first.line_id").alias("first_line"),
            F.coalesce(plausible("first"), F.lit(False)).alias("likely"),
            # Earlier lines than this one are left on the other side, and this one is left to later lines there.
            ((F.col("first") < F.col("this")) & (F.when(F.col("own"), F.col("held_count")).otherwise(F.col("own_count")) > 1)).alias("asks"),
            (F.when(F.col("own"), F.col("own_first")).otherwise(F.col("held_first")) < F.col("this")).alias("answers"),
        )
    )
    edits = allowed_edits(F.greatest(F.length("line"), F.length("other_line")), max_edits, letters_an_edit)
    nearly_the_same = edit_distance(F.col("line"), F.col("other_line"), max_edits) <= edits

    def near(pairs: DataFrame) -> DataFrame:
        """The ``line_id`` of ``pairs`` (``line_id, other``) that are nearly the same."""
        first, second = texts.select("line_id", "line"), texts.select(F.col("line_id").alias("other"), F.col("line").alias("other_line"))
        return pairs.distinct().join(first, "line_id").join(second, "other").where(nearly_the_same).select("line_id").distinct()

    settled = saved(near(placed.where("likely").select("this.line_id", F.col("first_line").alias("other"))))
    about = [F.floor((F.col("this.length") + apart) / LENGTHS) for apart in (-max_edits, max_edits)]
    # Two lines may meet at many segments; their pair is made at the one with the lowest number only.
    asked, answered = F.xxhash64("key", "own"), F.xxhash64("key", ~F.col("own"))
    meetings = placed.groupBy("this.line_id").agg(F.collect_set(asked).alias("all_asked"), F.collect_set(answered).alias("all_answered"))
    late = (
        placed.where("asks")
        .select("key", "own", "this", "this.line_id")
        .join(settled, "line_id", "left_anti")
        .join(meetings.drop("all_answered"), "line_id")
        .select("key", "own", "this", "all_asked", F.explode(F.sequence(*about)).alias("about"))
    )
    earlier = (
        placed.where("answers")
        .select("key", "own", F.col("this").alias("before"), "this.line_id")
        .join(meetings.drop("all_asked"), "line_id")
        .select("key", (~F.col("own")).alias("own"), F.floor(F.col("before.length") / LENGTHS).alias("about"), "before", "all_answered")
    )
    lowest = F.array_min(F.array_intersect("all_asked", "all_answered")) == F.xxhash64(late["key"], late["own"])
    same = [late[name] == earlier[name] for name in ("key", "own", "about")]
    rest = late.join(earlier, reduce(Column.__and__, same) & plausible("before") & lowest)
    others = near(rest.select("this.line_id", F.col("before.line_id").alias("other")))
    return settled.unionByName(others).join(texts.select("line_id", "first_id"), "line_id")


def common_short_lines(docs: DataFrame, least: int, common: int) -> DataFrame:
    """``line_id, first_id``: lines of fewer than ``least`` characters that at least ``common`` documents hold.

    Lines without a letter or digit, such as blank ones, rules and brackets,
    are layout and don't count.
    """
    return (
        _lines(docs, 1)
        .where((F.length("line") < least) & F.col("line").rlike(r"[\p{L}\p{N}]"))
        .select("line_id", "doc_id", "text_hash")
        .distinct()
        .groupBy("line_id")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("documents"))
        .where(F.col("documents") >= common)
        .select("line_id", "first_id")
    )


def repeated_lines(docs: DataFrame, max_edits: int, letters_an_edit: int, least: int) -> DataFrame:
    """``line_id, first_id, near``: lines that occur several times or are close to an earlier line.

    ``line_id`` is the line's hash, ``first_id`` the lowest document that
    holds it, ``near`` whether an earlier line is nearly the same; a line is
    earlier when its ``first_id`` is lower, or equal with a lower hash.
    """
    counted = _lines(docs, least).groupBy("line_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("times"))
    repeats = saved(counted.where("times > 1").select("line_id", "first_id"))
    near = near_lines(_first_lines(docs, repeats, least), max_edits, letters_an_edit)
    every = repeats.withColumn("near", F.lit(False)).unionByName(near.withColumn("near", F.lit(True)))
    return every.groupBy("line_id").agg(F.min("first_id").alias("first_id"), F.bool_or("near").alias("near"))


def without_repeated_lines(
    docs: DataFrame, max_edits: int = 5, letters_an_edit: int = 16, least: int = 40, common: int = 5
) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and their number in ``removed_lines``.

    Lines of at least ``least`` characters stay only where they come first: in
    the lowest document that holds them, at their first place there, and not
    if an earlier line is nearly the same: one edit for every
    ``letters_an_edit`` letters apart, ``max_edits`` at most.  Shorter lines
    are cut in the same way if at least ``common`` documents hold exactly the
    same; rare ones and line breaks between kept lines stay as they are.  Null
    and empty texts are unchanged;
    rows with equal ids and texts count as one document and change alike; rows
    without an id come last.  All columns are kept, a former ``removed_lines``
    is replaced.
    """
    short = common_short_lines(docs, least, common).withColumn("near", F.lit(False))
    repeated = saved(repeated_lines(docs, max_edits, letters_an_edit, least).unionByName(short))
    # All places of a line go, but in the document where it comes first its first place stays.
    elsewhere = F.col("near") | ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    found = (
        _lines(docs, 1)
        .select("doc_id", "text_hash", "place", "line_id")
        .join(_sent(repeated), "line_id")
        .groupBy(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"))
        .agg(F.array_sort(F.collect_set(F.struct("line_id", "place", elsewhere.alias("elsewhere")))).alias("found"))
    )

    def cut_places(found: Column) -> Column:
        again = F.filter(found, lambda x, i: x["elsewhere"] | F.coalesce(F.get(found, i - 1)["line_id"] == x["line_id"], F.lit(False)))
        return F.transform(again, lambda x: x["place"])

    cut = found.select("cut_id", "cut_hash", _with(F.col("found"), cut_places).alias("cut_places"))
    same = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.xxhash64("text") == F.col("cut_hash"))
    left = F.filter(F.split("text", "\n"), lambda _, place: ~F.array_contains("cut_places", place))
    text = F.when(F.col("cut_places").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    kept = [c for c in docs.columns if c != "removed_lines"]
    return docs.join(cut, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in kept],
        F.coalesce(F.array_size("cut_places"), F.lit(0)).alias("removed_lines"),
    )
