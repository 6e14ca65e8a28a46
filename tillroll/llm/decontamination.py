"""Benchmark passages in training documents, found even where words were replaced.

Texts are compared as sequences of words.  A mask picks a few of the words
under a window and ignores the others, so two windows that differ only at
ignored positions have the same hash.  Hashes of all benchmark windows are
joined with those of all document windows; each hit lines up a document with
an item, and the words around it are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import saved

#: Positions that each mask compares.  Wherever two words are replaced in a passage of 10 or more, or one in a passage of
#: 8 or 9, one of the masks fits somewhere between them; five equal words in a row always fit the first.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
SHORTEST = 1 + min(mask[-1] for mask in MASKS)
SPAN = 1 + max(mask[-1] for mask in MASKS)
#: Items with fewer words than this must be copied exactly.
TOLERANT = 8

#: Up to this many benchmark windows, of a few hundred bytes each, are sent to every task; more are joined by a shuffle.
SENT_HASHES = 200_000


def _words(text: Column) -> Column:
    """Hashes of the text's words: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(rows: DataFrame) -> DataFrame:
    """``rows`` once per window of ``words`` and mask, with the window's position ``at`` and its ``hash``."""
    last = F.size("words") - SHORTEST
    places = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    placed = rows.withColumn("at", F.explode(places))
    hashes = [
        F.when(F.col("at") + mask[-1] < F.size("words"), F.xxhash64(F.lit(i), *[F.get("words", F.col("at") + k) for k in mask]))
        for i, mask in enumerate(MASKS)
    ]
    # Nulls go after the explode: a filter on the list would leave generated code and copy all words for every window.
    return placed.withColumn("hash", F.explode(F.array(*hashes))).where(F.col("hash").isNotNull())


def _around(words: str, window: int) -> tuple[Column, Column]:
    """The words within ``window`` of the one at ``at``'s window, and how many of them lie before it."""
    before = F.least(F.col("at"), F.lit(window))
    return F.slice(words, F.col("at") - before + 1, before + SPAN + window), before


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, same: float = 0.8) -> DataFrame:
    """``doc_id, text_hash, item_id, same_words, words``: documents that hold a passage of a benchmark item.

    Around every hit, the words up to ``window`` before and after it that both
    texts have are compared in place.  Any ``window`` of them in a row, or the
    whole item if it is shorter, are an overlap when at least the share
    ``same`` is equal; ``same_words`` of ``words`` are so in the best such
    stretch.  ``text_hash`` tells apart rows with the same id or none.  Items
    with fewer than ``TOLERANT`` words must be equal as a whole, and those
    with fewer than ``SHORTEST`` are too short to be evidence and match
    nothing, like null and empty texts.  Long texts are compared whole.
    Repeated rows give one result; further columns are not read.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), _words(F.col("text")).alias("words"))
    near, before = _around("words", window)
    tests = (
        _windows(items)
        .select("hash", "item_id", F.struct(near.alias("near"), before.alias("before"), F.size("words").alias("size")).alias("item"))
        .distinct()
    )
    tests = saved(tests)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words")
    )
    around = ["doc_id", "text_hash", near.alias("near"), before.alias("before")]
    if tests.count() <= SENT_HASHES:
        hits = _windows(texts).join(F.broadcast(tests), "hash").select(*around, "item_id", "item")
    else:
        hits = _windows(texts).select("hash", *around).join(tests, "hash")
    lead = F.least("before", "item.before")
    length = lead + F.least(F.size("near") - F.col("before"), F.size("item.near") - F.col("item.before"))
    pairs = F.zip_with(
        F.slice("near", F.col("before") - lead + 1, length),
        F.slice("item.near", F.col("item.before") - lead + 1, length),
        lambda a, b: a == b,
    )
    words = F.least("item.size", F.lit(window))
    starts = F.when(length >= words, F.sequence(F.lit(1), length - words + 1)).otherwise(F.array().cast("array<int>"))

    def most_equal(pairs: Column) -> Column:
        return F.array_max(F.transform(starts, lambda at: F.size(F.filter(F.slice(pairs, at, words), lambda equal: equal))))

    # As a list of one, so that the words are compared once and not again for every stretch.
    equal = F.get(F.transform(F.array(pairs), most_equal), F.lit(0))
    # Judged after the grouping: a condition in the join would be checked for every window of every document.
    return (
        hits.groupBy("doc_id", "text_hash", "item_id")
        .agg(F.max(F.struct(equal.alias("same_words"), words.alias("words"))).alias("best"))
        .where(F.col("best.same_words") >= F.when(F.col("best.words") < TOLERANT, 1).otherwise(same) * F.col("best.words"))
        .select("doc_id", "text_hash", "item_id", "best.same_words", "best.words")
    )


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no passage of ``benchmark``."""
    found = benchmark_overlaps(docs, benchmark).select(
        F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("found_hash"))
    return docs.join(found.distinct(), same, "left_anti")
