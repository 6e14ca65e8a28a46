"""Drawing documents so that their words resemble those of a target set.

Words fall into buckets.  A bucket gains if it is more frequent in the target
than in the documents, and a document weighs as much as its words gain on
average.  Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement, in proportion to the exponential of their
weights; the order comes from a distributed radix sort.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.radix import with_rank
from tillroll.llm.url_filter import LOWER, UPPER

#: Everything but digits, Latin letters without accents and characters beyond ASCII separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Gains, weights and scores are whole numbers of thousandths.
UNIT = 1000


def word_buckets(text: Column, buckets: int) -> Column:
    """The bucket of every word of ``text`` in order, repeats included; only A-Z are lower-cased."""
    words = F.filter(F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS), lambda word: word != "")
    numbers = F.transform(words, lambda word: (F.crc32(word.cast("binary")) % buckets).cast("int"))
    return F.coalesce(numbers, F.array().cast("array<int>"))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of all ``texts`` fall into each bucket."""
    counts = texts.select(F.explode(word_buckets(F.col("text"), buckets)).alias("bucket")).groupBy("bucket").count()
    held = np.zeros(buckets, np.int64)
    for bucket, count in counts.collect():  # one row per bucket at most
        held[bucket] = count
    return held


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's logarithm of its share in the target over that in the source, every bucket counted once more."""
    buckets, s, t = len(source), int(source.sum()), int(target.sum())
    shares = (((b + 1) * (s + buckets)) / ((a + 1) * (t + buckets)) for a, b in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(UNIT * math.log(share)) for share in shares], np.int64)


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight``: every document's number of words and their mean gain, rounded down."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends = lists.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(gain[lists.values.to_numpy()[: ends[-1]]])])
            words = np.diff(ends).astype(np.int64)
            mean = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(words, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(mean)], ["doc_id", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_buckets(F.col("text"), len(gain)).alias("buckets"))
    return rows.mapInArrow(weighed, "doc_id long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Noise that depends on ``seed`` and the document's id alone."""
    lot = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((lot + 0.5) / 2.0**32)))


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10000, seed: int = 2024
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn: those with the highest scores, ties to the lower id.
    They have ranks from 1, the others none.  Null and empty texts have no
    words and weigh 0; rows without an id have no score and are never drawn;
    rows with equal ids and scores take ranks of their own.  With an empty
    target the words of ``docs`` alone decide.  Further columns are not read.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = weights(docs, gain).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    # Documents that can't be drawn go along behind the others, so that no text is weighed twice.
    out = F.when((F.col("n_features") >= least_words) & F.col("score").isNotNull(), 0).otherwise(1)
    keys = {"out": out, "falling": -F.coalesce("score", F.lit(0)), "id": F.coalesce("doc_id", F.lit(0))}
    ranked = with_rank(scored.withColumns(keys), list(keys))
    drawn = ranked.where("out = 0").count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop(*keys)
