"""Selecting documents by a quality grade learned from graded ratings.

A cumulative-link model has one score per document and rising thresholds
between the grades: the chance of a grade of at least ``k`` is the logistic
function of the score less the ``k``-th threshold.  All grades share the
score's weights, one for each hashed feature of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ratings used for training, drawn by a hash of the document's id.
SAMPLE = 8000
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
FEATURES = 7
TEXTS_AT_ONCE = 512
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Counts are divided by this power of the text's length in words.
LENGTH_POWER = 0.75
#: Features need this many rated documents, and so large a difference in log-frequency between top and other grades.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 1.5
ROUNDS, RATE = 600, 20.0


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all words of ``texts`` (one row per word), each word's text, and words per text.

    Words lie between ASCII white space.  Their features are hashes of their
    first 4, 5 and 8 bytes in lower case, of their last 2 and 3 bytes, and of
    whether they are in capitals, plus one for repeating the word before.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.zeros(offsets[-1] - offsets[0] + 16, np.uint8)
    if data is not None:
        raw[8:-8] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0] + 8
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    solid = raw > 32
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge[1:-1])) + 1
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge[1:-1])) + 1
    text_of = np.searchsorted(offsets, starts, "right") - 1
    lower = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint64)
    size = ends - starts
    head, tail = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    buckets = np.empty((len(starts), FEATURES), np.int64)

    def put(column: int, key: np.ndarray) -> None:
        buckets[:, column] = ((key * np.uint64(8) + np.uint64(column)) * HASH_FACTOR) >> np.uint64(64 - BUCKET_BITS)

    for k in range(8):
        head = head * np.uint64(257) + np.where(k < size, lower[np.minimum(starts + k, len(raw) - 1)], 0)
        if k in (3, 4, 7):
            put((3, 4, 7).index(k), head)
    for k in range(1, 4):
        tail = tail * np.uint64(257) + np.where(k <= size, lower[ends - k], 0)
        if k > 1:
            put(k + 1, tail)
    second = raw[starts + 1]
    put(5, ((size > 1) & (second >= 65) & (second <= 90)).astype(np.uint64))
    again = np.zeros(len(starts), bool)
    again[1:] = (head[1:] == head[:-1]) & (size[1:] == size[:-1]) & (text_of[1:] == text_of[:-1])
    sizes = np.bincount(text_of, minlength=len(texts))
    repetitive = 5 * np.bincount(text_of, again, len(texts)) > sizes
    put(6, repetitive[text_of].astype(np.uint64))
    return buckets, text_of, sizes


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class GradeModel:
    """Weights by bucket and the thresholds between grades, rising."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """The chance of at least each grade from 1, one column per grade."""
        return _logistic(scores[:, None] - self.thresholds[None, :])


def train(texts: pa.Array, grades: np.ndarray, top: int) -> GradeModel:
    """The model of highest likelihood for ``texts`` with ``grades`` from 0 to ``top``, by adaptive gradient steps."""
    found = []
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        buckets, text_of, sizes = word_features(texts.slice(first, TEXTS_AT_ONCE))
        places, counts = np.unique((text_of[:, None] * BUCKETS + buckets).ravel(), return_counts=True)
        row, bucket = np.divmod(places, BUCKETS)
        found.append((row + first, bucket, counts / np.maximum(sizes, 1)[row] ** LENGTH_POWER))
    row, bucket, value = (np.concatenate(x) for x in zip(*found, strict=True))
    good = grades == top
    of_good, of_rest = (np.bincount(bucket, good[row] == side, BUCKETS) for side in (True, False))
    ratio = np.log((of_good + 1) / (good.sum() + 2)) - np.log((of_rest + 1) / ((~good).sum() + 2))
    ratio[(of_good + of_rest < LEAST_DOCUMENTS) | (abs(ratio) < LEAST_RATIO)] = 0
    value = value * ratio[bucket]
    telling = np.flatnonzero(value)
    bucket, value, row = bucket[telling], value[telling], row[telling]
    scale = np.sqrt(np.mean(np.bincount(row, value, len(texts)) ** 2)) or 1.0
    value = value / scale
    weights, thresholds = np.ones(BUCKETS), np.arange(top) - float(top)
    steps = [np.full(BUCKETS, 1e-8), np.full(top, 1e-8)]
    for _ in range(ROUNDS):
        score = np.bincount(row, weights[bucket] * value, len(texts))
        edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
        upper, lower = _logistic(edges[grades + 1] - score), _logistic(edges[grades] - score)
        chance = np.maximum(upper - lower, 1e-9)
        slope = np.bincount(bucket, (upper + lower - 1)[row] * value, BUCKETS) / len(texts)
        rise = [
            np.mean((grades == k) * upper * (1 - upper) / chance - (grades == k + 1) * lower * (1 - lower) / chance)
            for k in range(top)
        ]
        for total, step in zip(steps, (slope, np.array(rise)), strict=True):
            total += step**2
        weights += RATE * slope / np.sqrt(steps[0])
        thresholds = np.sort(thresholds + 0.3 * np.array(rise) / np.sqrt(steps[1]))
    return GradeModel((weights * ratio / scale).astype(np.float32), thresholds)


def fit_grades(docs: DataFrame, ratings: DataFrame, top: int, sample: int = SAMPLE) -> GradeModel:
    """The model fitted to at most ``sample`` rated documents, in one task.

    ``ratings`` holds ``doc_id`` and ``grade`` (0 to ``top``).  Ratings without
    either, or of documents without text, are left out.  With no rating at
    all the model gives every document the top grade.
    """
    drawn = (
        ratings.where("doc_id is not null and grade is not null")
        .select("doc_id", F.col("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade")
        .limit(sample)
    )
    rated = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null")

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "grade"])
        model = train(pa.array(rows["text"], pa.large_string()), rows["grade"].to_numpy(), top)
        return pd.DataFrame({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tolist()]})

    found = rated.groupBy(F.lit("all").alias("group")).applyInPandas(fitted, "weights binary, thresholds array<double>").collect()
    if not found:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.full(top, -30.0))
    return GradeModel(np.frombuffer(found[0].weights, np.float32), np.array(found[0].thresholds))


def scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Each text's summed word weights over a power of its length; 0 without words."""
    found = [np.zeros(0)]
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        part = texts.slice(first, TEXTS_AT_ONCE)
        buckets, text_of, sizes = word_features(part)
        total = np.bincount(text_of, weights[buckets].sum(axis=1), len(part))
        found.append(total / np.maximum(sizes, 1) ** LENGTH_POWER)
    return np.concatenate(found)


def graded(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``top_chance``, the chance of the top grade.

    Null and empty texts have no features and get what the thresholds alone
    say.  All columns are kept; former ones with these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("expected_grade", "top_chance")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    at = kept.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = model.at_least(scores(batch.column(at), model.weights))
            columns = [*batch.columns, pa.array(chances.sum(axis=1)), pa.array(chances[:, -1])]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "expected_grade", "top_chance"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(scored, f"{fields}, expected_grade double, top_chance double")


def selected(docs: DataFrame, ratings: DataFrame, top: int, least_chance: float = 0.5) -> DataFrame:
    """The graded rows of ``docs`` whose chance of the top grade is at least ``least_chance``."""
    return graded(docs, fit_grades(docs, ratings, top)).where(F.col("top_chance") >= least_chance)
