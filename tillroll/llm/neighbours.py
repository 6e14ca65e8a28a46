"""Approximate nearest vectors by inner product with a forest of hash prefixes.

Every tree gives each vector a long string of bits, one for the side of each
of its random planes, and keeps the vectors sorted by that string; near
vectors tend to share long beginnings.  A query starts from the vectors that
share its longest beginning in each tree and goes up in all trees at once,
one bit at a time, until together they offer enough candidates.

The sorted arrays are cut into blocks of bounded size at quantiles of a
sample, and a query visits the blocks that its prefix range touches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The planes and block borders are fitted to this many vectors, drawn by a hash of their ids.
SAMPLE = 16384
BLOCK_ROWS = 16384
#: Bits of a string that come from planes; the rest are random, so that blocks can also split equal vectors.
PLANES, TIES = 40, 23
DEEPEST = 20

PLACED = "tree int, block long, key long, id long, vector binary, first long, last long"
FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Forest:
    """Planes and their thresholds by tree, the sample's sorted strings, and the inner borders of each tree's blocks."""

    planes: np.ndarray
    thresholds: np.ndarray
    longest: float
    sample: np.ndarray
    borders: np.ndarray

    def keys(self, vectors: np.ndarray, ids: np.ndarray, queries: bool = False) -> np.ndarray:
        """The strings of ``vectors`` as integers, a row per tree.

        One more coordinate fills stored vectors up to equal length, and is 0
        for queries: the smallest angle then means the largest inner product.
        """
        if queries:
            flat = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            flat = np.hstack([flat, np.zeros((len(flat), 1))])
        else:
            flat = vectors / self.longest
            flat = np.hstack([flat, np.sqrt(np.maximum(1 - (flat**2).sum(axis=1, keepdims=True), 0))])
        sides = np.einsum("nd,tdp->tnp", flat, self.planes, optimize=True) > self.thresholds[:, None, :]
        bits = (sides @ (1 << np.arange(PLANES - 1, -1, -1))).astype(np.int64)
        ties = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TIES)
        return (bits << TIES) | ties.astype(np.int64)

    def ranges(self, keys: np.ndarray, share: float, count: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last string that each query accepts in each tree.

        All trees share the depth: the deepest at which the vectors with an
        equal beginning, counted in every tree, come to ``share`` of all and
        to more than ``count`` a tree.  One tree then holds ``count`` others
        besides the query itself.  Without such a depth everything is accepted.
        """
        least = max(share * self.sample.shape[1], len(keys) * (count + 1))
        first, last = np.zeros_like(keys), np.full_like(keys, (1 << (PLANES + TIES)) - 1)
        open_queries = np.ones(keys.shape[1], bool)
        for depth in range(DEEPEST, 0, -1):
            rest = PLANES + TIES - depth
            low = (keys >> rest) << rest
            high = low + ((1 << rest) - 1)
            held = sum(
                np.searchsorted(self.sample[t], high[t], "right") - np.searchsorted(self.sample[t], low[t])
                for t in range(len(keys))
            )
            enough = open_queries & (held >= least)
            first[:, enough], last[:, enough] = low[:, enough], high[:, enough]
            open_queries &= ~enough
        return first, last


def fit_forest(sample: np.ndarray, ids: np.ndarray, rows: int, longest: float, trees: int, seed: int = 5) -> Forest:
    """Random planes through the medians of ``sample``, and borders for blocks of about ``BLOCK_ROWS`` of ``rows``."""
    random = np.random.default_rng(seed)
    width = sample.shape[1] + 1
    planes = random.normal(size=(trees, width, PLANES))
    square = min(width, PLANES)
    planes[:, :, :square] = np.linalg.qr(planes[:, :, :square])[0][:, :, :square]
    forest = Forest(planes, np.zeros((trees, PLANES)), longest, np.zeros((trees, 0), np.int64), np.zeros((trees, 0), np.int64))
    flat = sample / longest
    flat = np.hstack([flat, np.sqrt(np.maximum(1 - (flat**2).sum(axis=1, keepdims=True), 0))])
    thresholds = np.median(np.einsum("nd,tdp->tnp", flat, planes, optimize=True), axis=1)
    forest = Forest(planes, thresholds, longest, forest.sample, forest.borders)
    keys = np.sort(forest.keys(sample, ids), axis=1)
    blocks = min(math.ceil(rows / BLOCK_ROWS), keys.shape[1])
    borders = keys[:, [len(ids) * b // blocks for b in range(1, blocks)]]
    return Forest(planes, thresholds, longest, keys, borders)


def _top(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties to the lower id."""
    if len(scores) > count:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:count]


def search_block(keys: np.ndarray, ids: np.ndarray, vectors: np.ndarray, queries: list[tuple], count: int) -> list[tuple]:
    """``query_id, vec_id, score`` of each query's nearest among the block's vectors in its range.

    ``keys`` are sorted; a query is its id, vector, first and last key.
    """
    found = []
    for query_id, query, first, last in queries:
        low, high = np.searchsorted(keys, first), np.searchsorted(keys, last, "right")
        others = low + np.flatnonzero(ids[low:high] != query_id)
        rough = vectors[others] @ query
        if len(rough) > count:
            least = np.partition(rough, len(rough) - count)[len(rough) - count]
            others = others[rough >= least - 1e-9 * (1 + abs(least))]
        # Summed row by row, so that equal vectors get equal scores in every block.
        scores = (vectors[others] * query).sum(axis=1)
        best = _top(scores, ids[others], count)
        found += zip([query_id] * len(best), ids[others][best].tolist(), scores[best].tolist(), strict=True)
    return found


def nearest_vectors(
    vectors: DataFrame, query_every: int, count: int = 20, trees: int = 24, share: float = 0.9
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest vectors found for each query, nearest first.

    ``vectors`` holds ``vec_id`` and ``embedding``; queries are the rows whose
    id is divisible by ``query_every``, against all other rows.  ``share`` is
    how many vectors a query meets over all trees, repeats included, as a
    share of all; data without clusters need a large one.  Rows without an
    id, null, all-zero or non-finite vectors, and vectors whose length is not
    the commonest, take no part.  Rows with equal ids count as one vector,
    the nearer.  Every query gets ``count`` others, or all if there are fewer.
    """
    double = vectors.schema["embedding"].dataType.elementType.simpleString() == "double"
    kind = np.dtype("<f8" if double else "<f4")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "embedding").where(
        F.col("id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda sum, x: sum + x.cast("double") * x.cast("double")))
    widths = rows.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("rows"), F.max(norm).alias("longest"))
    common = widths.orderBy(F.desc("rows"), F.desc("width")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["width"])
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas().drop_duplicates("id")
    forest = fit_forest(np.array(drawn["embedding"].tolist(), float), drawn["id"].to_numpy(), common["rows"], common["longest"], trees)

    # A block is searched by one task for each slice of the queries, so that no task gets more queries with more rows.
    slices = math.ceil(common["rows"] * share / trees / query_every / BLOCK_ROWS)
    names = [field.split()[0] for field in PLACED.split(", ")]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            if not len(ids):
                continue
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1).astype(kind)
            stored = forest.keys(flat.astype(float), ids)
            asked = np.flatnonzero(ids % query_every == 0)
            keys = forest.keys(flat[asked].astype(float), ids[asked], queries=True)
            first, last = forest.ranges(keys, share, count) if len(asked) else (keys, keys)
            data = np.array([v.tobytes() for v in flat], object)
            for tree, borders in enumerate(forest.borders):
                blocks = np.searchsorted(borders, stored[tree], "right")
                low, high = np.searchsorted(borders, first[tree], "right"), np.searchsorted(borders, last[tree], "right")
                visits = np.repeat(np.arange(len(asked)), high - low + 1)
                visited = np.concatenate([np.arange(a, b + 1) for a, b in zip(low, high, strict=True)] or [visits])
                rows = np.repeat(np.arange(len(ids)), slices)
                every = np.tile(np.arange(slices), len(ids))
                none = np.full(len(rows), -1)
                columns = [
                    np.full(len(rows) + len(visits), tree, np.int32),
                    np.concatenate([blocks[rows] * slices + every, visited * slices + ids[asked][visits] // query_every % slices]),
                    np.concatenate([stored[tree][rows], keys[tree][visits]]),
                    np.concatenate([ids[rows], ids[asked][visits]]),
                    np.concatenate([data[rows], data[asked][visits]]),
                    np.concatenate([none, first[tree][visits]]),
                    np.concatenate([none, last[tree][visits]]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    def searched(block: pa.Table) -> pa.Table:
        key, ids, first, last = (block.column(c).to_numpy() for c in ("key", "id", "first", "last"))
        data = np.frombuffer(b"".join(block.column("vector").to_pylist()), kind).reshape(len(ids), -1).astype(float)
        stored = np.flatnonzero(last < 0)
        stored = stored[np.lexsort((ids[stored], key[stored]))]
        # Repeated rows lie side by side; of those and of other vectors with the same id, only one will count.
        before, after = stored[:-1], stored[1:]
        repeated = (key[before] == key[after]) & (ids[before] == ids[after]) & (data[before] == data[after]).all(axis=1)
        stored = stored[np.concatenate([~repeated, np.ones(len(stored) - len(repeated), bool)])]
        places = count * int(np.unique(ids[stored], return_counts=True)[1].max(initial=1))
        queries = [(int(ids[i]), data[i], first[i], last[i]) for i in np.flatnonzero(last >= 0)]
        found = search_block(key[stored], ids[stored], data[stored], queries, places)
        kinds = (pa.int64(), pa.int64(), pa.float64())
        columns = [pa.array(c, k) for c, k in zip(zip(*found, strict=True) if found else ((), (), ()), kinds, strict=True)]
        return pa.Table.from_arrays(columns, ["query_id", "vec_id", "score"])

    found = rows.mapInArrow(placed, PLACED).groupBy("tree", "block").applyInArrow(searched, FOUND)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
