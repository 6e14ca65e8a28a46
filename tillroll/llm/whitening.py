"""Whitening vectors with the principal components of their covariance.

Multiplying the centred vectors with themselves squares their condition
number, which loses half of all digits where variances differ widely.  Shifted
CholeskyQR keeps them: a first pass over the vectors takes the triangular
Cholesky factor of their Gram matrix, moved slightly away from singular, and
each further pass solves the vectors by the factors so far and factors what
is left.  The product of the factors is the R of a QR decomposition, whose
singular values and vectors are those of the centred vectors themselves.

The driver only sees sums and matrices as wide as a vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 3
EPSILON = float(np.finfo(float).eps)


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``."""
    out = np.empty_like(rows)
    for i in range(len(factor)):
        out[:, i] = (rows[:, i] - out[:, :i] @ factor[:i, i]) / factor[i, i]
    return out


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of all ``rows`` fitted: their sums, their components as columns, and variances.

    ``explained`` is each component's share of the whole variance,
    ``identity_error`` the largest difference between the whitened rows'
    covariance and the identity.
    """

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apart(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` less the mean, times the number of rows: whole numbers without rounding."""
        return self.rows * vectors - self.sums

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return self.apart(vectors) / self.rows

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def _matrix(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def gram(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows of ``change(vector)`` times itself, a matrix ``width`` wide."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                rows = change(_matrix(batch, 0))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["place", "value"])

    sums = vectors.select("vector").mapInArrow(summed, "place long, value double").groupBy("place").agg(F.sum("value"))
    out = np.zeros(width * width)
    for place, value in sums.collect():  # width x width rows
        out[place] = value
    return out.reshape(width, width)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector``: the rows whose vector has no null and the commonest length, the longer of two as common."""
    rows = vectors.select("vec_id", "vector").where(F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("vector") == (common["width"] if common else 0))


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """The whitening by up to ``most`` components of all ``vectors`` (as from :func:`usable`).

    None without vectors.  Directions without variance are no components.
    """
    sums = vectors.select(F.posexplode("vector").alias("place", "value")).groupBy("place").agg(F.sum("value"), F.count("*")).collect()
    if not sums:
        return None
    width, rows = len(sums), sums[0][2]
    none = np.zeros(0)
    model = Whitening(rows, np.array([total for _, total, _ in sorted(sums)], np.int64), np.zeros((width, 0)), none, none)
    factors: list[np.ndarray] = []

    def left(batch: np.ndarray) -> np.ndarray:
        out = model.centred(batch)
        for factor in factors:
            out = solve_triangular(out, factor)
        return out

    whole = np.eye(width)
    for number in range(PASSES):
        product = gram(vectors, left, width)
        size = np.linalg.norm(product, 2)
        if not size:
            return model
        shift = 11 * (rows * width + width * (width + 1)) if number == 0 else width
        factors.append(np.linalg.cholesky(product + min(shift * EPSILON, 0.01) * size * np.eye(width)).T)
        whole = factors[-1] @ whole
    _, stretch, directions = np.linalg.svd(whole)
    real = int((stretch > stretch[0] * EPSILON * 10 * width * np.sqrt(rows)).sum())
    kept = min(most, real)
    signs = np.sign(directions[np.arange(width), np.abs(directions).argmax(axis=1)])
    components = (directions * signs[:, None])[:kept].T
    model = Whitening(rows, model.sums, components, stretch[:kept] ** 2 / rows, stretch[:kept] ** 2 / (stretch**2).sum())
    error = np.abs(gram(vectors, model.whitened, kept) / rows - np.eye(kept)).max()
    return Whitening(rows, model.sums, components, model.variances, model.explained, float(error))


def whitened(vectors: DataFrame, most: int = 8) -> tuple[DataFrame, Whitening | None]:
    """``vec_id, deviation, whitened`` for every usable row, and the fitted whitening.

    ``vectors`` holds ``vec_id`` and ``vector``, a list of whole numbers of up
    to 2^63 over the number of rows.  ``deviation`` is the exact sum of
    squares of the number of rows times the vector less the sum of all;
    ``whitened`` has a number for each component.  Null vectors, those that
    hold a null and those without the commonest length take no part; repeated
    rows all count; if all vectors are equal there are no components.
    """
    rows = usable(vectors)
    model = fit(rows, most)
    schema = "vec_id long, deviation decimal(38,0), whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema), None

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vector = _matrix(batch, 1)
                squares = (model.apart(vector).astype(object) ** 2).sum(axis=1)
                columns = [batch.column(0), pa.array(squares.tolist(), pa.decimal128(38)), pa.array(list(model.whitened(vector)))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(changed, schema), model
