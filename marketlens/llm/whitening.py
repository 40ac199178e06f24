"""Whitened embeddings: uncorrelated components of variance one, the widest directions first.

Vectors hold whole numbers, so their sums are exact and every entry is centred
before anything is multiplied, however far the data lie from zero.  The scatter
matrix is never decomposed itself: a pivoted Cholesky factor of it is rotated,
column against column, until its columns are orthogonal (one-sided Jacobi).
Their squared lengths are then the eigenvalues and their directions the
components, each to full relative precision.

Only sums of the size of one vector, or of its square, leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = float(1 << 30)
SWEEPS = 60
ROUNDING = 4 * np.finfo(np.float64).eps


def on_grid(vector: Column, steps: int = 1024, offset: int = 0) -> Column:
    """``floor(steps * entry) + offset`` of every entry as whole numbers.

    Null where the vector is null or has an entry that is null, not finite or beyond 2**30.
    """
    entries = vector.cast("array<double>")
    return F.when(F.forall(entries, lambda c: F.abs(c) < LARGEST),
                  F.transform(entries, lambda c: F.floor(c * F.lit(float(steps))) + F.lit(offset).cast("long")))


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter`` and as many columns as the matrix has rank."""
    size, left = len(scatter), scatter.diagonal().copy()
    order, factor = np.arange(size), np.zeros((size, size))
    smallest = size * ROUNDING * left.max(initial=0.0)
    for k in range(size):
        best = k + int(left[order[k:]].argmax())
        order[[k, best]] = order[[best, k]]
        pivot, rest = order[k], order[k + 1:]
        if left[pivot] <= smallest:
            return factor[:, :k]
        factor[pivot, k] = math.sqrt(left[pivot])
        factor[rest, k] = (scatter[rest, pivot] - factor[rest, :k] @ factor[pivot, :k]) / factor[pivot, k]
        left[rest] -= factor[rest, k] ** 2
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, the longest first.

    Columns meet as in a round-robin tournament, so half of them turn at once.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    count = columns.shape[1]
    seats = np.arange(count)
    for _ in range(SWEEPS if count else 0):
        turned = False
        for _ in range(count - 1):
            one, two = seats[:count // 2], seats[count // 2:][::-1]
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > ROUNDING * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                ratio = (bb - aa)[turn] / (2 * ab[turn])
                tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = 1 / np.hypot(1, tangent)
                columns[:, one[turn]] = cosine * a[:, turn] - cosine * tangent * b[:, turn]
                columns[:, two[turn]] = cosine * tangent * a[:, turn] + cosine * b[:, turn]
            seats[1:] = np.roll(seats[1:], 1)
        if not turned:
            break
    order = np.argsort(-(columns ** 2).sum(axis=0), kind="stable")[:factor.shape[1]]
    return columns[:, order]


def _summed(rows: DataFrame, dimensions: int, of_batch: Callable[[np.ndarray], np.ndarray], exact: bool) -> np.ndarray:
    """Sum over all vectors of what ``of_batch`` sums up for some of them; one row a task is shuffled."""
    kind = "long" if exact else "double"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = of_batch(_matrix(batch, dimensions))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if exact else pa.float64()))],
                                             ["sums"])

    value = F.col("value").cast("decimal(38,0)") if exact else F.col("value")
    found = (rows.select("vector").mapInArrow(partial, f"sums array<{kind}>")
             .select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum(value).alias("value"))
             .orderBy("place").collect())
    return np.array([int(r["value"]) if exact else r["value"] for r in found], object if exact else np.float64)


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)


@dataclass
class Whitening:
    """Exact mean of ``n`` vectors, ``floor + rest / n``, and the axes that whiten what is centred on it."""

    n: int
    floor: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.floor) - self.rest / self.n

    def deviation(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distance from the mean, times ``n`` squared: exact, masked where it exceeds a long."""
        exact = self.n * (vectors - self.floor) - self.rest
        far = ((self.n * self.centred(vectors)) ** 2).sum(axis=1) >= 2.0 ** 63 * (1 - 1e-12)
        return np.ma.array((exact * exact).sum(axis=1), mask=far)


def fit(rows: DataFrame, dimensions: int, components: int) -> Whitening:
    """Whitening of ``vector`` in ``rows``, with as many components as asked for or as the data have directions."""
    sums = _summed(rows, dimensions, lambda x: np.append(x.sum(axis=0), len(x)), exact=True)
    n, sums = int(sums[-1]), sums[:-1]
    model = Whitening(n, np.array([s // n for s in sums], np.int64), np.array([s % n for s in sums], np.int64),
                      np.zeros((dimensions, 0)), np.zeros(0))
    upper = np.triu_indices(dimensions)

    def scatter_of(vectors: np.ndarray) -> np.ndarray:
        centred = model.centred(vectors)
        return (centred.T @ centred)[upper]

    scatter = np.zeros((dimensions, dimensions))
    scatter[upper] = _summed(rows, dimensions, scatter_of, exact=False)
    scatter += np.triu(scatter, 1).T
    columns = orthogonal_columns(pivoted_cholesky(scatter))[:, :components]
    squares = (columns ** 2).sum(axis=0)
    model.axes = columns / squares * math.sqrt(n)
    model.explained = squares / max(scatter.trace(), np.finfo(np.float64).tiny)
    return model


def whitened(vectors: DataFrame, components: int = 8, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Every vector's value on each of the first ``components``, fitted on all vectors.

    ``column`` holds whole numbers, see ``on_grid``.  Returns ``key``, ``component`` (from 1),
    ``n`` (vectors fitted), ``deviation`` (sum over dimensions of the squared ``n * x - sum``, null
    beyond the range of a long), ``whitened``, ``explained`` (share of the total variance) and
    ``identity_error``: how far the covariance of all whitened values is from the identity.

    Null vectors, those with a null entry and those of another length than most rows have are
    left out.  Repeated keys stay apart and count each.  Directions without any variance are
    no components, so equal vectors, a single one or an empty table give no rows.
    """
    values = F.col(column).cast("array<long>")
    rows = (vectors.select(F.col(key).alias("key"), values.alias("vector"))
            .where((F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())))
    dimensions = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == F.lit(dimensions))
    names = ["component int", "n long", "deviation long", "whitened double", "explained double", "identity_error double"]
    schema = ", ".join([f"key {rows.schema['key'].dataType.simpleString()}", *names])
    if dimensions is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    model = fit(rows, dimensions, components)
    count = model.axes.shape[1]

    def products_of(vectors: np.ndarray) -> np.ndarray:
        values = model.centred(vectors) @ model.axes
        return np.concatenate([values.sum(axis=0), (values.T @ values).ravel()])

    error = 0.0
    if count:
        totals = _summed(rows, dimensions, products_of, exact=False) / model.n
        means, products = totals[:count], totals[count:].reshape(count, count)
        error = float(np.abs(products - np.outer(means, means) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            values = _matrix(batch, dimensions)
            deviation = model.deviation(values)
            repeated = np.repeat(np.arange(size), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(repeated)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                pa.array(np.full(size * count, model.n)),
                pa.array(deviation.data[repeated], mask=np.ma.getmaskarray(deviation)[repeated]),
                pa.array((model.centred(values) @ model.axes).ravel()),
                pa.array(np.tile(model.explained, size)), pa.array(np.full(size * count, error)),
            ], ["key", *[name.split()[0] for name in names]])

    return rows.mapInArrow(project, schema).withColumnRenamed("key", key)
