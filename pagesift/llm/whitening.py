"""Whitening of embeddings on their leading principal components.

The eigenvalues of the covariance are found by spectrum slicing: an LDL^T
factorisation of the shifted matrix has as many positive pivots as there are
eigenvalues above the shift.  Such counts fence in one eigenvalue at a time,
Rayleigh quotient iteration sharpens it, and the fence proves its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagesift.operators.ranking import stored

COMPONENTS = 4
# Entries become whole numbers of this many steps a unit, so that sums are exact.
STEPS = 256
# Tasks that add up what the others found; the driver adds up theirs.
MERGING_TASKS = 16
EPSILON = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Main and side diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots in the LDL^T factorisation of the shifted matrix."""
    tiny = EPSILON * max(1e-300, np.abs(diagonal).max() + np.abs(side).max(initial=0))
    above, pivot = 0, 1.0
    for entry, beside in zip(diagonal.tolist(), [0.0, *side.tolist()], strict=True):
        pivot = entry - shift - beside * beside / pivot or -tiny
        above += pivot > 0
    return above


def _sharpened(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """The eigenpair near ``shift`` that is orthogonal to the columns of ``found``."""
    vector, size = np.random.default_rng(0).normal(size=len(matrix)), len(matrix)
    for turn in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += EPSILON * scale
            continue
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if turn and np.linalg.norm(matrix @ vector - quotient * vector) <= 4 * EPSILON * scale:
            return quotient, vector
        if turn > 1:  # the first steps keep to the middle of the fence
            shift = quotient
    return quotient, vector


def leading_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.  Equal ones get
    orthogonal eigenvectors.
    """
    values, vectors = [], np.zeros((len(matrix), 0))
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    if not scale:
        return np.array(values), vectors
    diagonal, side = tridiagonal(matrix)
    for number in range(1, min(count, len(matrix)) + 1):
        low, high, above_low, above_high = -scale * 1e-9, scale * (1 + 1e-9), len(matrix), 0
        while True:
            middle = (low + high) / 2
            above = count_above(diagonal, side, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            closed = high - low <= 16 * EPSILON * scale
            if closed or (above_low, above_high) == (number, number - 1):
                value, vector = _sharpened(matrix, (low + high) / 2, vectors, scale)
                if closed or low <= value <= high:
                    break
        if value <= 16 * len(matrix) * EPSILON * scale:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: ``(steps - sums / n) @ vectors / sqrt(values)``."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float
    identity_error: float | None = None

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.mean) @ (self.vectors / np.sqrt(self.values))

    def deviations(self, steps: np.ndarray) -> list[int]:
        """Exact squared distance of ``n * steps`` from ``sums``, for each row."""
        sums = np.array(self.sums, object)
        largest = float(np.abs(steps.astype(float)).max(initial=1))
        if largest * max(largest, *map(abs, self.sums)) * steps.shape[1] < 2**62:
            sums = sums.astype(np.int64)
        else:
            steps = steps.astype(object)
        squares, products = (steps * steps).sum(axis=1).tolist(), (steps @ sums).tolist()
        constant = sum(s * s for s in self.sums)
        return [self.n * self.n * s - 2 * self.n * p + constant for s, p in zip(squares, products, strict=True)]


def _steps(column: pa.Array, size: int) -> np.ndarray:
    """A batch of lists as a matrix with ``size`` columns; short lists end in zeros."""
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if (lengths == size).all():
        return flat.reshape(-1, size)
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``steps``, the entries in whole steps, of each row whose entries are all finite numbers."""
    entry_is_bad = "exists(embedding, c -> c IS NULL OR isnan(c) OR abs(c) = double('infinity'))"
    return (vectors.where(f"embedding IS NOT NULL AND NOT {entry_is_bad}")
            .select("vec_id", F.expr(f"transform(embedding, c -> floor({STEPS} * double(c)))").alias("steps")))


def _summed(distinct: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(steps)`` over all batches, added up in the tasks first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = part(np.zeros((0, size), np.int64))
        for batch in batches:
            total = total + part(_steps(batch.column(0), size))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    nothing = part(np.zeros((0, size), np.int64))
    unpacked = lambda data: np.frombuffer(data, nothing.dtype).reshape(nothing.shape)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((unpacked(t) for batch in batches for t in batch.column(0).to_pylist()), nothing)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    parts = distinct.select("steps").mapInArrow(add, "total binary").repartition(MERGING_TASKS).mapInArrow(merge, "total binary")
    return sum((unpacked(row["total"]) for row in parts.toLocalIterator()), nothing)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector once; None if no row is usable or no entry is there.

    Copies are merged before any sum, so a vector that many rows share weighs as
    much as any other.  The driver gets matrices of the embedding's size only.
    """
    distinct = stored(usable_vectors(vectors).select("steps").distinct(), "distinct_vectors")
    shortest, size = distinct.select(F.size("steps").alias("n")).agg(F.min("n"), F.max("n")).first()
    if not size:
        return None
    if shortest < size:  # zeros at the end make no difference
        padding = F.expr(f"array_repeat(0L, {size} - size(steps))")
        distinct = stored(distinct.select(F.concat("steps", padding).alias("steps")).distinct(), "distinct_vectors")
    # Halves of 20 bits and the rest keep each sum within 64 bits.
    high, low, rows = _summed(distinct, size, lambda x: np.stack(
        [(x >> 20).sum(axis=0), (x & 0xFFFFF).sum(axis=0), np.full(size, len(x))])).tolist()
    n, sums = rows[0], tuple((h << 20) + l for h, l in zip(high, low, strict=True))
    mean = np.array([s / n for s in sums])

    def spread(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(distinct, size, spread) / n
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    model = Whitening(n, sums, values, axes, float(np.trace(covariance)))
    if not len(values):
        return model

    def whitened_spread(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return white.T @ white

    error = np.abs(_summed(distinct, size, whitened_spread) / n - np.eye(len(values))).max()
    return Whitening(n, sums, values, axes, model.total_variance, float(error))


def whiten(vectors: DataFrame, model: Whitening | None = None, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` of every usable row of ``vectors``.

    ``whitened`` holds the vector on each component and ``explained`` the shares of
    the total variance.  ``deviation`` is the exact squared distance of ``n`` times the
    vector from the sum of all distinct ones, NULL beyond 38 digits.
    ``identity_error`` says how far the whitened covariance is from the identity.

    Rows without a vector, or with a NULL or non-finite entry, are left out.
    Shorter vectors count as ending in zeros.  Repeated rows, and rows without a
    ``vec_id``, are whitened one by one.  Vectors that don't differ at all have no
    component and get an empty ``whitened``.
    """
    model = model or fit_whitening(vectors, components)
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema + ", explained array<double>, identity_error double")

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch.column(1), len(model.sums))
            white = model.whiten(steps)
            far = [Decimal(d) if d < 10**38 else None for d in model.deviations(steps)]
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(white), model.n)), pa.array(far, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))],
                names=["vec_id", "n", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(v) / model.total_variance) for v in model.values]).cast("array<double>")
    return (usable_vectors(vectors).select(F.col("vec_id").cast("long"), "steps").mapInArrow(project, schema)
            .select("*", explained.alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error")))
