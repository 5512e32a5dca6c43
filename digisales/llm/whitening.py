"""Whitening of embeddings: leading principal components, scaled to unit variance.

The covariance is summed where the vectors are: one pass for the count and sums, one
for the centred products.  Its eigenvectors come from a small symmetric matrix, by
Householder reflections to tridiagonal form, bisection on Sturm counts for the leading
eigenvalues, and inverse iteration.  Every task then projects its own vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from digisales.llm.vector_arrays import matrices

COMPONENTS = 8
# Components with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12
# Eigenvalues closer than this share of the largest one have their vectors made orthogonal to each other.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and unit reflection vectors that bring a symmetric matrix to tridiagonal form."""
    a, n = np.array(matrix, float), len(matrix)
    reflections = []
    for k in range(n - 2):
        v = np.zeros(n)
        v[k + 1 :] = a[k + 1 :, k]
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        length = np.linalg.norm(v)
        if length:
            v /= length
            p = a @ v
            w = 2 * (p - (v @ p) * v)
            a -= np.outer(v, w) + np.outer(w, v)
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Number of eigenvalues of the tridiagonal matrix below each x: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    q = diagonal[0] - x
    count = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], beside, strict=True):
        q = d - x - e * e / np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues, falling, each bisected until its interval no longer shrinks."""
    n = len(diagonal)
    radius = np.r_[np.abs(beside), 0] + np.r_[0, np.abs(beside)]
    low = np.full(count, (diagonal - radius).min())
    high = np.full(count, (diagonal + radius).max())
    high += np.finfo(float).eps * np.abs(high)
    rank = n - np.arange(1, count + 1)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = eigenvalues_below(diagonal, beside, middle) > rank
        high, low = np.where(below, middle, high), np.where(below, low, middle)


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and a unit eigenvector in each row."""
    diagonal, beside, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    n, scale = len(diagonal), max(np.abs(values).max(initial=0), np.finfo(float).tiny)
    form = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors = np.zeros((count, n))
    random = np.random.default_rng(0)
    for i, value in enumerate(values):
        near = [j for j in range(i) if abs(values[j] - value) <= CLUSTER * scale]
        # A shift apart from equal eigenvalues keeps the system solvable.
        shifted = form - (value + (len(near) + 1) * 4 * np.finfo(float).eps * scale) * np.eye(n)
        v = random.standard_normal(n)
        for _ in range(4):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= vectors[near].T @ (vectors[near] @ v)
        vectors[i] = v / np.linalg.norm(v)
    for v in reversed(reflections):
        vectors -= 2 * np.outer(vectors @ v, v)
    return values, vectors


def _sums(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[pa.RecordBatch]:
    """``(dimensions, n, sums)`` for each length of vectors."""
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for _, x in matrices(batches, "vector"):
        n, sums = totals.get(x.shape[1], (0, 0))
        totals[x.shape[1]] = (n + len(x), sums + x.sum(0, dtype=kind))
    values = pa.array([s.tolist() for _, s in totals.values()], pa.list_(pa.from_numpy_dtype(kind)))
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([n for n, _ in totals.values()], pa.int64()), values], ["dimensions", "n", "sums"])


def _products(batches: Iterator[pa.RecordBatch], mean: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row of a task's centred product matrix for each dimension."""
    total = np.zeros((len(mean), len(mean)))
    for _, x in matrices(batches, "vector", len(mean)):
        centred = x - mean
        total += centred.T @ centred
    if total.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean), dtype=np.int32)), pa.array(total.tolist(), pa.list_(pa.float64()))], ["row", "products"])


def _added(frame: DataFrame, keys: list[str], values: str, count: str | None = None) -> DataFrame:
    """Sums of arrays, entry by entry."""
    extra = [F.col(count)] if count else []
    entries = frame.select(*keys, *extra, F.posexplode(values).alias("at", "value"))
    return entries.groupBy(*keys, "at").agg(*[F.sum(c).alias(c) for c in ([count] if count else [])], F.sum("value").alias("value"))


def _projected(
    batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, scaled: np.ndarray, explained: np.ndarray, error: float
) -> Iterator[pa.RecordBatch]:
    count, mean = len(scaled), sums / n
    whole = sums.dtype.kind == "i"
    for batch in batches:
        for rows, x in matrices(iter([batch]), "vector", len(mean)):
            apart = x * n - sums
            largest = np.abs(apart).max(initial=0)
            if whole and int(largest) ** 2 * len(mean) >= 1 << 63:
                exact = [sum(int(v) ** 2 for v in row) for row in apart]
                squares = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
            else:
                squares = pa.array((apart * apart).sum(1))
            white = (x - mean) @ scaled.T
            ids = batch.column("vec_id").take(pa.array(np.repeat(rows, count)))
            yield pa.RecordBatch.from_arrays(
                [
                    ids, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(ids), n)), squares.take(pa.array(np.repeat(np.arange(len(rows)), count))),
                    pa.array(white.ravel()), pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(ids), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )


def whitened(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and leading component.

    ``vectors`` needs ``vec_id`` (a whole number) and an array ``column`` of numbers.
    Returns ``vec_id``; ``component``, from 1 by falling variance; ``n`` (vectors fitted);
    ``deviation`` (squared distance from the mean, times n squared: exact for whole numbers,
    null where it exceeds a long); ``whitened``; ``explained`` (the component's share of all
    variance); and ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity, at most, over all entries).

    Vectors that are null or empty, hold a null or a number that is not finite, or have
    another length than most (of equally common lengths, the largest stays) are left out.
    Repeated rows count each time.  There are fewer components where the vectors vary in
    fewer directions, and no rows without any variance or on an empty table.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[column].dataType.elementType.typeName()
    whole = kind in ("byte", "short", "integer", "long")
    as_array = "array<long>" if whole else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col(column).cast(as_array).alias("vector"))
    element, number = ("long", np.int64) if whole else ("double", np.float64)
    sums = rows.select("vector").mapInArrow(partial(_sums, kind=number), f"dimensions int, n long, sums array<{element}>")
    by_length: dict[int, dict[int, tuple]] = {}
    for r in _added(sums, ["dimensions"], "sums", "n").collect():
        by_length.setdefault(r.dimensions, {})[r["at"]] = (r.n, r.value)
    result = "vec_id long, component int, n long, deviation " + element + ", whitened double, explained double, identity_error double"
    if not by_length:
        return spark.createDataFrame([], result)
    size = max(by_length, key=lambda d: (by_length[d][0][0], d))
    n, total = by_length[size][0][0], np.array([by_length[size][i][1] for i in range(size)], number)
    products = rows.select("vector").mapInArrow(partial(_products, mean=total / n), "row int, products array<double>")
    covariance = np.zeros((size, size))
    for r in _added(products, ["row"], "products").collect():
        covariance[r.row, r["at"]] = r.value / n
    covariance = (covariance + covariance.T) / 2
    values, axes = leading_eigenvectors(covariance, min(components, size))
    kept = values > LEAST_VARIANCE * max(values.max(), 0)
    if not kept.any():
        return spark.createDataFrame([], result)
    values, axes = values[kept], axes[kept]
    scaled = axes / np.sqrt(values)[:, None]
    error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max())
    project = partial(_projected, n=n, sums=total, scaled=scaled, explained=values / np.trace(covariance), error=error)
    return rows.mapInArrow(project, result)
