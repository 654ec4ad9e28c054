"""Embedding whitening by blockwise QR and an accurate bidiagonal solver.

Every task reduces its centred rows to a small triangle by QR; triangles are rows
again, so they are reduced in the same way until one is left. Its singular values and right singular
vectors are those of all rows together: Householder reflections make the triangle
bidiagonal, the differential qd algorithm with shifts (dqds) finds its singular values to high relative accuracy, and
twisted factorisations give their vectors. The covariance is never formed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import free_name, stage

EPS = np.finfo(float).eps
#: Rows of triangles, for each dimension, that one task or the driver reduces at a time.
TRIANGLES = 32


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) with r = U B V' for a square matrix r."""
    a, v = r.copy(), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray:
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(w)
        return w / length if length else w

    for k in range(len(r)):
        w = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < len(r) - 2:
            w = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diagonal(a).copy(), np.diagonal(a, 1).copy(), v


def _lower_bound(q: list[float], e: list[float]) -> float:
    """A bound below the smallest eigenvalue: one over the trace of the inverse."""
    d, trace = q[0], 0.0
    for i in range(len(q)):
        if d <= 0.0:
            return 0.0
        trace += 1.0 / d
        if i < len(e):
            d *= q[i + 1] / (d + e[i])
    return 1.0 / trace


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step, or None if the shift was too large."""
    new_q, new_e, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0.0:
            return None
        total = d + e[i]
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift if total else q[i + 1] - shift
    return None if d < 0.0 else ([*new_q, d], new_e)


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, by dqds.

    Shifts stay below the smallest value, so subtractions cancel nothing, and small values are as accurate as large ones.
    """
    found, parts = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while parts:
        q, e, shift = parts.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= (10 * EPS) ** 2 * (shift + q[i + 1])), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], shift))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if q[0] < q[-1]:  # works from the small end
                q, e = q[::-1], e[::-1]
            s = _lower_bound(q, e) * (1 - 4 * EPS * len(q))
            step = _shifted(q, e, s)
            if step is None:
                s, step = 0.0, _shifted(q, e, 0.0)
            (q, e), shift = step, shift + s
        found.append(shift + q[0])
    return np.sort(np.array(found))[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors z, one a row for each twist of the factorisation of B'B - value, and the length of (B'B - value) z."""
    n, d = len(a), a * a
    ratio, tiny = b / a[:-1], np.finfo(float).tiny
    down, up, s, p = np.empty(n - 1), np.empty(n - 1), np.empty(n), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        down[i] = d[i] * ratio[i] / (s[i] + d[i] or tiny)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    p[-1] = d[-1] - value
    for i in reversed(range(n - 1)):
        pivot = d[i] * ratio[i] ** 2 + p[i + 1]
        up[i] = d[i] * ratio[i] / (pivot or tiny)
        p[i] = d[i] * (p[i + 1] / pivot if pivot else 1.0) - value
    z = np.eye(n)
    for i in reversed(range(n - 1)):
        z[i + 1 :, i] = -down[i] * z[i + 1 :, i + 1]
    for i in range(n - 1):
        z[: i + 1, i + 1] = -up[i] * z[: i + 1, i]
    length = np.linalg.norm(z, axis=1)
    good = np.isfinite(length)
    return z[good] / length[good, None], np.abs(s + p + value)[good] / length[good]


def singular_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for squared singular values in falling order, as columns.

    Vectors of values that nearly agree are kept at right angles, by the twist that leaves most of a true vector.
    """
    if len(a) == 1:
        return np.ones((1, len(values)))
    least = EPS * EPS * max(np.abs(a).max(), np.abs(b).max())
    a = np.where(np.abs(a) < least, least, a)
    found: list[np.ndarray] = []
    for value in values:
        close = np.array([v for v, x in zip(found, values, strict=False) if x - value <= 1e-3 * x]).reshape(-1, len(a))
        with np.errstate(over="ignore", invalid="ignore"):
            z, off = _twisted(a, b, value)
        for _ in range(2):
            z = z - z @ close.T @ close
        left = np.linalg.norm(z, axis=1)
        best = np.argmin((off + EPS * value) / np.maximum(left, EPS))
        z = z[best] / left[best]
        z = z - z @ close.T @ close
        found.append(z / np.linalg.norm(z))
    return np.array(found).reshape(-1, len(a)).T


@dataclass(frozen=True)
class Whitening:
    """What ``fit_whitening`` learned from ``n`` vectors of whole numbers with exact sums ``sums``."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column for each component, of length 1
    variances: np.ndarray  # of the components, divisor n
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean; its whole part is taken off exactly, so a large offset costs no digits."""
        whole = np.array([s // self.n for s in self.sums])
        return (rows - whole).astype(float) - np.array([s % self.n for s in self.sums]) / self.n

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.directions / np.sqrt(self.variances))


def _matrix(column: pa.Array, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def _triangles(batches: Iterator[pa.RecordBatch], centre) -> Iterator[pa.RecordBatch]:
    """Reduce all rows of a task to a triangle with the same inner products."""
    triangle = None
    for batch in batches:
        if batch.num_rows:
            rows = centre(batch.column(0))
            triangle = np.linalg.qr(rows if triangle is None else np.vstack([triangle, rows]), mode="r")
    if triangle is not None:
        yield pa.RecordBatch.from_arrays([pa.array(list(triangle), pa.list_(pa.float64()))], ["row"])


def usable_vectors(rows: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Rows whose vector has no missing or non-finite entry and the length that most such vectors have; of equally frequent lengths the largest."""
    vector = F.col(vector_col)
    whole = rows.where(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))))
    lengths = whole.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole if lengths is None else whole.where(F.size(vector) == lengths.length)


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn to whiten a column of whole-number vectors (array<bigint>) of one length; None without rows.

    Directions in which the vectors do not vary have no component, so there can be fewer than asked for.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for batch in batches:
            if batch.num_rows:
                total, n = total + _matrix(batch.column(0), np.int64).sum(axis=0), n + batch.num_rows
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total), pa.array([n] * len(total))], ["at", "total", "n"])

    vectors = vectors.toDF("vector")
    sums = vectors.mapInArrow(add, "at int, total bigint, n bigint").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    size, start = len(sums), Whitening(sums[0].n, [r.total for r in sums], np.zeros((0, 0)), np.zeros(0), 0.0)
    rows = stage(vectors.mapInArrow(lambda batches: _triangles(batches, lambda c: start.centred(_matrix(c, np.int64))), "row array<double>"), "whitening-triangles")
    while (left := rows.count()) > TRIANGLES * size:
        smaller = rows.repartition(-(-left // (TRIANGLES * size)))
        rows = stage(smaller.mapInArrow(lambda batches: _triangles(batches, lambda c: _matrix(c, float)), "row array<double>"), "whitening-triangles")
    # Sorted, so that the order in which tasks wrote does not matter.
    stacked = np.array(sorted(r.row for r in rows.collect()))
    triangle = np.zeros((size, size))
    last = np.linalg.qr(stacked, mode="r")
    triangle[: len(last)] = last

    a, b, v = bidiagonal(triangle)
    squares = squared_singular_values(a, b)
    kept = squares[:components]
    kept = kept[kept > (max(start.n, size) * EPS) ** 2 * squares[0]]
    directions = v @ singular_vectors(a, b, kept)
    largest = np.abs(directions).argmax(axis=0)
    directions *= np.sign(directions[largest, np.arange(directions.shape[1])])
    return Whitening(start.n, start.sums, directions, kept / start.n, float(squares.sum()) / start.n)


def whiten(rows: DataFrame, model: Whitening, vector_col: str, output: str = "whitened") -> DataFrame:
    """``rows`` with an array of whitened coordinates, one for each component; an existing column ``output`` keeps its name and the new one gets underscores."""

    @F.pandas_udf("array<double>")
    def project(vectors):
        return _series(model.whitened(np.stack(vectors.to_numpy())))

    return rows.withColumn(free_name(rows, output), project(vector_col))


def _series(rows: np.ndarray):
    import pandas as pd

    return pd.Series(list(rows))


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """Exact n * n times the squared distance of a whole-number vector from the mean."""
    apart = F.zip_with(vector, F.array(*[F.lit(s).cast("bigint") for s in model.sums]), lambda x, s: F.lit(model.n) * x - s)
    return F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: total + d * d)


def identity_error(whitened: DataFrame, n: int) -> float:
    """Largest entry by which the covariance (divisor ``n``) of a column of whitened vectors, whose mean is 0, differs from the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0), float)
                total = total + rows.T @ rows
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    sums = whitened.mapInArrow(products, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    covariance = np.array([r.total for r in sums]).reshape(int(len(sums) ** 0.5), -1) / n
    return float(np.abs(covariance - np.eye(len(covariance))).max()) if sums else 0.0
