"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

Entries are rounded down to a grid, so that all sums over the rows are whole
numbers and don't depend on partitions. The eigenvalues of the covariance
are told apart by spectrum slicing: the signs of the pivots of an LDLᵀ
factorisation of the shifted covariance count the eigenvalues above the
shift. Rayleigh quotient iteration then refines each one, and further counts
certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Partial sums that reach the driver, however many partitions there are.
PARTIAL_SUMS = 16
EPS = np.finfo(float).eps


def usable(vector: Column) -> Column:
    """Whether an array is there and holds finite numbers only."""
    return vector.isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))


def grid_rows(vectors: pa.Array, size: int, grid: int) -> np.ndarray:
    """One row of ``size`` whole numbers for each vector: its entries times ``grid``, rounded down, then zeros."""
    lengths = np.asarray(vectors.value_lengths())
    values = np.floor(np.asarray(vectors.flatten()).astype(np.float64) * grid)
    rows = np.zeros((len(vectors), size), np.int64)
    places = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows[np.repeat(np.arange(len(vectors)), lengths), places] = values
    return rows


def summed(vectors: DataFrame, part: Callable[[pa.Array], np.ndarray], like: np.ndarray) -> np.ndarray:
    """The sum of ``part`` over all batches of the only column of ``vectors``; ``like`` is a sum over none."""

    def total(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        result = like.copy()
        for array in arrays:
            result += array
        yield pa.RecordBatch.from_arrays([pa.array([result.tobytes()], pa.binary())], ["part"])

    def read(raw: bytes) -> np.ndarray:
        return np.frombuffer(raw, like.dtype).reshape(like.shape)

    parts = vectors.mapInArrow(lambda batches: total(part(b.column(0)) for b in batches), "part binary")
    merged = parts.repartition(PARTIAL_SUMS).mapInArrow(lambda batches: total(read(p.as_py()) for b in batches for p in b.column(0)), "part binary")
    return sum((read(bytes(r.part)) for r in merged.collect()), like)


def products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` in whole numbers; in floating point as long as that is exact."""
    exact = len(rows) * float(np.abs(rows).max(initial=0)) ** 2 < 2**53
    if not exact:
        return rows.T @ rows
    plain = rows.astype(np.float64)
    return (plain.T @ plain).astype(np.int64)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one, by reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            # The reflection changes row and column k as well as the rest.
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def eigenvalues_above(shifts: np.ndarray, diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix exceed each shift: the positive pivots of its LDLᵀ factorisation."""
    least = EPS * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0), np.finfo(float).tiny / EPS)
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for a, b in zip(diagonal[1:], beside, strict=True):
        pivot = a - shifts - b * b / np.where(np.abs(pivot) < least, -least, pivot)
        count += pivot > 0
    return count


def refined(matrix: np.ndarray, shift: float, found: np.ndarray, exact: float) -> tuple[float, np.ndarray]:
    """The eigenvalue and unit eigenvector that Rayleigh quotient iteration reaches from ``shift``, orthogonal to ``found``."""
    size = len(matrix)
    vector = np.random.default_rng(len(found)).normal(size=size)
    value, close = shift, False
    for step in range(30):
        vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        if step > 1:  # The first two steps keep the shift, so that the vector turns to the nearest eigenvalue.
            value = float(vector @ matrix @ vector)
            if close:
                break
            close = np.linalg.norm(matrix @ vector - value * vector) <= exact  # One more step brings the last digits.
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:  # The shift is an eigenvalue to the last bit.
            vector = np.linalg.solve(matrix - (value + exact) * np.eye(size), vector)
    return value, vector


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and a row with the unit eigenvector of each.

    At most ``most``; those that are zero to double precision are left out.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if not bound:
        return np.zeros(0), np.zeros((0, size))
    form, exact = tridiagonal(matrix), 4 * size * EPS * bound
    count = min(most, int(eigenvalues_above(np.array([exact]), *form)[0]))
    number = np.arange(1, count + 1)
    low, high = np.full(count, 0.0), np.full(count, bound * (1 + 4 * EPS))
    values, vectors = np.zeros(0), np.zeros((0, size))
    while len(values) < count:
        k = len(values)
        # Halve every interval until it holds one eigenvalue only, or several that are equal.
        while True:
            middle = (low + high) / 2
            above = eigenvalues_above(middle, *form) >= number
            low, high = np.where(above, middle, low), np.where(above, high, middle)
            alone = eigenvalues_above(low, *form) - eigenvalues_above(high, *form) == 1
            if (alone | (high - low <= exact))[k:].all():
                break
        value, vector = refined(matrix, (low[k] + high[k]) / 2, vectors, exact)
        around = eigenvalues_above(np.array([value - 2 * exact, value + 2 * exact]), *form)
        if around[1] <= k < around[0]:
            values, vectors = np.append(values, value), np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
        elif high[k] - low[k] <= exact / 4:
            raise ArithmeticError(f"eigenvalue {k + 1} can't be certified")
    return values, vectors


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector of the rows it was fitted to: their number and sums, the components, and the total variance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float
    grid: int

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """Rows of ``grid_rows``, centred, projected on the components and divided by their deviations."""
        return (self.n * rows - self.sums) / self.n @ self.vectors.T / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, most: int = 32, grid: int = 64) -> Whitening:
    """Fit up to ``most`` components to the only column of ``vectors``, all rows of it.

    Vectors that are null or hold null or non-finite entries take no part.
    Shorter ones are filled up with zeros. If no vector is left, there are no
    components. Entries so large that exact sums need over 64 bits are refused.
    """
    vector = F.col(f"`{vectors.columns[0]}`")
    rows = vectors.where(usable(vector))
    largest = F.max(F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector))))
    n, size, largest = rows.agg(F.count("*"), F.coalesce(F.max(F.size(vector)), F.lit(0)), F.coalesce(largest, F.lit(0.0))).first()
    if not n * size:
        return Whitening(n, np.zeros(size, np.int64), np.zeros(0), np.zeros((0, size)), 0.0, grid)
    if n * (2.0 * grid * largest + 1) ** 2 >= 2**63:
        raise ValueError(f"entries up to {largest} are too large for a grid of {grid}")
    sums = summed(rows, lambda v: grid_rows(v, size, grid).sum(axis=0), np.zeros(size, np.int64))
    # Centred to the nearest whole number, products stay small and exact; the rest of the mean is taken off afterwards.
    near = np.array([round(int(s) / n) for s in sums], np.int64)
    squares = summed(rows, lambda v: products(grid_rows(v, size, grid) - near), np.zeros((size, size), np.int64))
    left = (sums - n * near).astype(object)
    covariance = ((n * squares.astype(object) - np.outer(left, left)) / (n * n)).astype(np.float64)
    values, components = leading_components(covariance, most)
    return Whitening(n, sums, values, components, float(np.trace(covariance)), grid)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity, in its worst entry."""
    rows = vectors.where(usable(F.col(f"`{vectors.columns[0]}`")))
    count = len(fitted.values)

    def part(v: pa.Array) -> np.ndarray:
        white = fitted.whitened(grid_rows(v, len(fitted.sums), fitted.grid))
        return white.T @ white

    return float(np.abs(summed(rows, part, np.zeros((count, count))) / fitted.n - np.eye(count)).max(initial=0))


def whiten(rows: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """``row``, a struct of the columns of ``rows``, with ``whitened`` and ``deviation``, for all usable vectors.

    ``whitened`` has a number for each component. ``deviation`` is the squared
    distance of the vector, on the grid and times the number of fitted rows,
    from their sum; null if that exceeds 64 bits. Repeated rows, and rows
    without an id, stay as they are.
    """
    size = len(fitted.sums)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = grid_rows(batch.column(1), size, fitted.grid)
            away = fitted.n * found - fitted.sums
            exact = (away.astype(np.float64) ** 2).sum(axis=1) < 2**62
            deviation = pa.array((away * away).sum(axis=1), mask=~exact)
            if not exact.all():
                wide = [sum(int(a) ** 2 for a in row) for row in away]
                deviation = pa.array([w if w < 2**63 else None for w in wide], pa.int64())
            white = fitted.whitened(found)
            white = pa.ListArray.from_arrays(pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32()), white.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), white, deviation], ["row", "whitened", "deviation"])

    packed = rows.where(usable(F.col(f"`{column}`"))).select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.col(f"`{column}`").alias("vector"))
    kind = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(apply, f"row {kind}, whitened array<double>, deviation long")
