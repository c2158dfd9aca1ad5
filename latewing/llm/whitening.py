"""Whitening of embeddings: leading principal components, scaled to unit variance.

Vectors are taken as whole numbers, so equal ones are exactly equal and sums
over them exact. Their covariance is added up by the tasks; the driver holds
only that matrix, whose size is the square of the vectors' length. Its leading
eigenvalues are found by bisection on the tridiagonal form, its components by
inverse iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latewing.llm.lineage import cut

# Eigenvalues closer than this share of the largest form a cluster.
CLUSTER = 1e-3
# Vectors whose products a task adds up at least, so that its totals stay small beside them.
VECTORS_PER_TASK = 4096
# Components with a smaller share of the variance hold nothing but rounding errors.
NO_VARIANCE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, side diagonal and the orthogonal ``q`` with ``matrix = q @ tridiagonal @ q.T``, by Householder reflections."""
    a, size = matrix.copy(), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def count_below(diagonal: np.ndarray, side: np.ndarray, x: float) -> int:
    """Number of eigenvalues below ``x``: the negative pivots of the shifted matrix (Sturm's count)."""
    below, pivot = 0, 1.0
    tiny = np.finfo(float).tiny ** 0.5
    for a, b in zip(diagonal.tolist(), [0.0, *(side**2).tolist()]):
        pivot = a - x - b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> list[float]:
    """The ``count`` largest eigenvalues, falling, each halved down to neighbouring doubles."""
    reach = np.abs(np.concatenate([side, [0]])) + np.abs(np.concatenate([[0], side]))
    found = []
    for k in range(1, count + 1):
        low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
        high += abs(high) * 1e-12 + np.finfo(float).tiny
        while low < (middle := (low + high) / 2) < high:
            if count_below(diagonal, side, middle) > len(diagonal) - k:
                high = middle
            else:
                low = middle
        found.append(low)
    return found


def eigenvectors(diagonal: np.ndarray, side: np.ndarray, values: list[float]) -> np.ndarray:
    """A unit vector for each eigenvalue (falling), by inverse iteration.

    Vectors of one cluster of eigenvalues are kept orthogonal at every step.
    """
    matrix = np.diag(diagonal) + np.diag(side, 1) + np.diag(side, -1)
    scale = max(abs(values[0]), np.finfo(float).tiny)
    random, found = np.random.default_rng(0), []
    for k, value in enumerate(values):
        near = [v for v, other in zip(found, values) if other - value <= CLUSTER * scale]
        # Moved off the eigenvalue, and off those just before it, so that the system can be solved.
        shifted = matrix - (value + (k + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(diagonal))
        vector = random.standard_normal(len(diagonal))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                for other in near:
                    vector -= (vector @ other) * other
        found.append(vector / np.linalg.norm(vector))
    return np.array(found)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: vectors in the fit, their exact sums, and per component its direction, variance and share."""

    vectors: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        return np.array([s / self.vectors for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``."""
        return (x - self.centre) @ self.components.T / np.sqrt(self.variances)


def whole_numbers(vector: Column, scale: int) -> Column:
    """``vector`` times ``scale``, rounded down; null when it is null or holds a null or non-finite entry."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch as rows, short ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _added_up(vectors: DataFrame, width: int, totals: Callable[[np.ndarray], np.ndarray]) -> dict[int, float]:
    """The numbers that ``totals`` gives for a batch of vectors, added up over all batches, by their place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(totals(_matrix(b.column(0), width)) for b in batches)
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total, pa.float64())], ["place", "part"])

    parts = vectors.mapInArrow(run, "place int, part double")
    return {r["place"]: r["total"] for r in parts.groupBy("place").agg(F.sum("part").alias("total")).toLocalIterator()}


def _exact_sums(vectors: DataFrame) -> list[int]:
    """Sum of the vectors per dimension."""
    entries = vectors.select(F.posexplode("x").alias("dimension", "entry")).groupBy("dimension")
    return [int(r["total"]) for r in entries.agg(F.sum(F.col("entry").cast("decimal(38,0)")).alias("total")).orderBy("dimension").collect()]


def covariance(vectors: DataFrame, count: int, width: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance, with divisor ``count``, of what ``values`` makes of the vectors; centred before multiplying."""
    vectors = vectors.coalesce(max(1, count // VECTORS_PER_TASK))
    sums = _added_up(vectors, width, lambda x: values(x).sum(0))
    mean = np.array([sums[i] for i in range(len(sums))]) / count
    size = len(mean)
    upper = np.triu_indices(size)

    def products(x: np.ndarray) -> np.ndarray:
        centred = values(x) - mean
        return (centred.T @ centred)[upper]

    cells = _added_up(vectors, width, products)
    out = np.zeros((size, size))
    out[upper] = np.array([cells[i] for i in range(len(cells))]) / count
    return out + np.triu(out, 1).T


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Whitening learnt from distinct whole-number vectors in column ``x``; None when they don't vary."""
    count, sums = vectors.count(), _exact_sums(vectors)
    if count < 2 or not sums:
        return None
    centre = np.array([s / count for s in sums])
    spread = covariance(vectors, count, len(sums), lambda x: x - centre)
    diagonal, side, q = tridiagonal(spread)
    variances = [v for v in leading_eigenvalues(diagonal, side, min(components, len(sums))) if v > NO_VARIANCE * np.trace(spread)]
    if not variances:
        return None
    directions = eigenvectors(diagonal, side, variances) @ q.T
    return Whitening(count, sums, directions, np.array(variances), np.array(variances) / np.trace(spread))


def whiten(
    rows: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Whitened coordinates of every vector, one row per vector and component.

    Returns ``id, component, n, deviation, whitened, explained,
    identity_error``: ``n`` distinct vectors were fitted, ``deviation`` is the
    squared distance from their sum of ``n`` times the vector, and
    ``identity_error`` says how far the covariance of the fitted vectors'
    coordinates is from the identity. Null vectors and those with null or
    non-finite entries are left out; short vectors are filled up with zeros.
    Repeated rows are fitted once and returned as often as they occur. There
    are fewer components where the vectors vary in fewer directions, and no
    rows when they don't vary at all.
    """
    numbers = rows.select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("x")).where("x IS NOT NULL")
    distinct = cut(numbers.select("x").distinct())
    fields = T.StructType.fromDDL(
        "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    ).fields
    schema = T.StructType([numbers.schema["id"], *fields])
    model = fit(distinct, components)
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)
    width, kept = len(model.sums), len(model.variances)
    error = float(np.abs(covariance(distinct, model.vectors, width, model.apply) - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = model.vectors, np.array(model.sums, object)
        for batch in batches:
            # Python's own numbers wherever a product can exceed 64 bits.
            x = _matrix(batch.column(1), width)
            small = np.abs(x).max(initial=0) < 1 << 20 and np.abs(sums).max() < 1 << 32
            exact, totals = (x, sums.astype(np.int64)) if small else (x.astype(object), sums)
            squares, inner = (exact * exact).sum(1).astype(object), (exact @ totals).astype(object)
            deviation = n * n * squares - 2 * n * inner + (sums * sums).sum()
            repeated = np.repeat(np.arange(len(x)), kept)
            columns = [
                batch.column(0).take(pa.array(repeated)),
                pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                pa.array(np.full(len(repeated), model.vectors), pa.int64()),
                pa.array(deviation.tolist(), pa.decimal128(38, 0)).take(pa.array(repeated)),
                pa.array(model.apply(x).ravel(), pa.float64()),
                pa.array(np.tile(model.explained, len(x)), pa.float64()),
                pa.array(np.full(len(repeated), error), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return numbers.mapInArrow(run, schema)
