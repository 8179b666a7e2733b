"""Whitening: embeddings on the main axes of their spread, each scaled to variance 1.

The covariance of the distinct vectors is summed by Spark; only matrices of the
vectors' dimension reach the driver. Its eigenvectors are found in single
precision and then corrected by steps of matrix products in extended precision
(Ogita and Aishima, 2018), each of which doubles the number of right digits. The
correction of a pair of vectors divides by the gap of their eigenvalues, so
eigenvalues too close for it form a cluster, whose vectors are first separated
by an eigenproblem of the cluster's own size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import cut_lineage

#: Tasks that add up the partial sums of all others; as many matrices reach the driver.
ADDERS = 16
#: Eigenvalues closer than this part of the largest entry form a cluster: the rounding
#: errors of extended precision, divided by a smaller gap, would spoil the correction.
LEAST_GAP = 1e-8
#: A step squares the error, so the one that changes less than this is the last.
LAST_CHANGE = 1e-9
MAX_STEPS = 20
#: Vectors are turned into matrices of at most so many rows.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What whitening takes from the distinct vectors: their number, sums and main axes."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def origin(self) -> np.ndarray:
        """The whole numbers nearest below the mean, taken off first so that no digits are lost."""
        return self.sums // max(self.n, 1)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of an integer matrix."""
        rest = (self.sums - self.n * self.origin) / max(self.n, 1)
        return ((x - self.origin) - rest) @ self.axes / np.sqrt(self.variances)


def whole_vectors(vector: Column, scale: int, offset: int) -> Column:
    """floor(scale * entry) + offset for each entry; null if the vector or an entry is null or not finite."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(fine & (F.size(vector) > 0),
                  F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset))


def usable_vectors(rows: DataFrame, vec_id: str, vector: Column, *others: str) -> DataFrame:
    """Ids, vectors (``x``) and ``others`` of the rows that have a vector of the most frequent length.

    Among equally frequent lengths the largest counts.
    """
    found = rows.select(F.col(vec_id).alias("vec_id"), vector.alias("x"), *others).where(F.col("x").isNotNull())
    length = (found.groupBy(F.size("x").alias("d")).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), F.desc("d")).limit(1))
    return found.join(F.broadcast(length), F.size("x") == F.col("d"), "left_semi")


def _matrices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            flat = part.column(column).flatten().to_numpy(zero_copy_only=False)
            yield part, flat.reshape(part.num_rows, -1)


def _added(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray | None:
    """The sum of ``measure`` over all vectors, taken matrix by matrix; None without vectors."""
    def result(total: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in _matrices(batches, 0):
            total = measure(x) if total is None else total + measure(x)
        yield from result(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for one in batch.column(0).to_pylist():
                one = np.frombuffer(one, kind)
                total = one if total is None else total + one
        yield from result(total)

    parts = vectors.mapInArrow(sum_up, "total binary").repartition(ADDERS).mapInArrow(add, "total binary")
    found = [np.frombuffer(row["total"], kind) for row in parts.collect()]
    return np.sum(found, axis=0) if found else None


def _covariance(vectors: DataFrame, n: int, of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Covariance over ``vectors`` of ``of``, whose mean is 0, with divisor ``n``."""
    def products(x: np.ndarray) -> np.ndarray:
        y = of(x)
        return (y.T @ y).ravel()
    return _added(vectors, products, np.float64).reshape(size, size) / n


def fit_whitening(vectors: DataFrame, components: int) -> tuple[Whitening | None, float]:
    """Fit to the distinct integer vectors (one column): the whitening, and its largest error.

    The error is the largest absolute entry of the covariance of the whitened
    vectors minus the identity, measured over all of them. Directions without
    spread have no component. No vectors give None.
    """
    vectors = cut_lineage(vectors.distinct(), "distinct_vectors")
    first = _added(vectors, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), np.int64)
    if first is None:
        return None, 0.0
    n, sums = int(first[0]), first[1:]
    size = len(sums)
    origin = sums // n
    rest = (sums - n * origin) / n
    covariance = _covariance(vectors, n, lambda x: (x - origin) - rest, size)
    variances, axes = eigenvectors(covariance)
    kept = np.flatnonzero(variances > variances[0] * size * 2.0 ** -48)[:components]
    fitted = Whitening(n, sums, axes[:, kept], variances[kept], float(np.trace(covariance)))
    if not len(kept):
        return fitted, 0.0
    mean = _added(vectors, lambda x: fitted.project(x).sum(axis=0), np.float64) / n
    left = _covariance(vectors, n, lambda x: fitted.project(x) - mean, len(kept)) - np.eye(len(kept))
    return fitted, float(np.abs(left).max())


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    a = np.asarray(matrix, np.longdouble)
    scale = np.abs(a).max() or np.longdouble(1)
    a = (a + a.T) / (2 * scale)
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    for _ in range(MAX_STEPS):
        unlike = one - x.T @ x
        seen = x.T @ a @ x
        values = np.diag(seen) / (1 - np.diag(unlike))
        doubt = 2 * (np.linalg.norm(seen - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(unlike))
        gap = values[None, :] - values[:, None]
        doubt = max(doubt, LEAST_GAP)
        close = np.abs(gap) <= doubt
        change = np.where(close, unlike / 2, (seen + values[None, :] * unlike) / np.where(close, 1, gap))
        x = x + x @ change
        _separate(a, x, values, doubt)
        if np.abs(change).max() < LAST_CHANGE:
            break
    x = x + x @ (one - x.T @ x) / 2
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


def _separate(a: np.ndarray, x: np.ndarray, values: np.ndarray, doubt: float) -> None:
    """Turn the vectors of each cluster of close eigenvalues onto its eigenvectors, in place.

    The cluster's mean value is taken off first, so that its small eigenproblem
    shows the differences within it in full.
    """
    order = np.argsort(-values, kind="stable")
    borders = np.flatnonzero(-np.diff(values[order]) > doubt) + 1
    for cluster in np.split(order, borders):
        own = x[:, cluster]
        inner = own.T @ (a @ own - values[cluster].mean() * own)
        size = np.abs(inner).max()
        if len(cluster) > 1 and size > 0:
            turn = np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(np.float64))[1]
            x[:, cluster] = own @ turn[:, ::-1].astype(np.longdouble)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of rows of ``vec_id`` and an integer vector ``x``.

    ``deviation`` is the exact sum over the dimensions of (n*x - sum)^2; null if
    too large for a 64-bit integer. ``whitened`` has one coordinate for each component.
    """
    n, origin = fitted.n, fitted.origin
    rest = fitted.sums - n * origin

    def exact(row: np.ndarray) -> int | None:
        total = sum((n * int(c) - int(r)) ** 2 for c, r in zip(row, rest))
        return total if total < 1 << 63 else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, 1):
            from_origin = x - origin
            rough = ((from_origin * float(n) - rest) ** 2).sum(axis=1)
            if rough.max() < 2.0 ** 62:
                deviation = ((n * from_origin - rest) ** 2).sum(axis=1)
            else:
                deviation = [exact(row) for row in from_origin]
            y = fitted.project(x)
            borders = np.arange(0, y.size + 1, max(y.shape[1], 1), dtype=np.int32) if y.size \
                else np.zeros(len(y) + 1, np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(borders, y.ravel())],
                ["vec_id", "deviation", "whitened"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(apply, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int) -> DataFrame:
    """A row for each row of ``vectors`` (vec_id, x) and component, numbered from 1.

    ``explained`` is the component's part of the total variance, ``identity_error``
    that of :func:`fit_whitening`. No vectors, or vectors without spread, give no rows.
    """
    fitted, error = fit_whitening(vectors.select("x"), components)
    if fitted is None:
        fitted = Whitening(0, np.zeros(1, np.int64), np.zeros((1, 0)), np.zeros(0), 0.0)
    parts = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    return (whiten(vectors, fitted)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("_k", "whitened"))
            .select("vec_id", (F.col("_k") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(parts, F.col("_k")).alias("explained"),
                    F.lit(error).alias("identity_error")))
