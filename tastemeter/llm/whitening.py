"""Whiten embeddings: project them on their leading directions, each with variance one.

The covariance is summed over the partitions from centred vectors.  It is a matrix of
the vectors' length, whatever the number of rows, and is taken apart on the driver:
Householder reflections make it tridiagonal, counts of sign changes (Sturm) enclose the
largest eigenvalues by bisection, and inverse iteration finds their vectors, which are
made orthogonal where eigenvalues lie close together.  The components then go to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Each entry becomes floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Entries whose whole number would lie beyond this have no exact place among doubles.
LARGEST = float(1 << 52)
#: Eigenvalues below this share of the trace are rounding errors.
NOTHING = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflections (unit vectors in rows) of a symmetric matrix."""
    a, n = np.array(matrix, np.float64), len(matrix)
    mirrors = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        column = a[k + 1:, k].copy()
        column[0] += np.copysign(np.linalg.norm(column), column[0])
        norm = np.linalg.norm(column)
        if norm == 0:
            continue
        v = column / norm
        mirrors[k, k + 1:] = v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = a[k, k + 1] = a[k + 1, k] - 2 * v[0] * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are smaller than each value."""
    tiny = np.finfo(np.float64).tiny / np.finfo(np.float64).eps
    smaller = np.zeros(len(values), np.int64)
    pivot = np.ones(len(values))
    for d, b in zip(diagonal, np.r_[0.0, beside]):
        pivot = d - values - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        smaller += pivot < 0
    return smaller


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, by bisection to the last digit."""
    n = len(diagonal)
    reach = np.abs(np.r_[0.0, beside]) + np.abs(np.r_[beside, 0.0])
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    high += np.spacing(np.abs(high)) * 4
    at_most = n - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = eigenvalues_below(diagonal, beside, middle) <= at_most
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solved(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination, with rows exchanged for the larger pivot."""
    n = len(diagonal)
    d, u, l, x = diagonal.copy(), np.r_[beside, 0.0], np.r_[beside, 0.0], right.copy()
    second = np.zeros(n)
    for i in range(n - 1):
        if abs(l[i]) > abs(d[i]):
            d[i], l[i] = l[i], d[i]
            u[i], d[i + 1] = d[i + 1], u[i]
            second[i], u[i + 1] = u[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        d[i] = d[i] if abs(d[i]) > least else least
        factor = l[i] / d[i]
        d[i + 1] -= factor * u[i]
        u[i + 1] -= factor * second[i]
        x[i + 1] -= factor * x[i]
    d[-1] = d[-1] if abs(d[-1]) > least else least
    for i in range(n - 1, -1, -1):
        x[i] -= (u[i] * x[i + 1] if i + 1 < n else 0.0) + (second[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] /= d[i]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors in rows."""
    n = len(matrix)
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, beside, min(k, n))
    norm = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0))
    draw, found = np.random.default_rng(1), np.zeros((len(values), n))
    for i, value in enumerate(values):
        close = [j for j in range(i) if values[j] - value <= 1e-3 * norm]
        x = draw.normal(size=n)
        for _ in range(5):
            x = _solved(diagonal - value, beside, x / np.linalg.norm(x), np.finfo(np.float64).eps * norm or 1.0)
            for _ in range(2):
                x -= found[close].T @ (found[close] @ x)
        found[i] = x / np.linalg.norm(x)
    for v in mirrors[::-1]:
        found -= 2 * np.outer(found @ v, v)
    return values, found


@dataclass
class Whitening:
    """Fitted components: ``scales`` turns a centred vector's products into whitened values."""

    n: int
    sums: list[int]
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, whole: np.ndarray) -> np.ndarray:
        """Whole-number vectors less their mean; the whole part of the mean goes first, without rounding."""
        means = [divmod(s, self.n) for s in self.sums]
        return (whole - np.array([m for m, _ in means])) - np.array([r / self.n for _, r in means])

    def whitened(self, whole: np.ndarray) -> np.ndarray:
        """Components of whole-number vectors, each with variance one over the fitted rows."""
        return self.centred(whole) @ self.components.T / np.sqrt(self.values)

    def deviations(self, whole: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n x - sum) squared; None beyond the range of a long."""
        away = [[self.n * x - s for x, s in zip(row, self.sums)] for row in whole.tolist()] \
            if self.n * float(np.abs(whole).max(initial=0)) >= 2 ** 62 else self.n * whole - np.array(self.sums)
        rough = (np.array(away, np.float64) ** 2).sum(axis=1)
        if len(rough) and rough.max() >= 2 ** 62:
            exact = [sum(int(x) ** 2 for x in row) for row in away]
            return [x if x < 1 << 63 else None for x in exact]
        return (np.array(away, np.int64) ** 2).sum(axis=1).tolist()


def _whole(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.floor(SCALE * vectors).astype(np.int64) + SHIFT


def _summed_products(vectors: DataFrame, size: int, values) -> np.ndarray:
    """Sum of the outer products of ``values(whole)``, a matrix for each partition, added up by Spark."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = values(_whole(batch.column("vector")))
            total += rows.T @ rows
        a, b = np.triu_indices(size)
        yield pa.record_batch({"a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()), "product": pa.array(total[a, b])})

    out = np.zeros((size, size))
    for a, b, product in (vectors.select("vector").mapInArrow(products, "a int, b int, product double")
                          .groupBy("a", "b").agg(F.sum("product")).collect()):
        out[a, b] = out[b, a] = product
    return out


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Vectors without null, non-finite or extremely large entries, of the length that most of them have."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    usable = embeddings.select("vec_id", entries.alias("vector")).filter(
        (F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < LARGEST / SCALE)))
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.filter(F.size("vector") == (common["size"] if common else 0))


def fit(vectors: DataFrame, k: int = 8) -> Whitening | None:
    """Means, leading components and their variances; None where the vectors don't vary."""
    sums = (vectors.select(F.posexplode(F.transform("vector", lambda c: F.floor(c * SCALE) + SHIFT)))
            .groupBy("pos").agg(F.count("*").alias("n"), F.sum(F.col("col").cast("decimal(20,0)")).alias("sum"))
            .orderBy("pos").collect())
    if not sums:
        return None
    fitted = Whitening(sums[0]["n"], [int(r["sum"]) for r in sums], np.empty(0), np.empty((0, len(sums))), 0.0)
    covariance = _summed_products(vectors, len(sums), fitted.centred) / fitted.n
    fitted.trace = float(np.trace(covariance))
    values, components = leading_components(covariance, k)
    varied = values > NOTHING * fitted.trace
    if not varied.any():
        return None
    fitted.values, fitted.components = values[varied], components[varied]
    # The values have mean zero, since the vectors are centred, so their products give their covariance.
    left = _summed_products(vectors, len(fitted.values), fitted.whitened) / fitted.n - np.eye(len(fitted.values))
    fitted.identity_error = float(np.abs(left).max())
    return fitted


def whiten(embeddings: DataFrame, k: int = 8) -> DataFrame:
    """Up to ``k`` whitened components of each vector, one row for each.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Left out are vectors that are null or
    empty, that hold null, non-finite or extremely large entries (beyond 4e12), or whose
    length differs from most.  Equal rows all count.  Components without variance are
    left out, so vectors that are all the same give no rows.  Entries are first made whole:
    floor(1024 * entry) + 100,000.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors fitted),
    ``deviation`` (exact: sum of (n x - sum of x) squared over the dimensions; null where no
    long holds it), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of all whitened values is from the identity, at most).
    """
    vectors = usable_vectors(embeddings)
    name = vectors.schema["vec_id"].dataType
    schema = (f"vec_id {name.simpleString()}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    fitted = fit(vectors, k)
    if fitted is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    known, kind, count = embeddings.sparkSession.sparkContext.broadcast(fitted), to_arrow_type(name), len(fitted.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = known.value
        for batch in batches:
            whole, rows = _whole(batch.column("vector")), np.repeat(np.arange(batch.num_rows), count)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(rows)).cast(kind),
                "component": pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                "n": pa.array(np.full(len(rows), fitted.n, np.int64)),
                "deviation": pa.array(fitted.deviations(whole), pa.int64()).take(pa.array(rows)),
                "whitened": pa.array(fitted.whitened(whole).ravel()),
                "explained": pa.array(np.tile(fitted.values / fitted.trace, batch.num_rows)),
                "identity_error": pa.array(np.full(len(rows), fitted.identity_error))})

    return vectors.mapInArrow(project, schema)
