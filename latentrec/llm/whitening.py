"""Whitening vectors: principal components by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.plans.lineage import Materializer

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
_MOST = 1 << 40


def as_integers(vector: Column, scale: int = 1024, offset: int = 100_000) -> Column:
    """Every entry c as the integer floor(scale * c) + offset; null if the vector or an entry is
    null, not finite, or beyond 2^40 once scaled."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < _MOST, F.lit(False)))
    return F.when(fits, F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def added_up(rows: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``compute(x)``, an array of fixed length, over batches ``x`` of all vectors.
    Only this array comes to the driver; each task sends its share of it to be summed."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + compute(_matrix(batch.column(0)))
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    sums = rows.select("x").mapInArrow(share, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sorted(sums.collect())])


def principal_components(rows: DataFrame, mean: np.ndarray, norm: float, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, falling, and right singular vectors (as columns) of the matrix X whose rows
    are the vectors ``x`` less their ``mean``. ``norm`` is X's Frobenius norm.

    Each step multiplies X with a vector and Xᵀ with the result, in one pass over the rows. A left
    vector u has an entry per row, so it is kept as the short w with u = Xw, and its products with
    earlier ones follow from Xᵀu. Both sides are fully reorthogonalised, twice. All dimensions are
    used up, as close and repeated singular values need; where the search runs dry, it starts
    again from a random vector at right angles to the others. The small bidiagonal matrix that
    is left is decomposed on the driver.
    """
    size = len(mean)
    tiny = 1e-13 * norm
    pick = np.random.default_rng(seed)
    right, left, back = (np.zeros((0, size)) for _ in range(3))  # v, w and Xᵀu, one row per step
    small = np.zeros((size, size))

    def beside(r: np.ndarray) -> np.ndarray:
        for _ in range(2):
            r = r - right.T @ (right @ r)
        return r

    def products(w: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.append(u @ centred, u @ u)

        *xtu, square = added_up(rows, both)
        return np.array(xtu), float(np.sqrt(square))

    v, beta = None, 0.0
    for step in range(size):
        if v is None:
            v = beside(pick.standard_normal(size))
            v = beside(v / np.linalg.norm(v))
            v /= np.linalg.norm(v)
        w = v - beta * left[-1] if beta else v
        for _ in range(2):
            w = w - left.T @ (back @ w)
        xtu, alpha = products(w)
        if alpha <= tiny:
            alpha, w, xtu = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, xtu = w / alpha, xtu / alpha
        right, left, back = np.vstack([right, v]), np.vstack([left, w]), np.vstack([back, xtu])
        small[step, step] = alpha
        r = beside(xtu)
        beta = float(np.linalg.norm(r))
        if beta <= tiny or step + 1 == size:
            v, beta = None, 0.0
        else:
            v = r / beta
            small[step, step + 1] = beta
    _, values, turned = np.linalg.svd(small)
    return values, (turned @ right).T


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Decorrelated, equally scaled coordinates of ``vectors(vec_id, x)``, ``x`` being integers.

    One row per vector and component, the components numbered from 1 by falling variance:
    ``whitened`` is the vector less the mean, projected on the component and divided by the
    deviation along it; ``deviation`` the squared distance from the mean times n squared, exact, or
    null if that exceeds a long; ``n`` the number of vectors; ``explained`` the component's share of
    the variance; ``identity_error`` how far the covariance of the result is from the identity.

    Rows without a vector are left out, and so are vectors of another length than most have (of
    equally frequent lengths the greater counts). Repeated rows count each time; other columns are
    ignored. Components without variance do not exist, so an empty table, a single vector or
    copies of one give no rows.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col("vec_id").cast("long"), "x").where(F.size("x") > 0)
    lengths = given.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return spark.createDataFrame([], WHITENED)
    n = most["n"]
    given = given.where(F.size("x") == most["size"])
    keep = Materializer(spark)
    rows = keep.persist(given)

    sums = added_up(rows, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    total = float(added_up(rows, lambda x: np.array([np.square(x - mean).sum()]))[0])
    values, axes = principal_components(rows, mean, np.sqrt(total))
    found = min(components, int((values > 1e-7 * np.sqrt(total)).sum()))
    if not found:
        keep.release()
        return spark.createDataFrame([], WHITENED)
    explained = np.square(values[:found]) / total
    turn = axes[:, :found] * (np.sqrt(n) / values[:found])

    centre = added_up(rows, lambda x: ((x - mean) @ turn).sum(axis=0)) / n

    def spread(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ turn - centre
        return (w.T @ w).ravel()

    error = float(np.abs(added_up(rows, spread) / n - np.eye(found).ravel()).max())
    keep.release()

    def deviations(x: np.ndarray) -> pa.Array:
        apart = n * x - sums
        rough = np.square(apart.astype(float)).sum(axis=1)
        exact = np.square(apart).sum(axis=1).astype(object)
        for i in np.flatnonzero(rough > 2.0**62):
            exact[i] = sum(int(a) ** 2 for a in apart[i])
        return pa.array([e if e < 1 << 63 else None for e in exact], pa.int64())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                each = pa.array(np.repeat(np.arange(len(x)), found))
                number = np.tile(np.arange(found, dtype=np.int32), len(x))
                whole = np.full(len(number), n, np.int64), np.full(len(number), error)
                yield pa.record_batch(
                    [batch.column(0).take(each), pa.array(number + 1), pa.array(whole[0]), deviations(x).take(each),
                     pa.array(((x - mean) @ turn).ravel()), pa.array(explained[number]), pa.array(whole[1])],
                    [c.split()[0] for c in WHITENED.split(", ")],
                )

    return given.mapInArrow(project, WHITENED)
