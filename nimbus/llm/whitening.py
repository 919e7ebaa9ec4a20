"""Whitening of embedding vectors: uncorrelated components of equal variance.

Vectors are placed on an integer grid, so equal vectors count once and all sums
are whole numbers that do not depend on how rows are partitioned.  Tasks add up
their rows; only sums of the size of one vector or of its covariance reach the
driver, where the covariance is factored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.llm.tables import stored

#: Grid steps in one unit of an entry, and the step at which zero lies.
STEPS, ORIGIN = 64, 1_000_000
#: Entries of this size or more have no place on the grid.
TOO_LARGE = float(1 << 20)
COMPONENTS = 16
SWEEPS = 60


@dataclass
class Whitening:
    """What a fit learned from ``n`` different vectors with the sums ``sums``.

    The columns of ``components`` are unit vectors in order of falling
    variance, ``variances``; ``total`` is the variance over all dimensions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as its nearest whole number and n times the rest."""
        whole = (2 * self.sums + self.n) // (2 * self.n)
        return whole, self.sums - self.n * whole


def gridded(vector: Column) -> Column:
    """The vector's entries as grid steps; null if any is null, not finite or too large."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + F.lit(ORIGIN).cast("bigint")))


def usable_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and ``x``, the grid steps, of every row with a whole vector of the usual length.

    Vectors of another length than most (the longer one when tied) are left out.
    """
    placed = rows.select("vec_id", gridded(F.col(vector)).alias("x")).where("size(x) > 0")
    usual = placed.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return placed.where(F.size("x") == (usual["d"] if usual else 0))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        x = batch.column("x")
        if len(x):
            yield x.flatten().to_numpy().reshape(len(x), -1)


def _total(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``of`` over blocks of rows; every task sends one array, added up entry by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _matrices(batches):
            total = of(x) if total is None else total + of(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])

    parts = vectors.select("x").mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("i", "v"))
    found = parts.groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")
    return found["v"].to_numpy()


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """G with G @ G.T = ``a``, a column per rank; its rows taken in pivot order are triangular."""
    left = a.diagonal().copy()
    least = len(a) * np.finfo(float).eps * max(left.max(initial=0.0), 0.0)
    g = np.zeros_like(a)
    for k in range(len(a)):
        p = int(np.argmax(left))
        if left[p] <= least:
            return g[:, :k]
        g[:, k] = (a[:, p] - g[:, :k] @ g[p, :k]) / np.sqrt(left[p])
        g[left == -np.inf, k] = 0.0
        left -= g[:, k] ** 2
        left[p] = -np.inf
    return g


def rotated(g: np.ndarray) -> np.ndarray:
    """``g`` with its columns made orthogonal by one-sided Jacobi rotations.

    Columns are paired as in a tournament, so all pairs of a turn rotate at once.
    """
    g = np.pad(g, ((0, 0), (0, g.shape[1] % 2)))
    seats = np.arange(g.shape[1])
    half = len(seats) // 2
    for _ in range(SWEEPS):
        worst = 0.0
        for _ in range(len(seats) - 1):
            i, j = seats[:half], seats[half:][::-1]
            a, b = g[:, i], g[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            size = np.sqrt(aa * bb)
            apart = np.divide(np.abs(ab), size, out=np.zeros_like(ab), where=size > 0)
            worst = max(worst, apart.max())
            tilt = np.divide(bb - aa, 2 * ab, out=np.full_like(ab, np.inf), where=apart > 0)
            t = np.where(tilt >= 0, 1.0, -1.0) / (np.abs(tilt) + np.hypot(1.0, tilt))
            c = 1 / np.hypot(1.0, t)
            g[:, i], g[:, j] = c * a - c * t * b, c * t * a + c * b
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if worst < len(g) * np.finfo(float).eps:
            break
    return g


def fitted(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """The first ``count`` principal components of ``vectors`` (x, each different vector once).

    Directions without variance have no component; None if there is no vector.
    """
    n = vectors.count()
    if n == 0:
        return None
    sums = _total(vectors, lambda x: x.sum(axis=0), "bigint")
    fit = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    whole, rest = fit.centre()

    def scatter(x: np.ndarray) -> np.ndarray:
        off = (x - whole).astype(float)
        return off.T @ off

    share = rest / n
    cov = _total(vectors, scatter, "double").reshape(len(sums), -1) / n - np.outer(share, share)
    g = rotated(pivoted_cholesky(cov))
    norms = np.sqrt((g * g).sum(axis=0))
    order = np.argsort(-norms, kind="stable")[:count]
    order = order[norms[order] > 0]
    unit = g[:, order] / norms[order]
    unit *= np.sign(unit[np.argmax(np.abs(unit), axis=0), np.arange(len(order))])
    return Whitening(n, sums, unit, norms[order] ** 2, float(cov.trace()))


def _projected(x: np.ndarray, fit: Whitening) -> np.ndarray:
    whole, rest = fit.centre()
    return ((x - whole) - rest / fit.n) @ (fit.components / np.sqrt(fit.variances))


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at its worst entry."""
    k = fit.components.shape[1]
    if k == 0:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        w = np.column_stack([np.ones(len(x)), _projected(x, fit)])
        return w.T @ w

    total = _total(vectors, moments, "double").reshape(k + 1, k + 1) / fit.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(k)).max())


def _deviations(x: np.ndarray, fit: Whitening) -> list[int | None]:
    """The exact sum of (n * x - sums) ** 2 of each row; None where 64 bits cannot hold it."""
    whole, rest = fit.centre()
    off = x - whole
    fits = int(np.abs(off).max(initial=0)) * sum(abs(int(r)) for r in rest) < 1 << 62
    squares = (off * off).sum(axis=1).tolist()
    crossed = (off @ rest if fits else off.astype(object) @ rest.astype(object)).tolist()
    last = sum(int(r) ** 2 for r in rest)
    sums = [fit.n * (fit.n * a - 2 * b) + last for a, b in zip(squares, crossed, strict=True)]
    return [s if s < 1 << 63 else None for s in sums]


def whitened(rows: DataFrame, fit: Whitening) -> DataFrame:
    """vec_id, deviation and ``whitened``, an entry per component, of ``rows`` (vec_id, x)."""
    kind = rows.schema["vec_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices([batch]):
                columns = [batch.column("vec_id"), pa.array(_deviations(x, fit), pa.int64()), pa.array(list(_projected(x, fit)), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "whitened"])

    return rows.select("vec_id", "x").mapInArrow(run, f"vec_id {kind}, deviation bigint, whitened array<double>")


def whitening_report(rows: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whiten ``rows`` (vec_id, embedding): one row per vector and component.

    Returns vec_id, component (from 1), n (different vectors), deviation (exact
    squared distance from the mean, times n squared; null beyond 64 bits),
    whitened, explained (the component's share of the variance) and
    identity_error.  Vectors that are null, empty, of an unusual length, or
    that hold a null, an infinity, a NaN or an entry of ``TOO_LARGE`` are left
    out.  Equal vectors count once in the fit, and each repeated row is
    returned.  If all vectors are equal there is no component and no row.
    Other columns are ignored.
    """
    usable = stored(usable_vectors(rows), "vectors")
    different = stored(usable.select("x").distinct(), "different-vectors")
    fit = fitted(different, count)
    if fit is None:
        fit = Whitening(1, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    shares = F.array(*[F.lit(float(v / fit.total)) for v in fit.variances]).cast("array<double>")
    parts = whitened(usable, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return parts.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("i")).alias("explained"), F.lit(identity_error(different, fit)).alias("identity_error"),
    )
