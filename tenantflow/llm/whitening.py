"""Whitening: rotate vectors onto their principal components and scale each to unit variance.

Vectors are kept in fixed point, so sums and deviations are exact whatever order tasks end in. One
pass sums them, one sums the products of the centred entries, and one measures the covariance of the
whitened numbers, which should be the identity. Only matrices as wide as a vector reach the driver.

There, the components come from contour integration: the spectrum is cut into intervals, a quadrature
of solves with complex shifts around an interval filters random vectors down to its eigenvectors, and
Rayleigh-Ritz takes them out of what is left. The inertia of the shifted matrix says how many
eigenvalues an interval holds, so none is missed.

Vectors that are null or empty, hold null or non-finite entries, or differ in length from most others
take no part. Repeated rows and rows that share an id count each. Components without variance have no
rows, so equal vectors, a single vector and an empty table give an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0 ** 31  # entries saturate here, which keeps sums over four billion rows exact
FLAT = 1e-12         # components with less variance than this share of the largest have none


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of the symmetric ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_below(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """Number of eigenvalues below ``shift``: the negative pivots of the shifted matrix."""
    count, pivot = 0, 1.0
    for d, b in zip(diagonal, np.append(0.0, off)):
        pivot = d - shift - b * b / pivot
        pivot = pivot or -np.finfo(float).tiny ** 0.5
        count += pivot < 0
    return count


def intervals(a: np.ndarray, most: int, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals with their number of eigenvalues, highest first, that hold the ``wanted`` largest ones.

    No border lies close to an eigenvalue. An interval holds ``most`` unless its eigenvalues are nearly equal.
    """
    diagonal, off = tridiagonal(a)
    top = np.abs(a).sum(1).max() * (1 + 1e-9)
    below = lambda x: count_below(diagonal, off, x)
    found, open_ = [], [(FLAT * top, top, below(FLAT * top), len(a))]
    while open_ and sum(n for _, _, n in found) < wanted:
        low, high, n_low, n_high = open_.pop()
        if n_high == n_low:
            continue
        cuts = (low + (high - low) * (0.5 + i / 48) for i in (0, 1, -1, 3, -3, 7, -7, 13, -13, 19, -19))
        gap = min(1e-9 * top, (high - low) / 1000)
        cut = next((x for x in cuts if below(x - gap) == below(x + gap)), None)
        if n_high - n_low <= most or high - low < 1e-7 * top or cut is None:
            found.append((low, high, n_high - n_low))
        else:
            n = below(cut)
            open_ += [(low, cut, n_low, n), (cut, high, n, n_high)]
    return found


def interval_vectors(a: np.ndarray, low: float, high: float, count: int, nodes: int = 16) -> np.ndarray:
    """Eigenvectors of the ``count`` eigenvalues of ``a`` in an interval."""
    centre, radius, scale = (low + high) / 2, (high - low) / 2, np.abs(a).sum(1).max()
    at, weight = np.polynomial.legendre.leggauss(nodes)
    turn = radius * np.exp(0.5j * np.pi * (1 - at))
    eye, size = np.eye(len(a)), min(len(a), 2 * count + 8)
    while True:
        basis, last = np.random.default_rng(5).normal(size=(len(a), size)), np.inf
        for _ in range(40):
            filtered = sum(w * (t * np.linalg.solve((centre + t) * eye - a, basis)).real for w, t in zip(weight, turn))
            q, _ = np.linalg.qr(filtered)
            values, vectors = np.linalg.eigh(q.T @ a @ q)
            basis, inside = q @ vectors, (values > low) & (values <= high)
            own = basis[:, inside]
            error = np.abs(a @ own - own * values[inside]).max(initial=0) / scale
            if inside.sum() == count and (error < 1e-15 or error > last / 2 and error < 1e-12):
                return own
            last = error
        if size == len(a):
            raise ArithmeticError(f"found {inside.sum()} of {count} components between {low} and {high}")
        size = min(len(a), 2 * size)


def principal_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above zero of a covariance, falling, and their unit vectors as columns."""
    if not np.abs(a).max(initial=0):
        return np.zeros(0), np.zeros((len(a), 0))
    q, _ = np.linalg.qr(np.concatenate([interval_vectors(a, *part) for part in intervals(a, 12, most)], 1))
    values, vectors = np.linalg.eigh(q.T @ a @ q)
    vectors = (q @ vectors)[:, ::-1][:, :most]
    heaviest = np.take_along_axis(vectors, np.abs(vectors).argmax(0)[None], 0)
    return values[::-1][:most], vectors * np.sign(heaviest)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening; every array is as wide as a vector at most."""

    n: int                # vectors that it was fitted on
    total: np.ndarray     # their exact sums
    variance: np.ndarray  # of each component
    rotation: np.ndarray  # a component per column, scaled to unit variance
    trace: float = 0.0
    identity_error: float = 0.0


@dataclass(frozen=True)
class FixedPoint:
    """Entry ``c`` becomes the whole number ``floor(steps * c) + offset``."""

    steps: float = 64
    offset: int = 1_000_000

    def read(self, column: pa.Array, width: int | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """Rows that take part and their vectors, for each length or just for ``width``."""
        lists = column.cast(pa.large_list(pa.float64()))
        size = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        values = lists.flatten().to_numpy(zero_copy_only=False)
        fine = np.ones(len(size), bool)
        fine[np.repeat(np.arange(len(size)), size)[~np.isfinite(values)]] = False
        first, out = np.cumsum(size) - size, []
        for n in np.unique(size[fine & (size > 0)]) if width is None else [width]:
            rows = np.flatnonzero(fine & (size == n))
            x = np.floor(self.steps * values[first[rows][:, None] + np.arange(n)]) + self.offset
            out.append((rows, np.clip(x, -LARGEST, LARGEST).astype(np.int64)))
        return out


def _sums(vectors: DataFrame, point: FixedPoint) -> tuple[int, np.ndarray]:
    """Number and exact sums of the vectors of the most common length."""
    def run(batches):
        held = {}
        for batch in batches:
            for rows, x in point.read(batch.column(0)):
                n, total = held.get(x.shape[1], (0, 0))
                held[x.shape[1]] = n + len(rows), total + x.sum(0)
        for width, (n, total) in held.items():
            yield pa.record_batch({"width": pa.array([width], pa.int32()), "n": pa.array([n], pa.int64()),
                                   "total": pa.array([total.tolist()], pa.list_(pa.int64()))})

    parts = vectors.mapInArrow(run, "width int, n long, total array<long>")
    # A dimension per row, so that tasks' sums meet in Spark; only the most common length is read back.
    sums = (parts.select("width", "n", F.posexplode("total").alias("i", "x"))
            .groupBy("width", "i").agg(F.sum("n").alias("n"), F.sum("x").alias("x")))
    by_width = sums.groupBy("width").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "x"))).alias("sums"))
    most = by_width.orderBy(F.desc("n"), "width").first()
    return (most.n, np.array([s.x for s in most.sums])) if most else (0, np.zeros(0, np.int64))


def _covariance(vectors: DataFrame, point: FixedPoint, n: int, total: np.ndarray, rotation: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of what ``rotation`` makes of them; entries are centred before they are multiplied."""
    def run(batches):
        held = 0
        for batch in batches:
            for _, x in point.read(batch.column(0), len(total)):
                centred = (n * x - total) / n
                centred = centred if rotation is None else centred @ rotation
                held = held + centred.T @ centred
        for i, row in enumerate(np.atleast_2d(held) if np.ndim(held) else ()):
            yield pa.record_batch({"i": pa.array([i], pa.int32()), "row": pa.array([row.tolist()], pa.list_(pa.float64()))})

    cells = (vectors.mapInArrow(run, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "x"))
             .groupBy("i", "j").agg(F.sum("x").alias("x")))
    width = len(total) if rotation is None else rotation.shape[1]
    out = np.zeros((width, width))
    for cell in cells.collect():  # as many cells as the vector is wide, squared
        out[cell.i, cell.j] = cell.x / n
    return (out + out.T) / 2


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 32, point: FixedPoint = FixedPoint()) -> Whitening:
    """Learn the whitening from all rows of ``vectors``."""
    column = vectors.select(vector_col)
    n, total = _sums(column, point)
    if not n:
        return Whitening(0, total, np.zeros(0), np.zeros((0, 0)))
    covariance = _covariance(column, point, n, total)
    variance, axes = principal_components(covariance, components)
    rotation = axes / np.sqrt(variance)
    error = np.abs(_covariance(column, point, n, total, rotation) - np.eye(len(variance))).max(initial=0) if len(variance) else 0.0
    return Whitening(n, total, variance, rotation, float(np.trace(covariance)), float(error))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding",
           point: FixedPoint = FixedPoint()) -> DataFrame:
    """A row per vector and component: its ``whitened`` value, and how far the vector lies from the mean.

    ``deviation`` is the exact sum of the squares of ``n * x - sum``, or null where it exceeds a long.
    """
    k = len(model.variance)

    def run(batches):
        for batch in batches:
            for rows, x in point.read(batch.column(1), len(model.total)) if k else ():
                apart = model.n * x - model.total
                deviation, rough = (apart ** 2).sum(1), (apart.astype(float) ** 2).sum(1)
                too_far = (deviation < 0) | (rough > 1.5 * 2.0 ** 63)
                whitened = (apart / model.n) @ model.rotation
                yield pa.record_batch({
                    "id": batch.column(0).take(pa.array(np.repeat(rows, k))),
                    "component": pa.array(np.tile(np.arange(1, k + 1), len(rows)), pa.int32()),
                    "deviation": pa.array(np.repeat(deviation, k), mask=np.repeat(too_far, k)),
                    "whitened": pa.array(whitened.ravel()),
                    "explained": pa.array(np.tile(model.variance / model.trace, len(rows)))})

    out = vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(
        run, "id long, component int, deviation long, whitened double, explained double")
    return out.select(F.col("id").alias(id_col), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                      "explained", F.lit(model.identity_error).alias("identity_error"))
