"""Whitening of embeddings: principal components of equal variance.

Spark sums the vectors and their centred products; only the sums (one number a dimension) and
the covariance (one number a pair of dimensions) reach the driver. There the components of greatest variance
come from contour integration: a matrix whose columns are shifted solves, summed along a
circle in the complex plane, keeps just the eigenvectors with eigenvalues inside that circle. The signs
of the pivots of a shifted matrix count the eigenvalues on either side of the shift, which places the
circle and proves that none inside was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Points of the contour on its upper half; the lower half mirrors them.
POINTS = 8
#: An eigenvalue below this share of the greatest one is rounding, not variance.
NO_VARIANCE = 1e-12
#: Eigenvalues closer than this share of the greatest one are taken as equal.
SAME = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What whiten() needs: n vectors with these sums, and components by falling variance, one a column."""

    n: int
    sums: list
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False))


def _matrix(vectors: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors without nulls as centred rows. Whole numbers are centred exactly before the division."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums))
    return (x * x.dtype.type(n) - sums) / n


def products(df: DataFrame, vector: str, n: int, sums: list) -> np.ndarray:
    """Sum over all rows of the products of each two entries of the centred vector."""
    sums = np.array(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            x = _matrix(batch.column(0), n, sums)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(list(total))], names=["row", "entries"])

    parts = df.select(vector).mapInArrow(run, "row int, entries array<double>")
    added = parts.select("row", F.posexplode("entries").alias("column", "entry")).groupBy("row", "column").agg(F.sum("entry").alias("entry"))
    out = np.zeros((len(sums), len(sums)))
    for r in added.collect():
        out[r.row, r.column] = r.entry
    return (out + out.T) / 2


def fit(df: DataFrame, vector: str, components: int = 8) -> Whitening:
    """The whitening of the usable vectors of df, with up to so many components.

    Of vectors of different lengths those of the most frequent length count (of equally frequent
    ones, the greatest). Repeated rows count each time. Directions without variance are no components, so
    equal vectors, one vector or none give a whitening without components.
    """
    known = df.where(usable(F.col(vector)) & (F.size(vector) > 0)).select(F.col(f"`{vector}`").alias("vector"))
    entries = known.select(F.size("vector").alias("length"), F.posexplode("vector").alias("place", "entry"))
    by_length = entries.groupBy("length", "place").agg(F.count("*").alias("n"), F.sum("entry").alias("sum")).groupBy("length").agg(
        F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("place", "sum"))).alias("sums"))
    most = by_length.orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = [s["sum"] for s in most.sums]
    covariance = products(known.where(F.size("vector") == most.length), "vector", most.n, sums) / most.n
    values, vectors = greatest(covariance, components)
    return Whitening(most.n, sums, values, vectors, float(np.trace(covariance)))


def whiten(df: DataFrame, vector: str, model: Whitening, out: str = "whitened") -> DataFrame:
    """df with the whitened vector as a column of doubles, one a component; a column of that name is replaced.

    It is null where the vector is null, holds a null or an infinite entry, or has another length than those of the model.
    """
    sums, scaled = np.array(model.sums), model.components / np.sqrt(model.variances)
    width = len(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        lost = vectors.is_null().to_numpy(zero_copy_only=False)
        rows = _matrix(vectors.drop_null(), model.n, sums) @ scaled if width else np.zeros(0)
        ends = np.concatenate([[0], np.cumsum(np.where(lost, 0, width))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()), mask=pa.array(lost))

    fits = usable(F.col(vector)) & (F.size(vector) == len(sums))
    return df.withColumn(out, project(F.when(fits, F.col(vector))))


def identity_error(df: DataFrame, whitened: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors of df is from the identity, at its worst entry."""
    k = len(model.variances)
    if not k:
        return 0.0
    # A column of ones beside the vectors adds their sums to the products.
    rows = df.where(F.col(whitened).isNotNull()).select(F.concat(whitened, F.array(F.lit(1.0))).alias("entries"))
    total = products(rows, "entries", 1, [0.0] * (k + 1)) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def _tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the eigenvalues of a, by reflections."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size:
            p = a[k + 1 :, k + 1 :] @ v * (2 / size)
            p -= v * (p @ v / size)
            a[k + 1 :, k + 1 :] -= np.outer(v, p) + np.outer(p, v)
            a[k + 1 :, k] -= v * (2 * (v @ a[k + 1 :, k]) / size)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def _above(diagonal: np.ndarray, squares: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed shift: the positive pivots of its elimination."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + abs(shift) + 1e-300)
    count, pivot = 0, 1.0
    for d, s in zip((diagonal - shift).tolist(), [0.0, *squares.tolist()], strict=True):
        pivot = d - s / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def _place(count: Callable[[float], int], k: int, high: float) -> float:
    """Where the k-th greatest eigenvalue lies between 0 and high, by halving; 0 if there is none."""
    low = 0.0
    for _ in range(45):
        middle = (low + high) / 2
        low, high = (middle, high) if count(middle) >= k else (low, middle)
    return low


def greatest(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a symmetric matrix without negative ones, falling, and unit eigenvectors as columns.

    Fewer than wanted where the others are zero. The greatest entry of each vector is positive.
    """
    scale = float(np.abs(a).sum(axis=1).max()) if len(a) else 0.0
    if not scale:
        return np.zeros(0), np.zeros((len(a), 0))
    diagonal, squares = _tridiagonal(a / scale)
    count = lambda shift: _above(diagonal, squares, shift)
    wanted = min(wanted, count(NO_VARIANCE))
    places = [_place(count, k + 1, 1.0 + 1e-9) for k in range(min(len(a), wanted + 1))]
    while len(places) < len(a) and places[-2] - places[-1] < SAME:
        places.append(_place(count, len(places) + 1, places[-1] + SAME))
    if len(places) == len(a):
        places.append(-places[-1])
    # One circle for eigenvalues of about one size, ending between two of them; equal ones stay together.
    found, top, first = [], 2.0, 0
    for k in range(1, len(places)):
        if places[k - 1] - places[k] >= SAME and (places[k] < places[first] / 2 or k == len(places) - 1):
            middle = (places[k - 1] + places[k]) / 2
            found.append(_inside(a / scale, max(middle, places[k - 1] * 0.8), min(top, places[first] * 1.2), k - first))
            top, first = middle, k
    frame, _ = np.linalg.qr(np.hstack(found))
    values, small = np.linalg.eigh(frame.T @ (a / scale) @ frame)
    vectors = (frame @ small)[:, ::-1][:, :wanted]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(wanted)])
    return values[::-1][:wanted] * scale, vectors * signs


def _inside(a: np.ndarray, low: float, high: float, expected: int) -> np.ndarray:
    """The eigenvectors of all `expected` eigenvalues of a between low and high, by repeated projection along a circle through both."""
    points, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = (high - low) / 2 * np.exp(0.5j * np.pi * (points + 1))
    shifted = [(low + high) / 2 * np.eye(len(a)) + turn * np.eye(len(a)) - a for turn in turns]
    basis = np.random.default_rng(0).standard_normal((len(a), min(len(a), 2 * expected + 4)))
    best, still = np.inf, 0
    for _ in range(40):
        projected = sum(w / 2 * (turn * np.linalg.solve(m, basis)).real for w, turn, m in zip(weights, turns, shifted, strict=True))
        frame, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(frame.T @ a @ frame)
        # Greatest first: what the projection nearly removed must not lead the next orthogonal frame.
        values, basis = values[::-1], frame @ small[:, ::-1]
        within = (values > low) & (values < high)
        error = np.abs(a @ basis[:, within] - basis[:, within] * values[within]).max(initial=0.0) if within.sum() == expected else np.inf
        still = 0 if error < best / 2 else still + 1
        best = min(best, error)
        if best < 1e-13 and still:
            return basis[:, within]
    raise ArithmeticError(f"{within.sum()} of {expected} eigenvalues between {low} and {high} were found")
