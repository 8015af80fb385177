"""Whitened vectors: principal components of unit variance, found without a covariance matrix.

The covariance is only ever applied to a few directions at a time, one pass over
the stored vectors per product, so neither the vectors nor their covariance have
to fit anywhere.  A Jacobi-Davidson iteration on the driver needs nothing but
those products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written

#: A vector's entry c counts as the whole number floor(STEPS * c) + SHIFT.
STEPS, SHIFT = 64, 1_000_000
_LIMIT = 2.0 ** 62  # larger entries count as this, as a long has no room for them
#: A residual of this share of the largest eigenvalue is rounding.
PRECISION = 1e-14


def _steps(column: pa.Array, length: int) -> np.ndarray:
    """floor(STEPS * c) of vectors of one length, a row each."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype("f8")
    return np.floor(np.clip(flat * STEPS, -_LIMIT, _LIMIT)).astype("i8").reshape(-1, length)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length as one row of bytes, in the smallest integers that hold them."""
    for batch in batches:
        lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            steps = _steps(batch.column(0).filter(pa.array(lengths == length)), int(length))
            kind = np.promote_types(np.min_scalar_type(steps.min()), np.min_scalar_type(steps.max()))
            kind = np.dtype("i8") if kind.kind != "i" and kind.itemsize == 8 else kind
            yield pa.RecordBatch.from_pydict({"length": [int(length)], "kind": [kind.str],
                                              "data": [steps.astype(kind).tobytes()]})


def _opened(rows: Iterator, length: int | None = None) -> Iterator[np.ndarray]:
    for row in rows:
        if length in (None, row.length):
            yield np.frombuffer(row.data, row.kind).reshape(-1, row.length)


def _totals(rows: Iterator) -> Iterator[dict]:
    """Per length: number of vectors and exact sums of their entries."""
    found: dict = {}
    for block in _opened(rows):
        steps = block.astype("i8")
        high, low = (steps >> 32).sum(axis=0), (steps & 0xFFFFFFFF).sum(axis=0)
        n, sums = found.get(steps.shape[1], (0, 0))
        found[steps.shape[1]] = n + len(steps), sums + (high.astype(object) * 2 ** 32 + low.astype(object))
    yield found


def _merged(a: dict, b: dict) -> dict:
    return {k: tuple(x + y for x, y in zip(a.get(k, (0, 0)), b.get(k, (0, 0)))) for k in a.keys() | b.keys()}


@dataclass(frozen=True)
class Centre:
    """Number and sums of the vectors; their mean as a whole number and the rest, so that little is rounded."""

    n: int
    sums: tuple[int, ...]

    def apart(self, steps: np.ndarray) -> np.ndarray:
        """The vectors minus their mean."""
        whole = np.array([s // self.n for s in self.sums], "i8")
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return (steps - whole) - rest

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Exact sums of (n * entry - sum of entries)^2; null where a long has no room."""
        reach = max((max(abs(self.n * int(x) - s) for x in (lo, hi))
                     for lo, hi, s in zip(steps.min(axis=0), steps.max(axis=0), self.sums)), default=0)
        kind = "i8" if max(reach * reach * len(self.sums), self.n) < 2 ** 63 else object
        sums = np.array(self.sums, dtype=object)
        if kind == "i8" and max(map(abs, self.sums), default=0) >= 2 ** 63:
            kind = object
        gap = steps.astype(kind) * self.n - sums.astype(kind)
        return [int(x) if x < 2 ** 63 else None for x in (gap * gap).sum(axis=1)]


def _partial_product(centre: Centre, directions: np.ndarray, rows: Iterator) -> Iterator[np.ndarray]:
    total = np.zeros(directions.shape)
    for steps in _opened(rows, len(directions)):
        apart = centre.apart(steps)
        total += apart.T @ (apart @ directions)
    yield total


def covariance_product(blocks: RDD, centre: Centre, directions: np.ndarray) -> np.ndarray:
    """Covariance times each column of ``directions``; partial sums meet on the executors first."""
    return blocks.mapPartitions(partial(_partial_product, centre, directions)).treeReduce(np.add) / centre.n


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``bases``."""
    for _ in range(2):
        new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo("f8").tiny)
        for _ in range(2):
            for base in bases:
                new = new - base @ (base.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def minres(apply: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int, gain: float) -> np.ndarray:
    """Approximate solutions of symmetric systems, one a column, side by side.

    Stops after ``steps`` products, or when every residual fell to ``gain`` of its start.
    """
    start = np.linalg.norm(wanted, axis=0)
    beta, left = start.copy(), start.copy()
    before, now = np.zeros_like(wanted), wanted / np.where(start > 0, start, 1)
    cos, sin = -np.ones_like(start), np.zeros_like(start)
    off, far = np.zeros_like(start), np.zeros_like(start)
    older, old, found = (np.zeros_like(wanted) for _ in range(3))
    for step in range(steps):
        image = apply(now)
        alpha = (now * image).sum(axis=0)
        image = image - alpha * now - (beta * before if step else 0)
        beta = np.linalg.norm(image, axis=0)
        upper, diagonal = cos * off + sin * alpha, sin * off - cos * alpha
        next_far, off = sin * beta, -cos * beta
        size = np.hypot(diagonal, beta)
        live = size > 0
        size = np.where(live, size, 1)
        cos, sin = np.where(live, diagonal / size, 1), np.where(live, beta / size, 0)
        older, old = old, np.where(live, (now - far * older - upper * old) / size, 0)
        far = next_far
        found = found + cos * left * old
        left = sin * left
        before, now = now, image / np.where(beta > 0, beta, 1)
        if (left <= gain * start).all():
            break
    return found


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int,
                       spare: int = 8, inner_steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors, by Jacobi-Davidson.

    ``product`` applies a positive semidefinite ``size`` x ``size`` matrix to columns.
    Each round takes the best approximations in the current subspace
    (Rayleigh-Ritz), locks the leading ones whose residual is down to rounding, and
    widens the subspace by roughly solved correction equations of the others.
    A subspace that cannot be widened holds everything, so its answer is final.
    """
    width = min(size, count + spare)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((size, width)))
    images = product(basis)
    while True:
        small = basis.T @ images
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        vectors, moved = basis @ turn, images @ turn
        residuals = moved - vectors * ritz
        residuals -= locked @ (locked.T @ residuals)
        top = max([*values[:1], *ritz[:1], 0.0])
        rough = np.linalg.norm(residuals, axis=0) > PRECISION * np.sqrt(size) * top
        wanted = count - len(values)
        done = int(np.argmax(rough[:wanted])) if rough[:wanted].any() else wanted
        active = slice(done, min(width, vectors.shape[1]))
        fixed = np.hstack([locked, vectors[:, :active.stop]])
        new = np.zeros((size, 0))
        if done < wanted and basis.shape[1] + locked.shape[1] < size:

            def apart(x, fixed=fixed):
                return x - fixed @ (fixed.T @ x)

            open_ = np.flatnonzero(rough[:active.stop])
            shift = ritz[open_]
            fixes = minres(lambda x: apart(product(x) - x * shift), -apart(residuals[:, open_]), inner_steps, 0.05)
            if basis.shape[1] >= 4 * width:  # start again from the best approximations
                vectors, moved, ritz = vectors[:, :2 * width], moved[:, :2 * width], ritz[:2 * width]
            new = _orthonormal(fixes, locked, vectors)
        locked, values = np.hstack([locked, vectors[:, :done]]), np.append(values, ritz[:done])
        if done == wanted:
            return values, locked
        if not new.shape[1]:
            rest = slice(done, wanted)
            return np.append(values, ritz[rest]), np.hstack([locked, vectors[:, rest]])
        basis = np.hstack([vectors[:, done:], new])
        images = np.hstack([moved[:, done:], product(new)])


def _whitened(centre: Centre, scaled: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        steps = _steps(batch.column(1), len(scaled))
        values = (centre.apart(steps) @ scaled).ravel()
        ends = np.arange(len(steps) + 1, dtype="i4") * scaled.shape[1]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(centre.deviations(steps), pa.int64()), pa.ListArray.from_arrays(ends, values)],
            names=["id", "deviation", "whitened"])


def whitened_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     components: int = 32) -> DataFrame:
    """Every vector in the coordinates of the largest principal components, each scaled to unit variance.

    One row per vector and component (numbered from 1 by falling variance):
    (id, component, n, deviation, whitened, explained, identity_error).  ``n`` is the number of
    vectors, ``deviation`` the exact squared distance from the mean times n squared
    (null beyond a long), ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of all whitened values is from the identity.

    Vectors that are null, or hold null or non-finite entries, are left out, and so are
    those of another length than most have (the longer, if two are as frequent).  Repeated rows count and
    return as often as they stand.  Directions without variance cannot be scaled and give
    no rows: a table of equal vectors, or an empty one, returns nothing.  Other columns are ignored.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(vector.isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)).select(
        F.col(id_col).alias("id"), vector.alias("vector"))
    stored = written(rows.select("vector").mapInArrow(_blocks, "length bigint, kind string, data binary"), "vectors")
    blocks = stored.rdd
    totals = blocks.mapPartitions(_totals).treeReduce(_merged) if blocks.getNumPartitions() else {}
    values = np.zeros(0)
    if totals:
        size = max(totals, key=lambda k: (totals[k][0], k))
        centre = Centre(totals[size][0], tuple(int(s) for s in totals[size][1]))
        product = partial(covariance_product, blocks, centre)
        values, vectors = largest_eigenpairs(product, size, min(components, size))
        live = values > size * np.finfo("f8").eps * max(values[0], 0)
        values, vectors = values[live], vectors[:, live]
    if not len(values):
        return df.sparkSession.createDataFrame([], _output(df.schema[id_col].dataType.simpleString(), id_col))
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    variance = float(blocks.mapPartitions(partial(_variance, centre)).treeReduce(lambda a, b: a + b)) / centre.n
    shares = F.array(*(F.lit(float(v / variance)) for v in values))
    kind = df.schema[id_col].dataType.simpleString()
    found = rows.where(F.size("vector") == size).mapInArrow(
        partial(_whitened, centre, scaled), f"id {kind}, deviation bigint, whitened array<double>")
    return (found.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"),
                    F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def _output(id_type: str, id_col: str) -> str:
    return (f"`{id_col}` {id_type}, component int, n bigint, deviation bigint, whitened double, "
            "explained double, identity_error double")


def _variance(centre: Centre, rows: Iterator) -> Iterator[float]:
    """Sum of squared distances from the mean."""
    yield sum(float(np.square(centre.apart(steps)).sum()) for steps in _opened(rows, len(centre.sums)))
