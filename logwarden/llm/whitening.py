"""Whitens vectors along their leading principal axes, found by Chebyshev-filtered subspace iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest residual |V q - e q| of an accepted axis, as a share of the largest variance.
CERTIFIED = 1e-12
DEGREE = 8
# Rounds of filtering before the subspace is widened.
ROUNDS = 10


@dataclass(frozen=True)
class Whitening:
    """Principal axes (as columns) of ``n`` vectors, with the variance along each and in total."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean, taken off in two parts so that a large mean costs no digits."""
        return _centred(x, self.sums, self.n)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.variances)


def _centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    base = np.round(sums / n)
    return (x - base) - (sums - n * base) / n


def _matrix(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)


def _sum_over(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Adds up an array of fixed size that ``measure`` gives for each batch of vectors.

    Each task sends one array; Spark adds them entry by entry.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for b in batches:
            if b.num_rows:
                total = total + measure(_matrix(b)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["part"])

    sums = rows.mapInArrow(run, "part array<double>").select(F.posexplode("part").alias("at", "value")).groupBy(
        "at").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("at")["value"].to_numpy(float)


def leading_axes(apply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator without negative ones, and unit eigenvectors.

    ``apply`` multiplies the operator with a block of columns; that is one pass over the
    data. Each round puts the block through a Chebyshev polynomial that stays small over
    the unwanted part of the spectrum and grows steeply above it, then orthonormalises it
    and solves the small problem within it (Rayleigh-Ritz). Rounds end once the residuals
    certify every wanted pair. A block that doesn't get there is widened, in the end to
    the whole space, where the small problem is the whole one.
    """
    rng = np.random.default_rng(7)
    count, width = min(count, size), min(size, 3 * count)
    block = np.linalg.qr(rng.normal(size=(size, width)))[0]
    image, low, rounds = apply(block), np.inf, 0
    while True:
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        gaps = np.linalg.norm(image - block * values, axis=0)
        if block.shape[1] == size or gaps[:count].max() <= CERTIFIED * max(values[0], 0.0):
            return values[:count], block[:, :count]
        rounds += 1
        if rounds % ROUNDS == 0:
            more = rng.normal(size=(size, min(size, 2 * block.shape[1]) - block.shape[1]))
            block = np.linalg.qr(np.c_[block, more])[0]
            image = apply(block)
            continue
        # The unwanted part ends at the block's smallest value. Its lower end follows the smallest one seen.
        high = values[-1]
        low = min(low, max(high - gaps[-1], 0.0))
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-6 * values[0])
        first = scale = half / (values[0] - centre)
        before, now = block, (image - centre * block) * (scale / half)
        for _ in range(DEGREE - 1):
            after = 1 / (2 / first - scale)
            before, now = now, (apply(now) - centre * now) * (2 * after / half) - before * (scale * after)
            scale = after
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
        image = apply(block)


def fit_whitening(rows: DataFrame, column: str, count: int = 8) -> Whitening | None:
    """Learns the ``count`` leading principal axes of all vectors in ``column``; None for an empty table.

    ``column`` holds arrays of equal length without null or non-finite entries. The
    covariance (divisor n) is never formed: each pass multiplies the centred vectors with
    a block of columns and back. Only such blocks reach the driver. Axes without variance
    are left out, so there are fewer than ``count`` where vectors span less. Sums of
    whole numbers are exact up to 2**53. ``rows`` is read in many passes and should come
    from stored files.
    """
    vectors = rows.select(column)
    sums = _sum_over(vectors, lambda x: np.r_[x.sum(0), len(x)])
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]
    total = float(_sum_over(vectors, lambda x: np.array([(_centred(x, sums, n) ** 2).sum()]))[0]) / n

    def apply(block: np.ndarray) -> np.ndarray:
        def image(x: np.ndarray) -> np.ndarray:
            x = _centred(x, sums, n)
            return x.T @ (x @ block)

        return _sum_over(vectors, image).reshape(block.shape) / n

    values, axes = leading_axes(apply, len(sums), count)
    sound = values > 1e-12 * max(total, 1e-300)
    found = Whitening(n, sums, axes[:, sound], values[sound], total, 0.0)
    if not sound.any():
        return found

    def spread(x: np.ndarray) -> np.ndarray:
        white = found.apply(x)
        return white.T @ white

    left = _sum_over(vectors, spread).reshape(int(sound.sum()), -1) / n - np.eye(int(sound.sum()))
    return Whitening(n, sums, found.axes, found.variances, total, float(np.abs(left).max()))


def whiten(rows: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Adds ``whitened``: each vector's coordinates on the axes, divided by their standard deviations.

    Null vectors and those of another length get null. Other columns stay, except one named ``whitened``.
    """
    size = len(model.sums)

    @F.pandas_udf("array<double>")
    def coordinates(vectors: pd.Series) -> pd.Series:
        fits = [v is not None and len(v) == size for v in vectors]
        if not any(fits):
            return pd.Series([None] * len(vectors))
        found = iter(model.apply(np.stack(vectors[fits]).astype(float)))
        return pd.Series([next(found) if fit else None for fit in fits])

    return rows.withColumn("whitened", coordinates(column))
