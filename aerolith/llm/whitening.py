"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The principal components of a tall table of vectors come from alternating
products: the centred rows X times a few vectors v, and X transposed times the
results u. Each pass over the rows does both. The v are kept orthogonal to all
earlier ones on the driver, the u by what the rows sum up to. A small
bidiagonal matrix then has the singular values of the whole table.

The products run on blocks of as many vectors as there are components wanted.
That finds components of equal variance together, and needs one pass for each
block where single vectors would need one each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Directions with a smaller share of the largest deviation are rounding errors.
NOTHING = 1e-7
CONVERGED = 1e-13


@dataclass
class Whitening:
    """What whitens vectors: ``count`` rows with these ``sums`` for each
    dimension, unit ``components`` as columns with their ``variances``, and the
    ``total`` variance of all dimensions."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows minus the mean. Large means are taken off in two steps, which
        keeps the digits of small deviations."""
        whole = np.rint(self.sums / self.count)
        return (rows - whole) - (self.sums - whole * self.count) / self.count

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of vectors with equal lengths as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def total_over_rows(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``measure`` returns for blocks of rows; empty without
    rows. Each task sums its own blocks, and Spark the tasks."""
    def own_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [measure(matrix(b.column(0))) for b in batches if b.num_rows]
        if found:
            total = np.sum(found, axis=0)
            yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(len(total))), "value": pa.array(total)})

    sums = vectors.mapInArrow(own_total, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("at")["value"].to_numpy()


def orthogonal(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """``new`` without its share in the ``known`` orthonormal columns."""
    for _ in range(2):
        new = new - known @ (known.T @ new)
    return new


def learn_whitening(vectors: DataFrame, components: int = 8, vector: str = "vector") -> Whitening | None:
    """The components of largest variance of all rows, in falling order.

    Vectors hold finite numbers only and have equal lengths; covariances
    divide by the number of rows. Fewer components come back if fewer
    dimensions vary, and None for a table without rows. Sums of whole numbers
    are exact up to 2**53. The driver holds as many numbers as dimensions
    times dimensions at most. Tables read again and again should be stored.
    """
    rows = vectors.select(vector)
    first = total_over_rows(rows, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]))
    if not len(first):
        return None
    size = len(first) - 1
    found = Whitening(int(first[0]), first[1:], np.zeros((size, 0)), np.zeros(0), 0.0)
    block = min(components, size)
    random = np.random.default_rng(17)
    # right: all v. left: for each u, the combination of dimensions that gives it. back: X transposed times u.
    right, left, back = (np.zeros((size, 0)) for _ in range(3))
    small = np.zeros((0, 0))
    new = np.linalg.qr(random.standard_normal((size, block)))[0]
    largest = 0.0
    while new.shape[1]:
        shared = back.T @ new
        ahead = new - left @ shared

        def products(x: np.ndarray) -> np.ndarray:
            centred = found.centred(x)
            u = centred @ ahead
            parts = [[(centred**2).sum()], u.T @ u, centred.T @ u, (centred @ left).T @ u]
            return np.concatenate([np.ravel(p) for p in parts])

        width, known = new.shape[1], left.shape[1]
        sums = total_over_rows(rows, products)
        energy, square, turned, rest = np.split(sums, np.cumsum([1, width**2, size * width]))
        found.total = energy[0] / found.count
        rest = rest.reshape(known, width)
        square = square.reshape(width, width) - rest.T @ rest
        turned = turned.reshape(size, width) - back @ rest
        values, axes = np.linalg.eigh(square)
        largest = max(largest, values.max())
        kept = values > max(largest * NOTHING**2, 0)
        scale = axes[:, kept] / np.sqrt(values[kept])
        # This block's columns of the bidiagonal matrix: what the new u share with earlier ones, then their own.
        own = (axes[:, kept] * np.sqrt(values[kept])).T
        small = np.block([[small, shared + rest], [np.zeros((len(own), small.shape[1])), own]])
        left = np.hstack([left, (ahead - left @ rest) @ scale])
        back = np.hstack([back, turned @ scale])
        right = np.hstack([right, new])
        beyond = orthogonal(back[:, known:], right)
        turn, deviations, mix = np.linalg.svd(small, full_matrices=False)
        missing = np.linalg.norm(beyond @ turn[known:, :components], axis=0)
        if len(deviations) >= components and (missing <= CONVERGED * deviations[0]).all():
            break
        axes, lengths, _ = np.linalg.svd(beyond, full_matrices=False)
        new = axes[:, lengths > NOTHING * np.sqrt(largest)][:, :size - right.shape[1]]
        if not new.shape[1] and right.shape[1] < size:
            # Nothing leads on from here: start anew in the dimensions that are left.
            start = orthogonal(random.standard_normal((size, min(block, size - right.shape[1]))), right)
            new = np.linalg.qr(start)[0]
        new = np.linalg.qr(orthogonal(new, right))[0] if new.shape[1] else new
    if not largest:
        return found
    varied = deviations[:components] > NOTHING * deviations[0]
    found.components = right @ mix[:components][varied].T
    found.variances = deviations[:components][varied]**2 / found.count
    return found


def identity_error(vectors: DataFrame, learned: Whitening, vector: str = "vector") -> float:
    """How far the whitened rows' covariance is from the identity, at its
    largest entry. Measured on the rows themselves."""
    width = len(learned.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = learned.whitened(x)
        return np.concatenate([white.sum(axis=0), np.ravel(white.T @ white)])

    sums = total_over_rows(vectors.select(vector), moments) / learned.count
    means, products = sums[:width], sums[width:].reshape(width, width)
    return float(np.abs(products - np.outer(means, means) - np.eye(width)).max(initial=0))


def whiten(vector: Column, learned: Whitening) -> Column:
    """Each vector's coordinates on the components, scaled to unit variance."""
    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(list(learned.whitened(np.stack(rows).astype(float))) if len(rows) else [], dtype=object)
    return project(vector)
