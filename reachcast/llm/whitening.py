"""Whitening of vectors: uncorrelated components of variance 1, through shifted CholeskyQR.

The centred vectors are the rows of a matrix Y, spread over the cluster. A pass sums the
products Y'Y (the Gram matrix) in every task; its Cholesky factor R makes the columns of
Y R^-1 nearly orthogonal, and further passes over these make up for rounding. The first
factor gets a small shift, so that it exists for nearly dependent dimensions too. The product
of all factors has the singular values and right singular vectors of Y, at a precision that
the Gram matrix alone, which squares them, can't give.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.session import materialize

PASSES = 3
# Components with a smaller part of all variance are rounding noise.
LEAST_VARIANCE = 1e-20


@dataclass
class Whitening:
    """A fitted whitening: the usable vectors, their number and exact sums per dimension, and
    per component its axis (a column), variance, and share of all variance.

    ``identity_error`` is the largest absolute entry of the whitened vectors' covariance minus
    the identity.
    """
    vectors: DataFrame
    count: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def transform(self) -> DataFrame:
        """The fitted vectors with ``whitened``, an array of their components."""
        centred, scaled = centring(self.sums, self.count), self.axes / np.sqrt(self.variances)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = centred(batch) @ scaled
                offsets = np.arange(len(batch) + 1, dtype=np.int32) * parts.shape[1]
                yield batch.append_column("whitened", pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(parts.ravel())))

        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.vectors.schema)
        return self.vectors.mapInArrow(whiten, f"{kinds}, whitened array<double>")


def centring(sums: list, count: int) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Function from a batch to its vectors minus the mean. The whole part of the mean goes
    first, so large values that differ little lose no digits."""
    means = [Fraction(s) / count for s in sums]
    whole = np.array([float(round(m)) for m in means])
    rest = np.array([float(m - round(m)) for m in means])

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
        return flat.reshape(len(batch), len(means)) - whole - rest
    return centred


def solve_right(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def gram(vectors: DataFrame, rows_of: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Sum of the products of all rows with themselves. Every task sends one matrix, and the
    driver gets one value per pair of dimensions."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(batch)
            total += rows.T @ rows
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])],
                                         names=["i", "j", "value"])

    sums = (vectors.select("embedding").mapInArrow(products, "i long, j long, value double")
            .groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas())
    out = np.zeros((size, size))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["value"]
    return out


def shifted_cholesky(products: np.ndarray, always: bool) -> np.ndarray:
    """Upper triangular factor of ``products``, shifted if asked or if there is none without."""
    shift = 100 * len(products) * np.finfo(float).eps * (np.trace(products) or 1.0)
    add = shift if always else 0.0
    while True:
        try:
            return np.linalg.cholesky(products + add * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            add = max(10 * add, shift)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors of finite figures and of the most common length (of equals, the longest)."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf"))
    whole = vectors.where(F.forall("embedding", finite) & (F.size("embedding") > 0))
    size = F.size("embedding")
    common = whole.groupBy(size.alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.where(size == (common["n"] if common else 0))


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fit a whitening to all vectors in column ``embedding``.

    Vectors that are null or empty, hold null, infinite or undefined figures or have an unusual
    length take no part. Components go by falling variance, up to ``components``; dimensions
    that depend on others add none, so fewer may be left, and none for equal vectors or an
    empty table. Other columns, and repeated rows, stay. Sums of whole numbers are exact.
    Only matrices of dimensions by dimensions reach the driver.
    """
    usable = materialize(usable_vectors(vectors), "vectors")
    count = usable.count()
    element = usable.schema["embedding"].dataType.elementType.simpleString()
    whole = element in ("tinyint", "smallint", "int", "bigint")
    sums = [r["total"] for r in usable.select(F.posexplode("embedding").alias("at", "x"))
            .groupBy("at").agg(F.sum(F.col("x").cast("decimal(20,0)" if whole else "double")).alias("total"))
            .orderBy("at").collect()]
    sums, size = [int(s) if whole else s for s in sums], len(sums)
    if not count:
        return Whitening(usable, 0, sums, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    centred, factors = centring(sums, count), []

    def orthogonal(batch: pa.RecordBatch) -> np.ndarray:
        rows = centred(batch)
        for factor in factors:
            rows = solve_right(rows, factor)
        return rows

    for _ in range(PASSES):
        products = gram(usable, orthogonal, size)
        if not factors:
            total = np.trace(products) / count
        factors.append(shifted_cholesky(products, always=not factors))
    composed = factors[0]
    for factor in factors[1:]:
        composed = factor @ composed
    _, lengths, axes = np.linalg.svd(composed)
    variances = lengths ** 2 / count
    # Along a dependent dimension nothing is left but the shifts.
    kept = int(min(components, (variances > LEAST_VARIANCE * total).sum())) if total else 0
    fitted = Whitening(usable, count, sums, axes[:kept].T, variances[:kept],
                       variances[:kept] / variances.sum())
    if kept:
        scaled = fitted.axes / np.sqrt(fitted.variances)
        with_one = lambda batch: np.column_stack([centred(batch) @ scaled, np.ones(len(batch))])
        products = gram(usable, with_one, kept + 1) / count
        mean = products[-1, :-1]
        covariance = products[:-1, :-1] - np.outer(mean, mean)
        fitted.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return fitted
