"""Whitening embeddings along their principal components.

The components are found by Chebyshev-filtered subspace iteration.  A block of
directions is multiplied by the covariance again and again, each time by one pass over
the centred vectors (XᵀXQ), so the covariance itself is never built.  The passes are
combined by the recurrence of the Chebyshev polynomials, which stay small on the
unwanted part of the spectrum and grow fast beyond it.  QR and a Rayleigh-Ritz step
then turn the block into components, until their residuals certify them.

Vectors are whole numbers (scale and round real ones first), so their sums are exact
and every entry is centred before it is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import materialize

#: Degree of the filter polynomial and how often it is applied at most.
DEGREE, MAX_ROUNDS = 10, 60

#: Components are certified when their residuals are below this part of the largest variance.
RESIDUAL = 1e-13

_BLOCK_ENTRIES = 1 << 21
_PARTS = 16


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: their sums, and per component direction and variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors * self.n - self.sums) / self.n


def finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite entries."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(good, F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _pack(width: int):
    rows = max(1, _BLOCK_ENTRIES // max(1, width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column(0), width)
            blocks = [whole[k : k + rows].tobytes() for k in range(0, len(whole), rows)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    return pack


def _sum_over(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of an array that ``measure`` takes of every block of vectors.

    Tasks add up their own blocks, a few tasks add up those sums, and only these few
    arrays reach the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column(0):
                total = total + measure(np.frombuffer(block.as_py(), np.int64).reshape(-1, width))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    like = measure(np.zeros((0, width), np.int64))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(like.size, like.dtype)
        for batch in batches:
            for part in batch.column(0):
                total += np.frombuffer(part.as_py(), like.dtype)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = blocks.mapInArrow(partial, "part binary").repartition(_PARTS).mapInArrow(add, "part binary").collect()
    return sum((np.frombuffer(p["part"], like.dtype) for p in parts), np.zeros(like.size, like.dtype)).reshape(like.shape)


def _filtered(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, image: np.ndarray, cut: float, top: float) -> np.ndarray:
    """The Chebyshev polynomial of the covariance, small on variances from 0 to ``cut``, times ``q``.

    ``image`` is the covariance times ``q``.  The recurrence is scaled so that the
    direction of the largest variance ``top`` keeps its length.
    """
    half = cut / 2
    scale = first = half / (top - half)
    before, now = q, (image - half * q) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8) -> Whitening:
    """Learn the first ``components`` principal components of whole-number vectors.

    ``vectors`` holds arrays of bigint without nulls; those shorter than the longest are
    left out.  There are never more components than entries; where the vectors don't
    vary, variances are 0.
    """
    width = vectors.select(F.max(F.size(column))).first()[0] or 0
    if width <= 0:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    blocks = materialize(vectors.where(F.size(column) == width).select(column).mapInArrow(_pack(width), "block binary"))
    counted = _sum_over(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(counted[-1]), counted[:-1]

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    def times(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ q)

        return _sum_over(blocks, width, product) / n

    total = float(_sum_over(blocks, width, lambda x: np.array([np.square(centred(x)).sum()]))[0]) / n
    wanted = min(components, width)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, 2 * components))))[0]
    for _ in range(MAX_ROUNDS):
        image = times(q)
        found, turn = np.linalg.eigh((q.T @ image + image.T @ q) / 2)
        order = np.argsort(-found)
        found, q, image = found[order], q @ turn[:, order], image @ turn[:, order]
        # A residual bounds the distance of a variance from a true one.
        if np.linalg.norm(image - q * found, axis=0)[:wanted].max() <= RESIDUAL * found[0] or len(found) == width:
            break
        cut = max(found[-1], found[0] * 1e-9)
        q = np.linalg.qr(_filtered(times, q, image, cut, found[0]))[0]
    else:
        raise ArithmeticError("the components did not settle: variances lie too close to each other")
    found, q = np.maximum(found[:wanted], 0), q[:, :wanted]
    found[found <= found[0] * 1e-13] = 0
    scaled = q[:, found > 0] / np.sqrt(found[found > 0])
    error = np.abs(scaled.T @ times(scaled) - np.eye(scaled.shape[1])).max(initial=0.0) if scaled.size else 0.0
    return Whitening(n, sums, q, found, total, float(error))


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "vector") -> DataFrame:
    """One row per vector and component: the vector's other columns, ``component`` (from 1) and ``whitened``.

    Whitened values have variance 1 and are uncorrelated over the fitted vectors; they
    are null for a component without variance.  Repeated rows give repeated results;
    vectors of another length than the fitted ones are left out.
    """
    others = [f for f in vectors.schema if f.name != column]
    names = [f.name for f in others]
    wanted = len(fitted.variances)
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = np.where(fitted.variances > 0, fitted.components / np.sqrt(fitted.variances), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = fitted.centred(_matrix(batch.column(len(names)), len(fitted.sums))) @ scaled
            rows = batch.select(names).take(pa.array(np.repeat(np.arange(len(values)), wanted)))
            numbers = pa.array(np.tile(np.arange(1, wanted + 1, dtype=np.int32), len(values)))
            columns = [*rows.columns, numbers, pa.array(values.ravel(), from_pandas=True)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "component", "whitened"])

    schema = T.StructType([*others, T.StructField("component", T.IntegerType()), T.StructField("whitened", T.DoubleType())])
    return vectors.where(F.size(column) == len(fitted.sums)).select(*names, column).mapInArrow(project, schema)
