"""Whitening embeddings: leading principal components by filtered subspace iteration.

Components become whole numbers first, so counts and sums over any number of rows are
exact. The covariance matrix V is never built. Instead a block of trial vectors Q is
multiplied with it in passes over the table: each task adds up XᵀXQ for its own centred
rows X, and the small sums are added up again before they reach the driver.

A round applies a Chebyshev polynomial of V to the block, one pass a degree. It stays
small over the unwanted part of the spectrum and grows fast above it, so the block turns
towards the leading eigenvectors. QR and a Rayleigh-Ritz step then give the best
estimates within the block, whose residuals certify them: rounds go on until the residuals
are at the limit of double precision.

Vectors that are null or hold null or non-finite entries are dropped, as are empty ones
and those of another length than most (the shorter length, if two are equally common).
Zero vectors stay. Directions without spread can't be whitened and have no rows, so a
table of equal vectors gives none. Repeated rows count each. Entries are expected to lie
within 2**40 of zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.llm.storage import stored, table

COMPONENTS = 8
# Trial vectors beyond the wanted ones: the more, the wider the gap that the filter needs.
GUARDS = 40
DEGREE = 8
STEPS_PER_UNIT = 1024
OFFSET = 100_000
SEED = 3
# Certified residuals, as a share of the largest eigenvalue: aimed at, and accepted where
# another round doesn't improve them.
RESIDUAL, ROUNDING = 1e-14, 1e-11
MAX_ROUNDS = 200
# Tasks that add up the sums of all others.
ADDERS = 8


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x): the usable vectors with each entry as floor(STEPS_PER_UNIT * entry) + OFFSET."""
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("v", lambda c: F.floor(c * STEPS_PER_UNIT) + OFFSET)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    x = stored(rows.where(F.col("v").isNotNull() & finite & (F.size("v") > 0)).select("id", whole.alias("x")), "whole-vectors")
    lengths = x.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return x.where(F.size("x") == (lengths["length"] if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def total(x: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``part`` over all batches of rows: added up by task, then by a few tasks."""

    def summed(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        result = None
        for array in arrays:
            result = array if result is None else result + array
        if result is not None:
            columns = [pa.array([result.tobytes()]), pa.array([str(result.dtype)]), pa.array([result.shape])]
            yield pa.RecordBatch.from_arrays(columns, ["sums", "type", "shape"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(part(_matrix(batch.column(0))) for batch in batches if batch.num_rows)

    def of_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(_array(row) for batch in batches for row in batch.to_pylist())

    schema = "sums binary, type string, shape array<long>"
    parts = x.select("x").mapInArrow(of_rows, schema).repartition(ADDERS).mapInArrow(of_sums, schema).collect()
    return sum(map(_array, parts))


def _array(row: dict) -> np.ndarray:
    return np.frombuffer(row["sums"], dtype=row["type"]).reshape(row["shape"])


@dataclass(frozen=True)
class Whitening:
    """Whole vectors' count and sums, and the leading components of their covariance."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one a column
    eigenvalues: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        # The difference is taken in whole numbers, so no digits cancel.
        return (self.n * x - self.sums) / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact sums of squares of n * x - sums; null where they exceed 64 bits."""
        apart = self.n * x - self.sums
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
        return pa.array((apart * apart).sum(axis=1), mask=~fits)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.eigenvalues)


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix without negative ones, and
    their unit eigenvectors, from products of the matrix with blocks of vectors."""
    block = min(width, k + GUARDS)
    q = np.linalg.qr(np.random.default_rng(SEED).standard_normal((width, block)))[0]
    before = np.inf
    for _ in range(MAX_ROUNDS):
        product = multiply(q)
        inner = q.T @ product
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residual = np.linalg.norm(product - q * values, axis=0)[:k].max()
        if residual <= RESIDUAL * values[0] or before / 2 < residual <= ROUNDING * values[0]:
            return values[:k], q[:, :k]
        before = residual
        # Chebyshev recurrence over the unwanted interval [0, smallest estimate], scaled
        # to 1 at the largest estimate so that nothing overflows.
        middle = max(values[-1], ROUNDING * values[0]) / 2
        first = scale = middle / (values[0] - middle)
        last, q = q, (product - middle * q) * (scale / middle)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            last, q = q, 2 * following / middle * (multiply(q) - middle * q) - scale * following * last
            scale = following
        q = np.linalg.qr(q)[0]
    raise ArithmeticError(f"components not certified after {MAX_ROUNDS} rounds: residual {residual:.1e}")


def fit(x: DataFrame, k: int) -> Whitening | None:
    """Fit on the vectors of ``whole_vectors``; None if there is no direction with any spread."""
    counted = total(x, lambda m: np.vstack([m.sum(axis=0), np.full(m.shape[1], len(m))]))
    if not np.ndim(counted):
        return None
    n, sums = int(counted[1, 0]), counted[0]
    width = len(sums)
    plain = Whitening(n, sums, np.empty((width, 0)), np.empty(0), 0.0)
    trace = float(total(x, lambda m: (plain.centred(m) ** 2).sum(keepdims=True))[0, 0]) / n
    if not trace:
        return None

    def multiply(q: np.ndarray) -> np.ndarray:
        return total(x, lambda m: (centred := plain.centred(m)).T @ (centred @ q)) / n

    values, components = leading_components(multiply, width, min(k, width))
    spread = values > ROUNDING * values[0]
    return Whitening(n, sums, components[:, spread], values[spread], trace)


def identity_error(x: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""

    def moments(m: np.ndarray) -> np.ndarray:
        z = model.whitened(m)
        return z.T @ np.hstack([z, np.ones((len(z), 1))])

    sums = total(x, moments) / model.n
    mean = sums[:, -1]
    return float(np.abs(sums[:, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = COMPONENTS) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every usable
    row and each of its ``k`` leading components."""
    x = whole_vectors(vectors, id_col, vector_col)
    schema = T.StructType(
        [T.StructField(id_col, x.schema["id"].dataType)]
        + T.StructType.fromDDL(
            "component int, n long, deviation long, whitened double, explained double, identity_error double"
        ).fields
    )
    model = fit(x, k)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    error, found = identity_error(x, model), len(model.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m, rows = _matrix(batch.column(1)), batch.num_rows
            each = np.repeat(np.arange(rows), found)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                pa.array(np.full(len(each), model.n)),
                model.deviations(m).take(pa.array(each)),
                pa.array(model.whitened(m).ravel()),
                pa.array(np.tile(model.eigenvalues / model.trace, rows)),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return x.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 8 leading whitened components of every usable row of ``embeddings``."""
    return whiten(table(spark, base_dir, "embeddings"))
