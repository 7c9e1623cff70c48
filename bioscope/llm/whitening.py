"""Whitening of vectors by their principal components.

The components are found by Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006).  A block
of trial vectors is multiplied by the covariance again and again, each time in one distributed pass over
the centred vectors; the covariance itself is never built.  The products follow the recurrence of the Chebyshev
polynomial that stays small on the unwanted part of the spectrum and grows fast beyond it.  After each filter the
block is orthogonalised (QR) and turned to the best components it holds (Rayleigh-Ritz), until the
residuals certify them.

Vectors hold whole numbers, such as quantised embeddings.  They are centred exactly before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bioscope.llm.tables import stored
from bioscope.llm.vectors import binary, complete, matrix

#: Products with the covariance per filter.
DEGREE = 12
#: Residual of a certified component, relative to the greatest eigenvalue, and filters to try.
PRECISION = 1e-13
MOST_FILTERS = 200
#: Tasks that add up the sums of all tasks.
MERGERS = 16
BLOCK = 4096


def blocks(rows: DataFrame, key: str, vector: str, size: int) -> DataFrame:
    """The vectors as stored matrices, so that a pass reads bytes instead of lists."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                yield binary({"ids": [part.column(0).to_pylist()], "vectors": [matrix(part.column(1), size)]})

    return stored(rows.select(key, vector).mapInArrow(pack, "ids array<long>, vectors binary"), "vector-blocks")


def summed(stored_blocks: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``measure`` makes of each; tasks send one array each."""

    def add(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield binary({"part": [total]})

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(measure(np.frombuffer(v.as_buffer(), np.int64).reshape(-1, size)) for b in batches for v in b.column(0))

    kind = measure(np.zeros((1, size), np.int64))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(np.frombuffer(v.as_buffer(), kind.dtype) for b in batches for v in b.column(0))

    parts = stored_blocks.select("vectors").mapInArrow(each, "part binary").repartition(MERGERS).mapInArrow(merge, "part binary")
    total = np.zeros(kind.size, kind.dtype)
    for row in parts.collect():  # at most MERGERS rows
        total = total + np.frombuffer(row.part, kind.dtype)
    return total.reshape(kind.shape)


def _lowest(product: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 10) -> float:
    """A lower bound, near enough for the filter, of the spectrum: a few Lanczos steps."""
    basis = np.zeros((size, 0))
    v = np.random.default_rng(1).standard_normal((size, 1))
    inner, outer = [], []
    for _ in range(min(steps, size)):
        v = v / np.linalg.norm(v)
        basis = np.column_stack([basis, v])
        w = product(v)
        inner.append(float(v[:, 0] @ w[:, 0]))
        w = w - basis @ (basis.T @ w)
        v = w - basis @ (basis.T @ w)
        outer.append(float(np.linalg.norm(v)))
        if outer[-1] <= 1e-12 * max(inner):
            break
    small, turned = np.linalg.eigh(np.diag(inner) + np.diag(outer[:-1], 1) + np.diag(outer[:-1], -1))
    return max(0.0, float(small[0] - outer[-1] * abs(turned[-1, 0])))


def components(product: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues, falling, and their unit eigenvectors of the operator ``product``.

    ``product`` multiplies a matrix by a symmetric one without negative eigenvalues.
    """
    width = min(size, count + max(8, count // 2))
    low = _lowest(product, size)
    held = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    before = np.inf
    for _ in range(MOST_FILTERS):
        turned = product(held)
        inner = held.T @ turned
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        held, turned = held @ turn, turned @ turn
        worst = np.linalg.norm(turned - held * values, axis=0)[:count].max() / max(values[0], np.finfo(float).tiny)
        # Rounding sets a floor; a residual near it that no longer shrinks is as good as it gets.
        if worst <= PRECISION or width == size or values[0] <= 0 or (worst <= 1e3 * PRECISION and worst > before / 2):
            return values[:count], held[:, :count]
        before = worst
        high = values[-1]
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-9 * values[0])
        # Scaled so that the greatest component keeps its size.
        scale = first = half / (values[0] - centre)
        last, now = held, (turned - centre * held) * scale / half
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            last, now = now, (product(now) - centre * now) * 2 * following / half - last * scale * following
            scale = following
        held = np.linalg.qr(now)[0]
    raise RuntimeError(f"components not certified after {MOST_FILTERS} filters: residual {worst:.1e}")


def whitened(rows: DataFrame, count: int = 32, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """One row per vector and component: its whitened coordinate and how well the whitening holds.

    ``component`` counts from 1 by falling variance, up to ``count``; components without variance are left out.
    ``deviation`` is the sum over entries of ``(n * x - S) ** 2``, exact, with ``n`` vectors of sum ``S``.
    ``explained`` is the component's share of all variance and ``identity_error`` the largest entry by which the
    covariance of the whitened vectors differs from the identity.  ``vector`` holds longs; incomplete vectors and those of
    an unusual length drop out.  Repeated rows count each time; without any variance there are no rows.
    """
    rows, size = complete(rows.select(key, vector), vector)
    schema = (f"{key} {rows.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
              "whitened double, explained double, identity_error double")
    if not size:
        return rows.sparkSession.createDataFrame([], schema)
    held = blocks(rows, key, vector, size)
    n, *sums = summed(held, size, lambda x: np.concatenate([[len(x)], x.sum(axis=0)])).tolist()
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    total = np.array(sums, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    def product(trial: np.ndarray) -> np.ndarray:
        def measure(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ trial)

        return summed(held, size, measure) / n

    variance = float(summed(held, size, lambda x: np.square(centred(x)).sum(axis=0)).sum()) / n
    values, vectors = components(product, size, min(count, size))
    real = values > 1e-12 * size * max(values[0], 0)
    if not real.any():
        return rows.sparkSession.createDataFrame([], schema)
    values, vectors = values[real], vectors[:, real]
    onto = vectors / np.sqrt(values)
    error = float(np.abs(onto.T @ product(onto) - np.eye(len(values))).max())
    explained = values / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed in zip(batch.column(0), batch.column(1)):
                x = np.frombuffer(packed.as_buffer(), np.int64).reshape(-1, size)
                count, by = len(values), np.repeat(np.arange(len(x)), len(values))
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(by)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(by), n)), _squares(n * x - total).take(pa.array(by)), pa.array((centred(x) @ onto).ravel()),
                    pa.array(np.tile(explained, len(x))), pa.array(np.full(len(by), error))],
                    [key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return held.mapInArrow(project, schema)


def _squares(apart: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row."""
    if np.square(apart.astype(np.float64)).sum(axis=1).max(initial=0) < 2.0 ** 62:
        return pa.array(np.square(apart).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(v * v for v in row)) for row in apart.tolist()], pa.decimal128(38, 0))
