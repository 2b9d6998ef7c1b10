"""Whitening of embeddings with eigenvectors found by contour integration.

The tasks sum the covariance of all vectors.  Its leading eigenvalues are then
enclosed in intervals by counting eigenvalues (the inertia of a shifted
matrix), and the eigenvectors of each interval are found by integrating the
shifted inverse around it, which projects onto exactly those vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODES = 8               # points of the quadrature on half of a contour
ROUNDS = 60             # projections of one interval before it counts as failed
SUBSPACE = 48           # an interval with more eigenvalues in or near it is divided
SPLIT = 0.4871          # where intervals are divided; halves would often meet an eigenvalue exactly


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    The pivots of a symmetric elimination have the signs of the shifted
    eigenvalues.  A pivot of two rows is taken where the diagonal is weak; it
    always has one positive and one negative eigenvalue.
    """
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        row, column = divmod(int(size.argmax()), len(left))
        best = int(diagonal.argmax())
        if not diagonal[best] and not size[row, column]:
            break                                       # all that is left equals the shift
        single = diagonal[best] >= 0.64 * size[row, column]
        pivots = [best] if single else [row, column]
        above += int(left[best, best] > 0) if single else 1
        rest = np.delete(np.arange(len(left)), pivots)
        side = left[np.ix_(rest, pivots)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivots, pivots)], side.T)
        left = (left + left.T) / 2
    return above


def _project(matrix: np.ndarray, low: float, high: float, count: int, size: int) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues between low and high, from a subspace of ``size`` vectors."""
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 - points))
    basis = np.random.default_rng(0).normal(size=(len(matrix), size))
    identity, scale = np.eye(len(matrix)), np.linalg.norm(matrix)
    before = np.inf
    for _ in range(ROUNDS):
        # The contour is symmetric, so its upper half and the real part are enough.
        basis = sum(weight / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * identity - matrix, basis)).real
                    for weight, turn in zip(weights, turns))
        basis, _ = np.linalg.qr(basis)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixed
        inside = np.argsort(np.abs(values - centre))[:count]
        found = basis[:, inside]
        error = np.linalg.norm(matrix @ found - found * values[inside], axis=0).max() / scale
        if error < 1e-15 * len(matrix) or (error < 1e-12 and error > before / 2):
            return found
        before = error
    raise ArithmeticError(f"no {count} eigenvectors found between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``matrix`` is symmetric without negative eigenvalues.  Eigenvalues that
    are zero up to rounding are left out, so fewer than ``count`` may return.
    The largest entry of each eigenvector is positive.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    above = lru_cache(maxsize=None)(lambda shift: eigenvalues_above(matrix, shift))
    floor, top = 1e-14 * len(matrix) * trace, 1.001 * trace
    count = min(count, above(floor))
    low, high = floor, top
    while above(low) > count and high - low > 1e-12 * top:
        middle = low + SPLIT * (high - low)
        low, high = (middle, high) if above(middle) >= count else (low, middle)
    found, pending = [], [(low, top)]
    while pending:
        low, high = pending.pop()
        inside = above(low) - above(high)
        if not inside:
            continue
        margin = (high - low) / 4
        near = above(low - margin) - above(high + margin)
        if near > SUBSPACE and high - low > 1e-12 * top:
            middle = low + SPLIT * (high - low)
            pending += [(low, middle), (middle, high)]
        else:
            found.append(_project(matrix, low, high, inside, min(len(matrix), near + 2)))
    basis, _ = np.linalg.qr(np.hstack(found))
    values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
    vectors = (basis @ mixed)[:, ::-1][:, :count]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return values[::-1][:count], vectors * signs


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` (a matrix) over all blocks of vectors.

    Each task sums its own blocks; the sums are then added for each row of the
    matrix in a task of its own, so the driver receives one matrix only.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = measure(_matrix(batch.column("vector").slice(at, 4096)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "cells"])

    def add(table: pa.Table) -> pa.Table:
        cells = _matrix(table.column("cells").combine_chunks()).sum(axis=0)
        return pa.table({"row": table.column("row").slice(0, 1), "cells": pa.array([cells])})

    shape = f"row int, cells array<{kind}>"
    rows = vectors.select("vector").mapInArrow(partial, shape).groupBy("row").applyInArrow(add, shape).collect()
    return np.array([row["cells"] for row in sorted(rows, key=lambda row: row["row"])])


def _whitened(vectors: DataFrame, components: int) -> DataFrame:
    """The result rows of vectors that all have the same length."""
    whole = isinstance(vectors.schema["vector"].dataType.elementType, T.IntegralType)
    kind = "long" if whole else "double"
    # One more entry, always 1, counts the vectors.
    count_and_sum = lambda x: np.append(x.sum(axis=0), len(x))[None, :]
    *sums, n = _total(vectors, count_and_sum, kind)[0].tolist()
    n = int(n)
    mean = np.array([total / n for total in sums])
    covariance = _total(vectors, lambda x: (x - mean).T @ (x - mean)) / n
    values, axes = leading_eigenpairs(covariance, components)
    scaled = axes / np.sqrt(values)
    k = len(values)

    def with_ones(x: np.ndarray) -> np.ndarray:
        found = np.column_stack([(x - mean) @ scaled, np.ones(len(x))])
        return found.T @ found

    moments = _total(vectors, with_ones) / n
    off = moments[:k, :k] - np.outer(moments[k, :k], moments[k, :k]) - np.eye(k)
    identity_error = float(np.abs(off).max()) if k else 0.0
    explained = values / np.trace(covariance) if k else values
    sums = np.array(sums)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for batch in [whole_batch.slice(at, 4096) for at in range(0, whole_batch.num_rows, 4096)]:
                x = _matrix(batch.column("vector"))
                # Rounded first: a distance beyond the range of a long has no exact value and becomes null.
                too_large = (((n * (x - mean)) ** 2).sum(axis=1) > 9.2e18) & whole
                with np.errstate(over="ignore"):
                    distance = ((n * x - sums) ** 2).sum(axis=1)
                size = len(x) * k
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(size, n)),
                    pa.array(np.repeat(distance, k), mask=np.repeat(too_large, k)),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(size, identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rows, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, "
                                    f"deviation {kind}, whitened double, explained double, identity_error double")


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance one.

    ``embeddings`` needs vec_id and embedding, an array of numbers; other
    columns are ignored.  Vectors that are null or empty, or that hold a null,
    NaN or infinite entry, are left out.  Repeated rows count each time.
    Vectors of different lengths are whitened apart from each other.

    Returns one row for each vector and component, numbered from 1 by falling
    variance: vec_id, component, n (vectors in the fit), deviation (the squared
    distance from the mean times n squared; exact for integer vectors, null
    beyond the range of a long), whitened, explained (the component's share of
    the variance) and identity_error (how far the covariance of all whitened
    values is from the identity).  Components without variance have no rows, so
    equal vectors, a single one and an empty table give none.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = rows.filter(F.coalesce(finite & (F.size("vector") > 0), F.lit(False)))
    found = None
    for row in rows.select(F.size("vector").alias("size")).distinct().orderBy("size").collect():
        part = _whitened(rows.filter(F.size("vector") == row["size"]), components)
        found = part if found is None else found.union(part)
    if found is not None:
        return found
    kind = "long" if isinstance(rows.schema["vector"].dataType.elementType, T.IntegralType) else "double"
    return rows.select("vec_id", F.lit(0).alias("component"), F.lit(0).cast("long").alias("n"), F.lit(0).cast(kind).alias("deviation"),
                       *[F.lit(0.0).alias(name) for name in ("whitened", "explained", "identity_error")])
