"""Whitening of embeddings by shifted Cholesky QR.

Centred rows are made orthogonal without sorting or moving them: each pass adds
up the rows' products (a matrix as large as the dimensions are many), factors
it, and solves the rows against the triangular factor.  The first factor is
shifted so that nearly dependent dimensions don't break it; the next passes
mend what the shift left.  The factors together are R of the rows' QR
decomposition, and its singular vectors are the principal components.

Only such matrices reach the driver.  Their size follows the dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.stored import stored
from workforce.llm.vectors import matrix, whole_vectors

PASSES = 3


class Whitening(NamedTuple):
    """What turns a vector into its whitened components."""

    n: int
    sums: list[int]
    components: np.ndarray  # one column each, of length 1
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whiten(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector on the first principal components, scaled to a variance of one.

    Components of vectors are multiplied by 256 and rounded down.  The principal
    components are fitted on the n distinct vectors, so copies weigh nothing.
    Returns one row per input row and component: the id, component (from 1, by
    falling variance), n, deviation (the squared distance from the mean times
    n squared, exact; null beyond 64 bits), whitened, explained (the component's
    share of the variance) and identity_error (how far the covariance of the
    whitened distinct vectors is from the identity).

    Rows without a usable vector are left out (see `whole_vectors`), as are
    components in which the vectors don't vary.  Rows without an id stay.
    """
    rows = whole_vectors(vectors, vector_column, F.col(id_column))
    fit = fit_whitening(stored(rows.select("x").distinct(), "distinct-vectors"), components)
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(_project(fit, id_column), f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, {schema}")


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """Principal components of the rows of whole numbers `x`, which must all differ."""
    n = distinct.count()
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    sums = _sums(distinct)
    mean, factors = np.array([s / n for s in sums]), []
    centred = lambda x: x - mean
    total = gram(distinct, centred, len(sums))
    trace = np.trace(total)
    for turn in range(PASSES):
        factors.append(_factor(total, n, shifted=turn == 0))
        total = gram(distinct, lambda x: _solved(centred(x), factors), len(sums))
    r = factors[0]
    for factor in factors[1:]:
        r = factor @ r
    # What the last pass left: the identity, but for dimensions that depend on others.
    values, vectors = np.linalg.eigh(total)
    _, lengths, directions = np.linalg.svd(np.sqrt(np.maximum(values, 0))[:, None] * vectors.T @ r)
    varying = lengths > lengths[0] * 1e-10
    kept = directions[varying][:components].T
    kept = kept * np.where(kept[np.abs(kept).argmax(axis=0), np.arange(kept.shape[1])] < 0, -1, 1) if kept.size else kept
    variances = lengths[varying][:components] ** 2 / n
    left = gram(distinct, lambda x: centred(x) @ kept / np.sqrt(variances), len(variances)) / n
    return Whitening(n, sums, kept, variances, variances * n / trace if trace else variances, float(np.abs(left - np.eye(len(left))).max(initial=0)))


def _sums(rows: DataFrame) -> list[int]:
    """The sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = matrix(batch["x"]).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = rows.select("x").mapInArrow(add, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(28,0)")).alias("value"))
    return [int(r["value"]) for r in cells.orderBy("cell").collect()]


def gram(rows: DataFrame, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of the products of all changed rows with themselves, a matrix of `size` by `size`."""
    if not size:
        return np.zeros((0, 0))
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                changed = change(matrix(batch["x"]))
                total += changed.T @ changed
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"])

    cells = rows.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((size, size))
    order = cells["cell"].to_numpy(np.int64)
    out[upper[0][order], upper[1][order]] = cells["value"]
    return np.triu(out) + np.triu(out, 1).T


def _factor(total: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper triangular Cholesky factor, shifted as little as keeps it from breaking down."""
    size = len(total)
    shift = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * max(np.trace(total), 1e-300)
    shift = min(shift, 1e-6 * np.trace(total)) or 1.0
    for add in ([] if shifted else [0.0]) + [shift * 10.0 ** k for k in range(20)]:
        try:
            return np.linalg.cholesky(total + add * np.eye(size)).T
        except np.linalg.LinAlgError:
            continue
    raise ValueError("the vectors' products can't be factored")


def _solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The rows times the inverse of each triangular factor in turn, by substitution."""
    for r in factors:
        out = np.empty_like(rows)
        for j in range(len(r)):
            out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
        rows = out
    return rows


def _project(fit: Whitening, id_column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(fit.variances)
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = matrix(batch["x"])
            white = (x - np.array([s / fit.n for s in fit.sums])) @ fit.components / np.sqrt(fit.variances)
            rows = np.repeat(np.arange(len(x)), k)
            each = lambda values: np.tile(values, len(x))
            yield pa.RecordBatch.from_arrays([
                batch[id_column].take(pa.array(rows)), pa.array(each(np.arange(1, k + 1, dtype=np.int32))), pa.array(np.repeat(fit.n, len(rows))),
                pa.array(_deviation(x, fit.n, fit.sums), pa.int64()).take(pa.array(rows)), pa.array(white.ravel()),
                pa.array(each(fit.explained)), pa.array(np.repeat(fit.identity_error, len(rows)))],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def _deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of (n x - sum) ** 2 over the dimensions, in whole numbers of any size."""
    s = np.array(sums, object)
    fits = int(np.abs(x).max()) * sum(map(abs, sums)) < 2 ** 63
    squares, products = (x * x).sum(axis=1).astype(object), (x @ (s.astype(np.int64) if fits else s)).astype(object)
    return [int(d) if d < 2 ** 63 else None for d in n * n * squares - 2 * n * products + (s * s).sum()]
