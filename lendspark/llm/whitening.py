"""Whitened embeddings: the leading principal components, each with mean 0 and variance 1.

Spark sums up the covariance, whose size depends on the vectors' width only. Its leading eigenvalues are then found
one by one: an LDLᵀ factorisation of the matrix less a shift tells how many eigenvalues lie above the shift, so halving
an interval isolates each of them; Rayleigh quotient iteration makes it exact, and two more counts prove its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm.nearest import quantised

FACTOR, OFFSET = 1024, 100_000
ROUNDING = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are larger than ``shift``.

    By the law of inertia they are as many as the positive pivots of an LDLᵀ factorisation of ``matrix - shift * I``.
    The largest entry left is the next pivot, off the diagonal as a block of two, which has one pivot of each sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        i = int(size.diagonal().argmax())
        top = size[i, i]
        np.fill_diagonal(size, 0)
        p, q = divmod(int(size.argmax()), len(rest))
        if max(top, size[p, q]) == 0:
            break
        pivots = [i] if top >= 0.64 * size[p, q] else [p, q]  # (1 + sqrt(17)) / 8 keeps the entries from growing
        above += len(pivots) > 1 or rest[i, i] > 0
        others = np.delete(np.arange(len(rest)), pivots)
        across = rest[np.ix_(pivots, others)]
        rest = rest[np.ix_(others, others)] - across.T @ np.linalg.solve(rest[np.ix_(pivots, pivots)], across)
        rest = (rest + rest.T) / 2
    return above


def _refined(matrix: np.ndarray, near: float, found: np.ndarray, noise: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``near`` and its unit eigenvector, orthogonal to the rows of ``found``."""
    v = np.cos(np.arange(1, len(matrix) + 1) ** 2.0 + len(found))  # any fixed vector that favours no direction
    value, identity = near, np.eye(len(matrix))
    for step in range(60):
        for _ in range(2):
            v = v - found.T @ (found @ v)
        v /= np.linalg.norm(v)
        if step > 2:  # the first steps keep the shift, which leads to the eigenvalue next to it
            value = float(v @ matrix @ v)
            if np.linalg.norm(matrix @ v - value * v) <= noise:
                break
        try:
            v = np.linalg.solve(matrix - value * identity, v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            v = np.linalg.solve(matrix - (value + noise) * identity, v)
    return value, v


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a positive semidefinite matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that can't be told from 0 are left out. Equal ones get orthogonal eigenvectors. The largest entry of
    an eigenvector is positive.
    """
    scale = float(np.abs(matrix).sum(1).max(initial=0))
    noise = 8 * len(matrix) * ROUNDING * scale
    values, vectors = np.empty(0), np.empty((0, len(matrix)))
    while scale and len(values) < min(k, len(matrix)):
        number = len(values) + 1
        low, high = -noise, scale + noise
        above_low, above_high = len(matrix), 0
        while high - low > noise:
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
            if (above_low, above_high) == (number, number - 1):  # no other eigenvalue lies between
                value, vector = _refined(matrix, (low + high) / 2, vectors, noise)
                around = value - 2 * noise, value + 2 * noise
                if [eigenvalues_above(matrix, x) for x in around] == [number, number - 1]:
                    break
        else:  # closer to another one than rounding can tell: any orthogonal vectors of their space will do
            value, vector = _refined(matrix, (low + high) / 2, vectors, noise)
        if value <= noise:
            break
        values, vectors = np.append(values, value), np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return values, vectors


def _matrix(column: pa.Array, width: int, fill: float) -> np.ndarray:
    """The arrays of a column as rows of one matrix, the short ones filled up."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(column), width), fill)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _totals(rows: DataFrame, width: int, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``make``'s matrix for a block of vectors. Tasks add up their own rows first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(make(_matrix(b.column(0), width, OFFSET)) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["i", "value"])

    cells = rows.select("_x").mapInArrow(run, "i int, value double").groupBy("i").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(max((r.i for r in cells), default=-1) + 1)
    out[[r.i for r in cells]] = [r.value for r in cells]
    return out


def whiten(vectors: DataFrame, k: int = 8, vector_col: str = "embedding", keep: list[str] = ["vec_id"]) -> DataFrame:
    """Every vector's place on the ``k`` leading principal components: one row per vector and component.

    Entries count as ``floor(1024 * entry) + 100000``; the sums over them are exact. Vectors that are null or hold null
    or non-finite entries are left out, short ones are filled with zeros. Besides the columns ``keep``: ``component``
    (from 1), ``n`` (vectors used), ``deviation`` (sum over dimensions of the square of n * entry - total, exact),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``, the largest difference
    between the covariance of ``whitened`` and the identity. There are fewer components if the vectors spread in fewer
    directions, and no rows if all vectors are equal.
    """
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    keep = [c for c in keep if c not in added]
    x = F.transform(quantised(F.col(vector_col), FACTOR), lambda c: c + OFFSET)
    rows = vectors.select(*keep, x.alias("_x")).where("_x is not null")
    schema = ", ".join([f"`{c}` {t}" for c, t in rows.dtypes[:-1]] + [
        "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"])
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("_x")), F.lit(0))).first()
    # Whole numbers, added up as such: totals past 2**53 would be rounded as doubles.
    sums = rows.select(F.posexplode("_x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("rows")).collect()
    total = [0] * width
    for r in sums:
        total[r.pos] = r.total + (n - r.rows) * OFFSET
    mean = np.array([t / n for t in total])

    centred = lambda x: (x - mean).T @ (x - mean)
    covariance = _totals(rows, width, centred).reshape(width, -1) / n if n and width else np.zeros((0, 0))
    values, axes = leading_eigenpairs(covariance, k)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = (axes / np.sqrt(values)[:, None]).T
    explained = values / np.trace(covariance)

    def moments(x: np.ndarray) -> np.ndarray:
        z = np.column_stack([np.ones(len(x)), (x - mean) @ scaled])
        return z.T @ z

    found = _totals(rows, width, moments).reshape(len(values) + 1, -1) / n
    error = float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(values)
        for b in batches:
            x = _matrix(b.column(b.num_columns - 1), width, OFFSET)
            whole = x.astype(np.int64).astype(object) * n - np.array(total, object)  # Python integers don't overflow
            row = pa.array(np.repeat(np.arange(len(x)), size))
            columns = [np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)), np.full(len(row), n),
                       ((x - mean) @ scaled).ravel(), np.tile(explained, len(x)), np.full(len(row), error)]
            component, count, whitened, share, same = map(pa.array, columns)
            deviation = pa.array((whole ** 2).sum(1).tolist(), pa.decimal128(38, 0)).take(row)
            yield pa.record_batch([*[c.take(row) for c in b.columns[:-1]], component, count, deviation, whitened, share, same],
                                  names=[*b.schema.names[:-1], *added])
    return rows.mapInArrow(project, schema)
