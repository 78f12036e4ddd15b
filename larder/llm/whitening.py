"""Whitening embeddings: uncorrelated components of unit variance, ordered by the variance they explain.

Every task sums its vectors, and in a second pass the products of their centred entries, so the driver only
sees one covariance matrix of the vectors' dimension. Its eigenvectors are first computed in single precision.
Ogita and Aishima's iteration, which consists of matrix products, then refines them in double precision.
Eigenvectors whose eigenvalues lie closer together than the current error can't be told apart by it. Each
such cluster gets an eigenproblem of its own, on its subspace and shifted to its centre.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Whitening:
    """``count`` vectors with the per-dimension ``sums``; ``axes`` holds one unit eigenvector per row.

    ``variances`` are the eigenvalues of the covariance, ``explained`` their shares of its trace, and
    ``identity_error`` is the largest difference between the whitened covariance and the identity.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _rows(column: pa.Array, kind: type) -> np.ndarray:
    """Vectors of one length as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return values.reshape(len(column), -1)


def _clusters(values: np.ndarray, width: float) -> list[np.ndarray]:
    """Positions of eigenvalues that lie within ``width`` of the next one, in groups of two and more."""
    order = np.argsort(values)
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > width) + 1)
    return [group for group in groups if len(group) > 1]


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, to double precision."""
    size, scale = len(matrix), np.abs(matrix).max(initial=0) or 1.0
    a, one = matrix / scale, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    norm, best = np.linalg.norm(a), np.inf
    # Over a smaller gap, rounding errors would disturb the eigenvectors' right angles.
    least_width = np.sqrt(np.finfo(float).eps) * norm
    for _ in range(rounds):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(np.diag(s))
        width = max(least_width, 2 * (np.linalg.norm(off) + norm * np.linalg.norm(r)))
        gap = values[None, :] - values[:, None]
        near = np.abs(gap) <= width
        step = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, gap))
        x = x + x @ step
        for group in _clusters(values, width):
            basis, centre = np.linalg.qr(x[:, group])[0], values[group].mean()
            inner = basis.T @ (a @ basis - centre * basis)
            x[:, group] = basis @ np.linalg.eigh((inner + inner.T) / 2)[1]
        error = np.linalg.norm(off) + np.linalg.norm(r)
        if error < 4 * size * np.finfo(float).eps or error > best / 2 and error < 1e-10:
            break
        best = min(best, error)
    x = x @ (one + (one - x.T @ x) / 2)  # right angles and unit lengths to the last digits
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def _sums(vectors: DataFrame, kind: type) -> tuple[int, np.ndarray] | None:
    """Count and per-dimension sums of the vectors of the most frequent length (the shorter one if equal)."""

    def add(batches):
        totals: dict[int, list] = {}
        for batch in batches:
            column = batch.column(0)
            sizes = np.asarray(column.value_lengths())
            for size in np.unique(sizes).tolist():
                rows = _rows(column.filter(pa.array(sizes == size)), kind)
                known = totals.setdefault(size, [0, np.zeros(size, kind)])
                known[0] += len(rows)
                known[1] += rows.sum(axis=0)
        for size, (count, total) in totals.items():
            arrays = [np.full(size, size), np.arange(size), np.full(size, count), total]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], names=["size", "place", "count", "total"])

    number = "long" if kind is np.int64 else "double"
    parts = vectors.mapInArrow(add, f"size long, place long, count long, total {number}")
    totals = parts.groupBy("size", "place").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    lengths = totals.groupBy("size", "count").agg(F.array_sort(F.collect_list(F.struct("place", "total"))).alias("sums"))
    first = lengths.orderBy(F.desc("count"), "size").first()
    return first and (first["count"], np.array([x["total"] for x in first["sums"]], kind))


def _covariance(vectors: DataFrame, count: int, mean: np.ndarray) -> np.ndarray:
    """Covariance of vectors of one length; each task sends the upper half of its sum of products."""
    size = len(mean)
    rows, columns = np.triu_indices(size)

    def multiply(batches):
        total = np.zeros((size, size))
        for batch in batches:
            centred = _rows(batch.column(0), np.float64) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(total[rows, columns])], names=["place", "total"])

    products = vectors.mapInArrow(multiply, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = products.toPandas()
    matrix = np.zeros((size, size))
    matrix[rows[found["place"]], columns[found["place"]]] = found["total"] / count
    return matrix + np.triu(matrix, 1).T


def _usable(vector: str) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def fit_whitening(table: DataFrame, components: int = 32, vector_col: str = "embedding") -> Whitening | None:
    """Learn the ``components`` directions of largest variance from all usable vectors of ``table``.

    Sums of integer vectors are exact. Left out are null and empty vectors, those with null or non-finite
    entries, and those whose length isn't the most frequent one. None if no vector is left.
    """
    whole = table.schema[vector_col].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = np.int64 if whole else np.float64
    vectors = table.where(_usable(vector_col)).select(F.col(vector_col).cast("array<bigint>" if whole else "array<double>").alias("vector"))
    fitted = _sums(vectors, kind)
    if not fitted:
        return None
    count, sums = fitted
    matrix = _covariance(vectors.where(F.size("vector") == len(sums)), count, sums / count)
    values, axes = refined_eigenvectors(matrix)
    used = values > len(sums) * np.finfo(float).eps * max(values[0], 0)
    scaled = axes[:, used][:, :components] / np.sqrt(values[used][:components])
    error = np.abs(scaled.T @ matrix @ scaled - np.eye(scaled.shape[1])).max(initial=0)
    values = np.where(used, values, 0)
    explained = values / values.sum() if values.any() else values
    return Whitening(count, sums, axes.T[:components], values[:components], explained[:components], float(error))


def whiten(table: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Project vectors on the components of ``model``.

    Returns the rows of ``table`` with a usable vector of the model's length, with all columns in the
    struct ``row``, and beside it the array ``whitened``. A component without variance gives null.
    """
    mean = model.sums / model.count
    varied = model.variances > 0
    scaled = model.axes.T[:, varied] / np.sqrt(model.variances[varied])

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        out = np.full((len(vectors), len(varied)), np.nan)
        out[:, varied] = (_rows(vectors, np.float64) - mean) @ scaled
        values = pa.array(out.ravel(), from_pandas=True)  # NaN becomes null
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * len(varied)), values)

    usable = table.where(_usable(vector_col) & (F.size(vector_col) == len(mean)))
    rows = usable.select(F.struct("*").alias("row"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.select("row", project("vector").alias("whitened"))


def whitened_components(
    table: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Fit a whitening on integer vectors and return the ``components`` strongest components of each, one row each.

    Beside ``id_col`` and ``component`` (from 1) stand ``n`` (vectors fitted), ``deviation`` (n * n times the
    squared distance from the mean; exact, or null if it exceeds a long), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``. Unusable vectors have no rows.
    """
    table = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    model = fit_whitening(table, components, "vector")
    id_type = table.schema["id"].dataType.simpleString()
    if model is None:
        columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return table.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, {columns}")
    n, sums = F.lit(model.count).cast("long"), F.lit(model.sums.tolist()).cast("array<bigint>")
    apart = F.zip_with("row.vector", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    found = whiten(table, model, "vector").select("row.id", deviation.alias("deviation"), "whitened")
    found = found.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        F.col("id").alias(id_col),
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()), F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
