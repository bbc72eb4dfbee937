"""Whitening of embeddings: principal components scaled to unit variance.

Vectors are rounded down to whole steps, and every distinct one counts once. Its means and
covariance are added up across the cluster. The eigenvectors come from a solver in single
precision; iterations that only multiply matrices, in the widest floating-point type, then
correct them (Ogita and Aishima's refinement). Eigenvalues too close to tell apart at the
current accuracy are solved again within the space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def refined_eigen(matrix: np.ndarray, *, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix and its unit eigenvectors, as columns."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    norm = np.sqrt((a * a).sum())
    error = np.inf
    for _ in range(rounds):
        product = x.T @ a @ x
        slant = np.eye(size) - x.T @ x
        values = np.diag(product) / (1 - np.diag(slant))
        doubt = 2 * (np.sqrt(((product - np.diag(values)) ** 2).sum()) + norm * np.sqrt((slant**2).sum()))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > doubt
        step = np.where(apart, (product + values[None, :] * slant) / np.where(apart, gap, 1), slant / 2)
        x += x @ step
        # Runs of values that can't be told apart yet turn within their own space.
        order = np.argsort(-values, kind="stable")
        clusters = np.split(order, np.flatnonzero(-np.diff(values[order]) > doubt) + 1)
        for cluster in (c for c in clusters if len(c) > 1):
            inner = x[:, cluster].T @ a @ x[:, cluster]
            inner = (inner + inner.T) / 2 - np.eye(len(cluster)) * values[cluster].mean()
            width = np.abs(inner).max()
            if width > 0:
                x[:, cluster] = x[:, cluster] @ np.linalg.eigh((inner / width).astype(np.float64))[1]
        before, error = error, np.abs(step).max(initial=0)
        if error < 1e-18 or (error < 1e-15 and error >= before):
            break
    x += x @ (np.eye(size) - x.T @ x) / 2
    values = ((a @ x) * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors have in common.

    `directions` has a component in each column, scaled to unit variance, or NaN if it has none.
    """

    steps: int
    count: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def whole_steps(vector: Column, steps: int) -> Column:
    """The vector in whole steps of 1 / `steps`; null if an entry is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def _matrix(lists: pa.ListArray, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def covariance(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance (divisor `count`) of integer vectors in column x, centred before multiplying."""
    size, means = len(sums), sums / count
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = _matrix(batch.column("x"), size) - means
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"entry": np.arange(len(upper[0]), dtype=np.int32), "part": total[upper]})

    parts = vectors.mapInArrow(products, "entry int, part double")
    entries = parts.groupBy("entry").agg(F.sum("part").alias("part")).toPandas().sort_values("entry")
    out = np.zeros((size, size))
    out[upper] = entries["part"] / count
    return out + np.triu(out, 1).T


def fit_whitening(
    vectors: DataFrame, *, column: str = "embedding", components: int = 4, steps: int = 256
) -> tuple[Whitening, float | None]:
    """Components of the distinct vectors, and how far their whitened covariance is from unity.

    That error is the largest absolute entry of the difference, measured on the vectors
    themselves. It is null, and there are no components, for a table without usable vectors.
    Vectors of different lengths raise an error.
    """
    wanted = vectors.select(whole_steps(F.col(column), steps).alias("x")).where("x is not null and size(x) > 0")
    distinct = stored(wanted.distinct(), "distinct-vectors")
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).orderBy("pos").collect()
    if not sums:
        return Whitening(steps, 0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0)), None
    if sums[0][2] != sums[-1][2]:
        raise ValueError(f"the vectors in {column} differ in length")
    count, totals = sums[0][2], np.array([row[1] for row in sums], dtype=np.int64)
    spread = covariance(distinct, count, totals)
    values, directions = refined_eigen(spread)
    variance = np.trace(spread)
    # What rounding leaves of no variance at all.
    varied = values[:components] > variance * len(values) * np.finfo(np.float64).eps
    scaled = directions[:, :components] / np.sqrt(np.where(varied, values[:components], np.nan))
    share = values[:components] / variance if variance > 0 else np.zeros(len(varied))
    model = Whitening(steps, count, totals, scaled, share)

    known = [int(i) for i in np.flatnonzero(varied)]
    if not known:
        return model, None
    z = distinct.select(_project(model)("x").alias("z"))
    pairs = [(i, j) for i in known for j in known if i <= j]
    measured = z.agg(*[F.covar_pop(F.col("z")[i], F.col("z")[j]) for i, j in pairs]).first()
    return model, max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs, strict=True))


def _project(model: Whitening):
    means = model.sums / max(model.count, 1)

    @F.arrow_udf("array<double>")
    def project(x: pa.Array) -> pa.Array:
        found = (_matrix(x, len(means)) - means) @ model.directions
        flat = pa.array(found.ravel(), from_pandas=True)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1]), flat)

    return project


def whiten(vectors: DataFrame, model: Whitening, *, column: str = "embedding") -> DataFrame:
    """One row per usable vector and component, in place of the vector column.

    Adds component (from 1), deviation (the exact sum of squares of count * x - sum over the
    dimensions, as decimal(38,0)), whitened (null for a component without variance) and
    explained (the component's share of all variance). Vectors that are null or hold a null or
    non-finite entry are left out. Repeated rows stay; columns with the names of added ones are
    replaced.
    """
    added = ["component", "deviation", "whitened", "explained"]
    others = [F.col(f"`{c}`") for c in vectors.columns if c not in (column, *added)]
    rows = vectors.select(*others, whole_steps(F.col(f"`{column}`"), model.steps).alias("component"))
    rows = rows.where("component is not null and size(component) > 0")
    sums = F.lit(model.sums.tolist()) if len(model.sums) else F.array().cast("array<bigint>")
    apart = F.zip_with("component", sums, lambda x, s: (x * F.lit(model.count) - s).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, y: (total + y * y).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(s)) for s in model.explained]).cast("array<double>")
    found = rows.select(*others, squares.alias("deviation"), F.arrays_zip(_project(model)("component").alias("z"), shares.alias("e")).alias("whitened"))
    opened = found.select(*others, "deviation", F.posexplode("whitened").alias("component", "whitened"))
    return opened.select(
        *others, (F.col("component") + 1).alias("component"), "deviation", F.col("whitened.z").alias("whitened"), F.col("whitened.e").alias("explained")
    )
