"""Whitening embeddings with a covariance from exact squares.

The variance of a sum of two dimensions is the sum of their variances and twice
their covariance.  So the squares of every dimension and of every sum of two are
added up, as whole numbers around a whole number next to the mean, and differences
of variances give all covariances without a rounding error.  An eigenvector
decomposition of that small matrix gives the components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import stored
from wardbook.llm.vectors import matrix

COMPONENTS = 16
#: Components with a smaller share of the variance are no more than rounding errors.
LEAST_SHARE = 1e-12
EXACT = pa.decimal128(38, 0)
WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _summed(fit: DataFrame, measure, kind: str = "decimal(38,0)") -> dict[tuple[int, int], int | float]:
    """Sums over all rows of what ``measure`` gives for a batch: arrays by first key, numbered by the second."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size in np.unique(lengths := batch["x"].value_lengths().to_numpy()):
                for key, values in measure(matrix(batch["x"].filter(pa.array(lengths == size)))).items():
                    total[key] = total.get(key, 0) + (values if kind == "double" else values.astype(object))
        for key, values in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(values), pa.int64()), pa.array(range(len(values)), pa.int64()), pa.array(list(values), pa.float64() if kind == "double" else EXACT)],
                ["key", "at", "value"],
            )

    sums = fit.select("x").mapInArrow(add, f"key bigint, at bigint, value {kind}").groupBy("key", "at").agg(F.sum("value").alias("value"))
    return {(r.key, r.at): r.value if kind == "double" else int(r.value) for r in sums.toLocalIterator()}


def pair_squares(centred: np.ndarray) -> dict[int, np.ndarray]:
    """By dimension i, the summed squares of i itself and of i plus each later dimension."""
    largest = int(np.abs(centred).max(initial=0))
    y = centred if 4 * largest**2 * len(centred) < 2**63 else centred.astype(object)
    out = {}
    for i in range(y.shape[1]):
        sums = y[:, i:] + y[:, i, None]
        sums[:, 0] = y[:, i]
        out[i] = (sums * sums).sum(axis=0)
    return out


def covariance(n: int, sums: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix from sums and ``pair_squares`` over ``n`` rows, each entry rounded once."""
    d = len(sums)
    spread = [n * squares[i, 0] - sums[i] ** 2 for i in range(d)]
    out = np.diag([s / (n * n) for s in spread])
    for i in range(d):
        for j in range(i + 1, d):
            both = n * squares[i, j - i] - (sums[i] + sums[j]) ** 2
            out[i, j] = out[j, i] = (both - spread[i] - spread[j]) / (2 * n * n)
    return out


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each row of ``vectors`` (vec_id and whole numbers ``x``) on the main components, scaled to variance 1.

    Every distinct ``x`` counts once for means and covariances.  A result has one row
    per vector and component: the number ``n`` of distinct vectors, the exact squared
    ``deviation`` of n times the vector from the sum of all (null beyond 64 bits), the
    ``whitened`` coordinate, the ``explained`` share of the variance, and how far the
    covariance of all coordinates is from the identity.  Null vectors, and those of
    another length than most, are left out.  Components without variance are not
    returned, so one distinct vector alone gives no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("x").cast("array<bigint>").alias("x")).where("size(x) > 0")
    fit = stored(vectors.select("x").distinct(), "distinct-vectors")
    found = _summed(fit, lambda x: {x.shape[1]: np.append(x.sum(axis=0), len(x))})
    if not found:
        return spark.createDataFrame([], WHITENED)
    n, d = max((count, size) for (size, at), count in found.items() if at == size)
    sums = [found[d, i] for i in range(d)]
    middle = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * int(m) for s, m in zip(sums, middle)]
    fit, vectors = fit.where(F.size("x") == d), vectors.where(F.size("x") == d)

    V = covariance(n, rest, _summed(fit, lambda x: pair_squares(x - middle)))
    values, basis = np.linalg.eigh(V)
    trace = np.trace(V)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_SHARE * trace]
    if not len(order):
        return spark.createDataFrame([], WHITENED)
    values, project = values[order], basis[:, order] / np.sqrt(values[order])
    shift = np.array([r / n for r in rest])

    def coordinates(x: np.ndarray) -> np.ndarray:
        return (x - middle - shift) @ project

    def products(x: np.ndarray) -> dict[int, np.ndarray]:
        z = coordinates(x)
        return dict(enumerate(z.T @ z))

    identity = np.zeros((len(order), len(order)))
    for at, value in _summed(fit, products, "double").items():
        identity[at] = value / n
    error = float(np.abs(identity - np.eye(len(order))).max())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(order)
        for batch in batches:
            x = matrix(batch["x"])
            if not len(x):
                continue
            y = x - middle
            reach = (n * int(np.abs(y).max()) + max(map(abs, rest))) ** 2 * d
            whole = n * (y if reach < 2**63 else y.astype(object)) - np.array(rest, object if reach >= 2**63 else np.int64)
            deviation = pa.array([v if v < 2**63 else None for v in (whole * whole).sum(axis=1).tolist()], pa.int64())
            every = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(every),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(every), n)),
                    deviation.take(every),
                    pa.array(coordinates(x).reshape(-1)),
                    pa.array(np.tile(values / trace, len(x))),
                    pa.array(np.full(len(every), error)),
                ],
                [c.split()[0] for c in WHITENED.split(", ")],
            )

    return vectors.mapInArrow(apply, WHITENED)
