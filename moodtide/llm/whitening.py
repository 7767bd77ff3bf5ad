"""Whitened embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the vectors' covariance are found without ever forming it.
A block of trial directions Q is multiplied by the covariance in passes over the data:
each task centres its vectors and adds up XᵀXQ, and Spark sums these parts. A Chebyshev
polynomial built from such passes damps what lies below the block's own spectrum. QR and
a Rayleigh-Ritz step then turn the block towards the eigenvectors, until the residuals
of the wanted ones certify them.

Only matrices of one row for each dimension reach the driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.vectors import matrix, whole_entries
from moodtide.session import new_work_path

#: Directions carried beside the wanted ones; more of them cost more for each pass but need fewer passes.
SPARE = 28
#: Passes between two Rayleigh-Ritz steps.
DEGREE = 10
#: A component is certified once its residual is this small against the largest eigenvalue.
TOLERANCE = 1e-13
#: Rayleigh-Ritz steps after which the best components so far have to do.
MOST_STEPS = 30
#: Eigenvalues below this share of the largest are rounding errors of zero.
ZERO = 1e-12
#: Vectors in one stored block.
BLOCK = 4096


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors taught: how to centre, project and scale others like them."""

    n: int  #: distinct vectors
    sums: tuple[int, ...]  #: of their entries, by dimension
    largest: int  #: absolute entry
    components: np.ndarray  #: unit eigenvectors as columns, by falling eigenvalue
    eigenvalues: np.ndarray
    trace: float  #: of the covariance
    identity_error: float = 0.0  #: largest difference between the whitened vectors' covariance and the identity
    scale: int = 256

    @property
    def explained(self) -> np.ndarray:
        return self.eigenvalues / self.trace


def offsets(x: np.ndarray, fit: Whitening) -> np.ndarray:
    """n times each entry's distance from its mean: whole numbers, as long as they fit 64 bits."""
    if fit.n * fit.largest < 1 << 61:
        return fit.n * x - np.array(fit.sums, np.int64)
    return fit.n * x.astype(np.float64) - np.array(fit.sums, np.float64)


def fit_whitening(rows: DataFrame, components: int = 4, scale: int = 256, vector: str = "embedding") -> Whitening | None:
    """Learn a whitening from the distinct vectors of a table; None if there is no usable vector.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so
    are vectors of another length than most. Fewer components are found if the vectors
    span fewer directions; none if all are equal.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, "distinct-vectors")
    x = rows.select(whole_entries(F.col(vector), scale).alias("x")).where("x is not null").distinct()
    x.withColumn("width", F.size("x")).write.parquet(path)
    found = spark.read.parquet(path)
    widths = found.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return None
    width, n = widths
    packed = new_work_path(spark, "vector-blocks")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = matrix(batch["x"].slice(at, BLOCK))
                yield pa.record_batch([pa.array([part.tobytes()], pa.binary())], ["block"])

    found.where(F.col("width") == width).select("x").mapInArrow(pack, "block binary").write.parquet(packed)
    blocks = spark.read.parquet(packed)

    def totals(part: np.ndarray) -> np.ndarray:
        # in halves, so that no sum overflows
        return np.stack([(part >> 32).sum(axis=0), (part & 0xFFFFFFFF).sum(axis=0), np.abs(part).max(axis=0)], axis=1)

    halves = add_up(blocks, width, totals, 3, "bigint", largest=2)
    sums = tuple(int(high) * (1 << 32) + int(low) for high, low, _ in halves)
    fit = Whitening(n, sums, int(halves[:, 2].max()), np.zeros((width, 0)), np.zeros(0), 0.0, scale=scale)
    spread = add_up(blocks, width, lambda part: ((offsets(part, fit) / n) ** 2).sum(axis=0)[:, None], 1) / n
    fit = replace(fit, trace=float(spread.sum()))
    if fit.trace == 0:
        return fit

    def times_covariance(q: np.ndarray) -> np.ndarray:
        def part_of(part: np.ndarray) -> np.ndarray:
            centred = offsets(part, fit) / n
            return centred.T @ (centred @ q)
        return add_up(blocks, width, part_of, q.shape[1]) / n

    values, vectors = leading_eigenvectors(times_covariance, width, components)
    some = values > ZERO * values[0]
    fit = replace(fit, components=vectors[:, some], eigenvalues=values[some])

    def products(part: np.ndarray) -> np.ndarray:
        white = project(part, fit)
        return white.T @ white
    size = int(some.sum())
    covariance = add_up(blocks, width, products, size) / n
    return replace(fit, identity_error=float(np.abs(covariance - np.eye(size)).max()))


def add_up(blocks: DataFrame, dimensions: int, part_of: Callable[[np.ndarray], np.ndarray], columns: int, kind: str = "double",
           largest: int | None = None) -> np.ndarray:
    """The sum of ``part_of`` over all blocks of vectors: each task adds up its own, and Spark the tasks'.

    Column ``largest`` takes the maximum instead. A part has at most one row for each dimension.
    """
    names = [f"c{j}" for j in range(columns)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch["block"]:
                part = part_of(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, dimensions))
                if total is None:
                    total = part
                    continue
                if largest is not None:
                    part[:, largest] = np.maximum(total[:, largest], part[:, largest]) - total[:, largest]
                total = total + part
        if total is not None:
            yield pa.record_batch([np.arange(len(total), dtype=np.int32), *np.ascontiguousarray(total.T)], ["i", *names])

    parts = blocks.select("block").mapInArrow(run, "i int, " + ", ".join(f"{c} {kind}" for c in names))
    sums = parts.groupBy("i").agg(*[(F.max if j == largest else F.sum)(c).alias(c) for j, c in enumerate(names)])
    return np.array([row[1:] for row in sorted(sums.collect())], np.int64 if kind == "bigint" else np.float64)


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit eigenvectors as columns, given only products with it."""
    wanted = min(wanted, width)
    q = np.linalg.qr(np.random.default_rng(1).standard_normal((width, min(width, wanted + SPARE))))[0]
    best = None
    for _ in range(MOST_STEPS):
        product = times(q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        residual = np.linalg.norm(product[:, :wanted] - q[:, :wanted] * values[:wanted], axis=0).max() / values[0]
        if best is not None and residual > best[0] / 2 and best[0] < 1e-11:
            break  # rounding errors are all that is left
        if best is None or residual < best[0]:
            best = residual, values[:wanted], q[:, :wanted]
        if residual <= TOLERANCE or q.shape[1] == width:
            break
        q = np.linalg.qr(filtered(times, q, product, values[-1], values[0]))[0]
    return best[1], best[2]


def filtered(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, product: np.ndarray, bound: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``q``: small on [0, bound], 1 at ``top`` and growing fast between.

    ``product`` is the covariance times ``q``, which is known already.
    """
    half = max(bound, ZERO * top) / 2
    first = scale = half / (top - half)
    before, now = q, (product - half * q) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (times(now) - half * now) - scale * following * before
        scale = following
    return now


def project(x: np.ndarray, fit: Whitening) -> np.ndarray:
    return (offsets(x, fit) / fit.n) @ fit.components / np.sqrt(fit.eigenvalues)


def whiten(rows: DataFrame, fit: Whitening | None, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``deviation`` and ``whitened`` of every usable vector.

    ``whitened`` is an array with one number for each component. ``deviation`` is the
    sum over dimensions of (n*x - S)², exact; null if it does not fit a long. Vectors
    that the fit had to leave out get no row, and all others one row each, repeated or
    not. Rows with a null key stay. Other columns are left out; without a fit the result is empty.
    """
    kind = rows.schema[key].dataType
    out = f"key {kind.simpleString()}, deviation bigint, whitened array<double>"
    if fit is None:
        return rows.sparkSession.createDataFrame([], out).withColumnRenamed("key", key)
    width = len(fit.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["x"])
            white = project(x, fit)
            flat = pa.array(white.ravel())
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
            yield pa.record_batch([batch["key"], squared_length(offsets(x, fit)), pa.ListArray.from_arrays(ends, flat)],
                                  ["key", "deviation", "whitened"])

    x = rows.select(F.col(key).alias("key"), whole_entries(F.col(vector), fit.scale).alias("x")).where(F.size("x") == width)
    return x.mapInArrow(run, out).withColumnRenamed("key", key)


def squared_length(off: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of whole numbers; null where it needs more than 64 bits."""
    if off.dtype == np.int64 and float(np.abs(off).max()) ** 2 * off.shape[1] < 2.0**62:
        return pa.array((off * off).sum(axis=1))
    exact = [sum(int(v) ** 2 for v in row) if off.dtype == np.int64 else None for row in off]
    return pa.array([v if v is not None and v < 1 << 63 else None for v in exact], pa.int64())
