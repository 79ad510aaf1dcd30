"""Whitened leading components of embedding vectors.

The covariance of the distinct vectors is summed on the executors.  The driver gets its
dimensions squared numbers, whatever the number of rows, and finds the leading components:
Householder reflections make the matrix tridiagonal, bisection on Sturm counts gives its largest
eigenvalues, and inverse iteration their vectors, with those of close eigenvalues kept orthogonal.
The components go back to all executors, which project every vector on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

#: Steps of a vector's entries per unit: entries are compared and summed as whole numbers.
STEPS = 256
COMPONENTS = 4
#: Eigenvalues below this share of the largest are rounding errors of a direction without variance.
NEGLIGIBLE = 1e-11
#: Eigenvalues closer than this share of the largest form a cluster.
CLUSTER = 1e-3
ROWS = 4096


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and subdiagonal of a symmetric matrix after Householder reflections, and those."""
    rest, reflections = matrix.astype(np.float64), []
    beside = np.zeros(max(len(matrix) - 1, 0))
    for k in range(len(matrix) - 2):
        mirror = rest[k + 1 :, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= beside[k]
        mirror /= np.linalg.norm(mirror) or 1.0
        reflections.append(mirror)
        inner = rest[k + 1 :, k + 1 :]
        moved = inner @ mirror
        moved -= (mirror @ moved) * mirror
        inner -= 2 * (np.outer(mirror, moved) + np.outer(moved, mirror))
    if len(beside):
        beside[-1] = rest[-1, -2]
    return np.diag(rest).copy(), beside, reflections


def sturm_count(diagonal: np.ndarray, beside: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each point."""
    smallest = np.finfo(np.float64).tiny
    ratio = diagonal[0] - points
    count = (ratio < 0).astype(np.int64)
    for own, square in zip(diagonal[1:], beside**2):
        ratio = own - points - square / np.where(ratio == 0, smallest, ratio)
        count += ratio < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, bisected down to the last digit."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    below = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        open_ = (low < middle) & (middle < high)
        if not open_.any():
            return high
        above = sturm_count(diagonal, beside, middle) <= below
        low, high = np.where(open_ & above, middle, low), np.where(open_ & ~above, middle, high)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, at most ``count``, and their unit vectors.

    Directions without variance are left out.  The largest entry of every vector is positive.
    """
    if not len(matrix) or not matrix.any():
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside, reflections = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, beside, min(count, len(matrix)))
    values = values[values > NEGLIGIBLE * values[0]]
    reduced = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    found: list[np.ndarray] = []
    for place, value in enumerate(values):
        near = [v for v, other in zip(found, values) if other - value <= CLUSTER * values[0]]
        # A hair beside the eigenvalue, the system can be solved and still turns to its vector.
        shifted = reduced - (value + (place + 1) * 4 * np.finfo(np.float64).eps * values[0]) * np.eye(len(matrix))
        vector = np.random.default_rng(place).normal(size=len(matrix))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                for other in near:
                    vector -= (other @ vector) * other
                vector /= np.linalg.norm(vector)
        found.append(vector)
    vectors = np.array(found)
    for k in range(len(reflections) - 1, -1, -1):
        mirror = reflections[k]
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ mirror, mirror)
    peaks = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1)
    return values, (vectors * np.sign(peaks)).T


def whole_vector(vector: str) -> Column:
    """Each entry times :data:`STEPS`, rounded down; null if the vector or an entry is no number."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS)))


def _blocks(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The vectors of a column as matrices of a few thousand rows; short ones end in zeros."""
    for first in range(0, len(column), ROWS):
        part = column[first : first + ROWS]
        lengths = pc.list_value_length(part).to_numpy()
        block = np.zeros((len(part), size), dtype=np.int64)
        block[np.arange(size) < lengths[:, None]] = pc.list_flatten(part).to_numpy()
        yield block


def _summed(vectors: DataFrame, size: int, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``terms(block)``, an array of fixed length, over all blocks of vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in _blocks(batch["x"], size):
                own = terms(block)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "term"])

    kind = "bigint" if terms(np.zeros((0, size), dtype=np.int64)).dtype == np.int64 else "double"
    rows = vectors.mapInArrow(partial, f"place bigint, term {kind}").groupBy("place").agg(F.sum("term").alias("term"))
    return np.array([r.term for r in rows.orderBy("place").collect()])


@dataclass(frozen=True)
class Whitening:
    """What was learned from the ``n`` distinct vectors with the sums ``sums``."""

    n: int
    sums: np.ndarray
    #: Projection on the components (columns), to variance 1, and their shares of all variance.
    projection: np.ndarray
    explained: np.ndarray
    #: Largest difference between the measured covariance of the projections and the identity.
    identity_error: float

    def project(self, block: np.ndarray) -> np.ndarray:
        return (block - self.sums / self.n) @ self.projection

    def deviations(self, block: np.ndarray) -> np.ndarray:
        """Exact squared distance of ``n`` times each vector from the sums."""
        widest = self.n * int(np.abs(block).max(initial=0)) + max(map(abs, self.sums.tolist()))
        exact = np.int64 if len(self.sums) * widest**2 < 1 << 63 else object
        apart = self.n * block.astype(exact) - self.sums.astype(exact)
        return (apart * apart).sum(axis=1)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn at most ``components`` leading components of the distinct whole vectors ``x``.

    The result is nothing if there is no vector or all are equal.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct_vectors")
    size = distinct.agg(F.max(F.size("x"))).first()[0]
    if not size:
        return None
    n, *sums = _summed(distinct, size, lambda block: np.append(len(block), block.sum(axis=0))).tolist()
    sums = np.array(sums)
    upper = np.triu_indices(size)

    def square(cells: np.ndarray, places: tuple[np.ndarray, np.ndarray], width: int) -> np.ndarray:
        matrix = np.zeros((width, width))
        matrix[places] = cells / n
        return matrix + np.triu(matrix, 1).T

    def products(block: np.ndarray) -> np.ndarray:
        centred = block - sums / n
        return (centred.T @ centred)[upper]

    covariance = square(_summed(distinct, size, products), upper, size)
    values, axes = leading_components(covariance, components)
    if not len(values):
        return None
    model = Whitening(n, sums, axes / np.sqrt(values), values / np.trace(covariance), 0.0)
    few = np.triu_indices(len(values))

    def projected(block: np.ndarray) -> np.ndarray:
        own = model.project(block)
        return (own.T @ own)[few]

    error = np.abs(square(_summed(distinct, size, projected), few, len(values)) - np.eye(len(values))).max()
    return Whitening(n, sums, model.projection, model.explained, float(error))


WHITENED_SCHEMA = (
    "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading components of all, scaled to variance 1.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Entries become whole
    numbers, 256 to the unit.  The components are those of the distinct vectors, so that copies
    do not weigh more.  Returns one row for each vector and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance of ``n``
    times the vector from the sum of all), ``whitened``, ``explained`` (the component's share of
    the variance) and ``identity_error`` (how far the projections' covariance is from the identity).

    Vectors that are null or hold an entry that is null, infinite or no number are left out.
    Shorter vectors count as ending in zeros.  Repeated ids and vectors all get their rows.
    Without vectors, or if all are equal, there is no component and no row.
    """
    vectors = embeddings.select("vec_id", whole_vector("embedding").alias("x")).filter("x is not null")
    model = fit_whitening(vectors, components)
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, {WHITENED_SCHEMA}"
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    shared = embeddings.sparkSession.sparkContext.broadcast(model)
    names = [x.split()[0] for x in schema.split(", ")]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        count = len(model.explained)
        for batch in batches:
            done = 0
            for block in _blocks(batch["x"], len(model.sums)):
                rows = np.repeat(np.arange(done, done + len(block)), count)
                done += len(block)
                yield pa.RecordBatch.from_arrays([
                    batch["vec_id"].take(pa.array(rows)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(block))),
                    pa.array(np.full(len(rows), model.n)),
                    pa.array(np.repeat(model.deviations(block), count), pa.int64()),
                    pa.array(model.project(block).ravel()),
                    pa.array(np.tile(model.explained, len(block))),
                    pa.array(np.full(len(rows), model.identity_error)),
                ], names=names)

    return vectors.mapInArrow(projected, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors of the ``embeddings`` table on their four leading components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
