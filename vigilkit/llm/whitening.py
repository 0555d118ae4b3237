"""Whitening of embeddings by exact principal components.

Vectors are put on a grid of 1/64, so that their scatter matrix is whole numbers
and every task adds to it without rounding. ``spectrum`` finds its eigenvalues and
eigenvectors; the polynomial's remainders are computed by prime in Spark tasks. Only
the scatter matrix, whose size is set by the number of dimensions, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilkit.llm import spectrum
from vigilkit.llm.storage import stored

GRID = 64
# Entries of this size or more, on the grid, count as not finite: sums of their products would not fit 38 digits.
LIMIT = 2.0 ** 47


@dataclass
class Whitening:
    """A fitted whitening: vectors v, on the grid, become ((v - sums / n) @ components) / sqrt(eigenvalues)."""

    width: int = 0
    n: int = 0
    sums: np.ndarray = field(default_factory=lambda: np.zeros(0, object))
    components: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    eigenvalues: np.ndarray = field(default_factory=lambda: np.zeros(0))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0

    def centred(self, points: np.ndarray) -> np.ndarray:
        """n * v - sums in whole numbers, as Python's if they may pass 64 bits."""
        reach = self.n * int(np.abs(points).max(initial=0)) + max((abs(s) for s in self.sums), default=0)
        kind = np.int64 if reach < 2 ** 62 else object
        return points.astype(kind) * self.n - self.sums.astype(kind)

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.components / np.sqrt(self.eigenvalues)


def _points(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and grid points of the usable vectors of a batch, apart by width."""
    widths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.fill_null(vectors.flatten().cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
    entries = np.floor(entries * GRID)
    starts = np.cumsum(widths) - widths
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        points = entries[starts[rows][:, None] + np.arange(width)]
        usable = (np.abs(points) < LIMIT).all(1)  # false for what isn't a number
        yield rows[usable], points[usable].astype(np.int64)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grid points as bytes, each with the fewest bytes an entry that hold it, so that equal points have equal bytes."""
    for batch in batches:
        for _, points in _points(batch.column(0)):
            size = np.select([(points == points.astype(kind)).all(1) for kind in (np.int8, np.int16, np.int32)], [1, 2, 4], 8)
            for each in np.unique(size):
                packed = points[size == each].astype(f"<i{each}")
                codes = pa.array([row.tobytes() for row in packed], pa.binary())
                yield pa.record_batch([pa.array([points.shape[1]] * len(codes), pa.int32()), codes], ["width", "code"])


def _decode(codes: pa.Array, width: int) -> Iterator[np.ndarray]:
    sizes = pc.binary_length(codes).to_numpy(zero_copy_only=False) // width
    for size in np.unique(sizes):
        yield np.frombuffer(b"".join(codes.filter(pa.array(sizes == size)).to_pylist()), f"<i{size}").reshape(-1, width).astype(np.int64)


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """left.T @ right as Python's whole numbers, without rounding: doubles are exact while sums stay below 2^53."""
    reach = [int(np.abs(side).max(initial=0)) for side in (left, right)]
    if len(left) * reach[0] * reach[1] < 2 ** 53:
        return (left.T.astype(float) @ right.astype(float)).astype(np.int64).astype(object)
    if max(reach) < 2 ** 24:
        half = len(left) // 2
        return _product(left[:half], right[:half]) + _product(left[half:], right[half:])
    if reach[0] < reach[1]:
        return _product(right, left).T
    return (_product(left >> 23, right) << 23) + _product(left & (1 << 23) - 1, right)


def _moments(width: int):
    """Sums over points with a leading 1 of the products of every two entries: count, sums and scatter in one triangle."""
    upper = np.triu_indices(width + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for points in _decode(batch.column(0), width):
                with_one = np.concatenate([np.ones((len(points), 1), np.int64), points], 1)
                total = total + _product(with_one, with_one)
        if isinstance(total, np.ndarray):
            values = pa.array([Decimal(v) for v in total[upper]], pa.decimal128(38, 0))
            yield pa.record_batch([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), values], ["i", "j", "value"])

    return add


def _whitened_moments(model: Whitening):
    """The same sums over whitened points, in doubles."""
    upper = np.triu_indices(len(model.eigenvalues) + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = 0.0
            for points in _decode(batch.column(0), model.width):
                white = model.whiten(model.centred(points))
                with_one = np.concatenate([np.ones((len(white), 1)), white], 1)
                total = total + with_one.T @ with_one
            if isinstance(total, np.ndarray):
                yield pa.record_batch([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array(total[upper])], ["i", "j", "value"])

    return add


def _collect_square(parts: DataFrame, size: int, kind: type) -> np.ndarray:
    """Add up sums of products by their place in the matrix; ``size`` squared values reach the driver."""
    whole = np.zeros((size, size), kind)
    for row in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toLocalIterator():
        whole[row.i, row.j] = whole[row.j, row.i] = int(row.value) if kind is object else row.value
    return whole


def _polynomial(df: DataFrame, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial; its remainders by prime come from Spark tasks."""
    primes = spectrum.primes_for(matrix)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            yield pa.record_batch([pa.array(own), pa.array([spectrum.polynomial_modulo(matrix, p).tolist() for p in own], pa.list_(pa.int64()))],
                                  ["prime", "coefficients"])

    spark = df.sparkSession
    tasks = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    found = tasks.mapInArrow(remainders, "prime long, coefficients array<long>").collect()
    return spectrum.combine({row.prime: row.coefficients for row in found})


def fit(vectors: DataFrame, vector: str, components: int = 16) -> Whitening:
    """Fit on the distinct grid points of the column ``vector``, each once.

    Vectors that are null, empty or hold null or non-finite entries take no part. If
    widths differ, the width with most distinct points is fitted (the greatest, if tied).
    Components without variance can't be whitened and are left out, so there may be
    fewer than asked for: none for an empty table or equal vectors.
    """
    codes = stored(vectors.select(F.col(f"`{vector}`").alias("vector")).mapInArrow(_encode, "width int, code binary").distinct(), "grid-points")
    widest = codes.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    if widest is None:
        return Whitening()
    width, codes = widest.width, codes.where(F.col("width") == widest.width).select("code")
    sums = _collect_square(codes.mapInArrow(_moments(width), "i int, j int, value decimal(38,0)"), width + 1, object)
    n = int(sums[0, 0])
    scatter = n * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])  # n^2 times the covariance
    model = Whitening(width, n, sums[0, 1:])
    trace = int(scatter.trace())
    if not trace:
        return model
    roots, shift = spectrum.largest_roots(_polynomial(vectors, scatter), components, trace)
    model.components = spectrum.unit_eigenvectors(scatter, roots, shift)
    model.explained = np.array([root / (trace << shift) for root in roots])
    model.eigenvalues = np.array([root / (n * n << shift) for root in roots])
    white = _collect_square(codes.mapInArrow(_whitened_moments(model), "i int, j int, value double"), len(roots) + 1, float) / n
    covariance = white[1:, 1:] - np.outer(white[0, 1:], white[0, 1:])  # the points were centred, so the means are rounding alone
    model.identity_error = float(np.abs(covariance - np.eye(len(roots))).max())
    return model


def transform(vectors: DataFrame, id_column: str, vector: str, model: Whitening) -> DataFrame:
    """One row for each usable vector of the fitted width and each component, numbered from 1 by falling variance.

    ``deviation`` is the exact sum over dimensions of (n * v - sums)^2, ``whitened`` the coordinate,
    ``explained`` the component's share of all variance. Repeated rows and null ids come back as they are;
    other columns are left behind. Unusable vectors have no rows.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    count = len(model.eigenvalues)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in _points(batch.column(1)):
                if points.shape[1] != model.width or not len(rows) or not count:
                    continue
                centred = model.centred(points)
                small = int(np.abs(centred).max()) ** 2 * model.width < 2 ** 63
                squares = (centred if small else centred.astype(object)) ** 2
                deviation = pa.array([Decimal(int(v)) for v in squares.sum(1)], pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(len(rows)), count))
                yield pa.record_batch([
                    batch.column(0).take(pa.array(rows)).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))),
                    deviation.take(each), pa.array(model.whiten(centred).ravel()), pa.array(np.tile(model.explained, len(rows)))],
                    ["id", "component", "deviation", "whitened", "explained"])

    chosen = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector}`").alias("vector"))
    return chosen.mapInArrow(whiten, f"id {id_type}, component int, deviation decimal(38,0), whitened double, explained double")
